"""Tests for delimited text ingestion and CSV export. The corrupted lines and titles are synthetic."""

import csv
import gzip
from pathlib import Path

import pyarrow as pa
from hypothesis import example, given
from hypothesis import strategies as st

from halfstar.plans.export import export_table, read_export
from halfstar.queries.loading import read_ratings_file
from halfstar.sources.csv import read_csv, write_csv
from halfstar.sources.scratch import scratch_path
from halfstar.sources.store import Store
from halfstar.sources.text import find_malformed_lines, read_movies, read_ratings
from tests.made_up_tables import (
    HANDCRAFTED_MOVIES,
    HANDCRAFTED_RATINGS,
    format_delimited_text,
    write_tables,
)
from tests.support import sort_rows, collect_sorted_rows, make_df

EDGE_CASE_TITLES = [
    None,
    "",
    " ",
    '"',
    '""',
    "a,b",
    " a ",
    "\\",
    '\\"',
    "#1",
    "\\N",
    "null",
    "title",
]
LINE_BREAKS = ["a\nb", "a\r\nb", "a\rb", "\n", "\r"]


def test_delimited_files_round_trip(spark, tmp_path):
    (tmp_path / "ratings.dat").write_text(format_delimited_text(HANDCRAFTED_RATINGS))
    (tmp_path / "movies.dat").write_text(format_delimited_text(HANDCRAFTED_MOVIES))
    assert (
        collect_sorted_rows(read_ratings(spark, tmp_path / "ratings.dat"))
        == HANDCRAFTED_RATINGS
    )
    assert (
        collect_sorted_rows(read_movies(spark, tmp_path / "movies.dat"))
        == HANDCRAFTED_MOVIES
    )


def test_reads_directory_with_mixed_compression_line_endings_and_boms(spark, tmp_path):
    (tmp_path / "a.dat.gz").write_bytes(gzip.compress(b"1::2::3::4\n"))
    (tmp_path / "b.dat").write_text("5::6::1::8\r\n9::10::2::12", encoding="utf-8-sig")
    assert collect_sorted_rows(read_ratings(spark, tmp_path)) == [
        (1, 2, 3, 4),
        (5, 6, 1, 8),
        (9, 10, 2, 12),
    ]


def test_rerun_reads_updated_archive(spark, tmp_path):
    for user_id in (1, 22):
        data_dir = write_tables(
            tmp_path / "data", {"rating_lines": [(1, f"{user_id}::2::3::4")]}
        )
        assert collect_sorted_rows(
            read_ratings_file(spark, data_dir, tmp_path / "out")
        ) == [(user_id, 2, 3, 4)]


def test_movie_lines_always_parse_into_three_fields(spark, tmp_path):
    (tmp_path / "movies.dat").write_text('\n7\n8::"A\nx::B::C::D\n')
    assert collect_sorted_rows(read_movies(spark, tmp_path / "movies.dat")) == [
        (None, "", ""),
        (None, "B", "C::D"),
        (7, "", ""),
        (8, '"A', ""),
    ]


def test_find_malformed_lines_reports_first_error_per_line(spark):
    expected_errors = {
        "x::x::x": "field_count",
        "x::1::x::x": "bad_id",
        "1::1::x::x": "bad_rating",
        "1::1::9::x": "bad_time",
        "1::1::9::1": "off_scale",
        "1::1::0::1": "zero_rating",
    }
    lines_df = make_df(
        spark, "rating_lines", list(enumerate([*expected_errors, "1::1::5::1"]))
    )
    assert (
        dict(find_malformed_lines(lines_df).drop("line_no").collect())
        == expected_errors
    )


@given(st.lists(st.none() | st.text() | st.text(',"\\\r\n\t #a'), min_size=30))
@example(EDGE_CASE_TITLES + LINE_BREAKS)
@example(["x" * 2_000_000])
def test_csv_round_trip_preserves_arbitrary_text(spark, titles):
    values = [i / 7 for i in range(len(titles))]
    df = spark.createDataFrame(
        pa.table({"title": pa.array(titles, "string"), "value": values})
    )
    path = scratch_path(spark, "csv")
    write_csv(df, path)
    assert collect_sorted_rows(read_csv(spark, path, df.schema)) == sort_rows(
        zip(titles, values)
    )


def test_exported_csv_is_readable_by_standard_csv_parser(spark, tmp_path):
    export = export_table(make_df(spark, "movies", HANDCRAFTED_MOVIES), tmp_path)
    titles = []
    for path in Path(export.folder("csv")).glob("*.csv"):
        with path.open(newline="") as file:
            titles += [row["title"] for row in csv.DictReader(file)]
    assert sorted(titles) == sorted(title for _, title, _ in HANDCRAFTED_MOVIES)


def test_new_export_replaces_previous_export(spark, tmp_path):
    export_table(make_df(spark, "movies", HANDCRAFTED_MOVIES), tmp_path)
    export_table(make_df(spark, "movies", HANDCRAFTED_MOVIES[:1]), tmp_path)
    exported_df = read_export(Store(spark, tmp_path).latest())
    assert collect_sorted_rows(exported_df) == [
        ("csv", *HANDCRAFTED_MOVIES[0]),
        ("parquet", *HANDCRAFTED_MOVIES[0]),
    ]
