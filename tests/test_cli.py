"""Tests for the command-line interface. The corrupted input line is synthetic."""

import duckdb
import pytest

from halfstar import cli
from halfstar.plans.bias_models import refresh_bias_model
from halfstar.plans.export import export_table
from halfstar.queries import all_queries
from halfstar.queries.streams import STREAM_PREDICT_REQUESTS_SQL
from halfstar.sources.store import Store
from halfstar.sources.tables import Tables
from tests.made_up_tables import (
    HANDCRAFTED_MOVIES,
    HANDCRAFTED_RATINGS,
    format_delimited_text,
)
from tests.support import assert_tables_equal, run_sql, make_df


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_every_query_with_one_line_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_prints_and_saves_result(spark, odd_dir, tmp_path, capsys):
    cli.main(["query", "genre_mentions", odd_dir, "--save", str(tmp_path / "result")])
    assert "Romance" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4


@pytest.mark.parametrize(
    "arguments, message",
    [
        ("query genre_mentions tables --out-dir out", "stores nothing"),
        ("stream predict landing out --movies movies", "takes --movies and --model"),
        ("stream latest-ratings landing out --movies movies", "takes no other input"),
    ],
)
def test_rejects_invalid_option_combinations(capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
    assert message in capsys.readouterr().err


def test_prediction_stream_stays_pinned_to_initial_model_version(
    spark, odd_dir, tmp_path
):
    landing_dir, model_dir, out_dir = [
        str(tmp_path / name) for name in ("landing", "model", "out")
    ]
    tables = Tables(spark, odd_dir)
    cli.main(["query", "store_bias_model", odd_dir, "--out-dir", model_dir])
    input_args = ["--model", model_dir, "--movies", tables.path("movies")]
    for parity in (0, 1):
        requests_df = tables.score_requests.where(f"pmod(request_id, 2) = {parity}")
        requests_df.write.parquet(landing_dir, "append")
        cli.main(["stream", "predict", landing_dir, out_dir, *input_args])
        refresh_bias_model(tables.new_ratings, tables.movies, model_dir)
    predictions_df = Store(spark, f"{out_dir}/tables").latest().read("predictions")
    assert_tables_equal(
        predictions_df.toArrow(), run_sql(odd_dir, STREAM_PREDICT_REQUESTS_SQL)
    )


def test_movie_stats_stream_rejects_restart_with_different_history(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    landing_dir = str(tmp_path / "landing")
    tables.new_ratings.write.parquet(landing_dir)
    command = ["stream", "movie-stats", landing_dir, str(tmp_path / "out"), "--history"]
    cli.main([*command, tables.path("ratings")])
    with pytest.raises(ValueError, match="another history"):
        cli.main([*command, tables.path("new_ratings")])


def test_printed_paths_contain_each_exported_row_once(spark, tmp_path, capsys):
    for _ in range(2):
        export_table(make_df(spark, "movies", HANDCRAFTED_MOVIES), tmp_path)
    cli.main(["paths", str(tmp_path)])
    paths = dict(line.split("\t") for line in capsys.readouterr().out.splitlines())
    row_counts = {
        name: len(duckdb.sql(f"FROM '{path}/**/*.{name}'"))
        for name, path in paths.items()
    }
    assert row_counts == dict.fromkeys(["csv", "parquet"], len(HANDCRAFTED_MOVIES))


def test_ingest_reports_rejected_and_incomplete_counts(tmp_path, capsys):
    (tmp_path / "ratings.dat").write_text(
        format_delimited_text(HANDCRAFTED_RATINGS) + "not a rating\n"
    )
    (tmp_path / "movies.dat").write_text(format_delimited_text(HANDCRAFTED_MOVIES))
    cli.main(
        [
            "ingest",
            *[str(tmp_path / name) for name in ("ratings.dat", "movies.dat", "out")],
        ]
    )
    output = capsys.readouterr().out.replace(" ", "")
    assert "|rejected_lines|1|" in output and "|incomplete|2|" in output
