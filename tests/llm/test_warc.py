"""Tests for WARC archive I/O. The corrupted files and third-party records are synthetic."""

import gzip
import hashlib
import random
import zlib

import duckdb
import pytest

from halfstar.llm import warc
from halfstar.llm.queries import WARC_ROUND_TRIP_SQL, warc_round_trip
from tests.llm.made_up_corpus import make_corpus_df, make_edge_case_pages, write_corpus
from tests.support import sort_rows, collect_sorted_rows


def make_external_record(body: bytes) -> bytes:
    header = b"WARC/1.0\r\nwarc-type: resource\r\nX: folded\r\n line\r\nContent-Length: %d\r\n\r\n"
    return header % len(body) + body + b"\r\n\r\n"


def split_gzip_members(data: bytes) -> list[bytes]:
    members = []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return members


@pytest.fixture(scope="module")
def folder(large_scale_spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("archives") / "a b%20é"
    warc.write_archives(
        make_corpus_df(large_scale_spark, "pages", make_edge_case_pages()),
        base_dir / "streams",
    )
    warc.normalise_archives(
        large_scale_spark, base_dir / "streams", base_dir / "indexed"
    )
    return base_dir


def test_normalise_writes_one_gzip_member_per_record_at_indexed_offsets(spark, folder):
    index_rows = warc.read_index(spark, folder / "indexed").orderBy("offset").collect()
    assert len(index_rows) == len(make_edge_case_pages())
    for source_path in (folder / "streams").iterdir():
        (source_content,) = split_gzip_members(source_path.read_bytes())
        data = (folder / "indexed" / source_path.name).read_bytes()
        byte_ranges = [
            (row.offset, row.length)
            for row in index_rows
            if row.archive == source_path.name
        ]
        records = [
            gzip.decompress(data[offset : offset + length])
            for offset, length in byte_ranges
        ]
        assert (
            records == split_gzip_members(data) and b"".join(records) == source_content
        )


def test_round_trip_preserves_payloads_and_urls(spark, folder):
    index_df = warc.read_index(spark, folder / "indexed").where(
        "record_type = 'response'"
    )
    responses = warc.read_archives(spark, folder / "indexed", index_df).collect()
    expected_pages = [
        page for page in make_edge_case_pages() if page[0] not in (5, 9, 13, None)
    ]
    assert sort_rows(
        (row.page_id, row.url, bytes(row.payload)) for row in responses
    ) == sort_rows(
        (page_id, url and url.replace(" ", "%20"), (html or "").encode())
        for page_id, url, html in expected_pages
    )


def test_large_duplicate_payloads_become_revisit_records(spark, tmp_path):
    revisits = {
        page_id: ("revisit", original_id)
        for page_id, original_id in {5: 3, 9: 3, None: 3, 13: 12}.items()
    }
    payloads = [
        (page_id, (html or "").encode()) for page_id, _, html in make_edge_case_pages()
    ]
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *revisits.get(page_id, ("response", None)),
        )
        for page_id, payload in payloads
    ]
    records_df = warc_round_trip(
        spark, write_corpus(tmp_path, pages=make_edge_case_pages())
    )
    assert collect_sorted_rows(records_df) == sort_rows(expected)


def test_revisits_at_scale_match_python_and_sql_references(large_scale_spark, tmp_path):
    rng = random.Random(0)
    htmls = [None, *(rng.choice("aé😀") * size for size in range(20, 130))]
    sampled_htmls = rng.choices(htmls + htmls[-1:] * 55, k=900)
    pages = list(
        zip(
            rng.sample(range(-999, 999), 900),
            ["http://example.org/"] * 900,
            sampled_htmls,
        )
    )
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            other_id for other_id, _, other_html in pages if other_html == html
        )
        record = (
            ("revisit", original_id)
            if len(payload) >= 100 and original_id < page_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record)
        )
    data_dir = write_corpus(tmp_path, pages=pages)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        sql_rows = connection.sql(WARC_ROUND_TRIP_SQL).fetchall()
    records_df = warc_round_trip(large_scale_spark, data_dir)
    assert collect_sorted_rows(records_df) == sort_rows(expected) == sort_rows(sql_rows)


def test_corrupted_archives_keep_complete_records_and_report_errors(spark, tmp_path):
    small_record = make_external_record(b"first")
    large_record = make_external_record(bytes(range(256)) * 9_000)
    files = {
        "sound": gzip.compress(small_record)
        + gzip.compress(large_record + small_record),
        "empty": gzip.compress(b""),
        "no_bytes": b"",
        "cut_block": gzip.compress(small_record + large_record[:-100]),
        "cut_stream": gzip.compress(small_record + large_record)[:-200],
        "no_length": gzip.compress(small_record + b"WARC/1.0\r\n\r\n"),
        "no_archive": gzip.compress(b"hello\n"),
        "no_gzip": small_record,
    }
    for name, data in files.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(data)
    report = warc.normalise_archives(spark, tmp_path, tmp_path / "indexed").collect()
    assert {
        row.archive.split(".")[0]: (row.n_records, bool(row.error)) for row in report
    } == {
        "sound": (3, False),
        "empty": (0, False),
        **dict.fromkeys(["cut_block", "cut_stream", "no_length"], (1, True)),
        **dict.fromkeys(["no_archive", "no_gzip"], (0, True)),
    }
    sizes_df = warc.read_archives(spark, tmp_path / "indexed").select(
        "record_type", "payload_bytes"
    )
    assert collect_sorted_rows(sizes_df) == [("resource", 5)] * 5 + [
        ("resource", 256 * 9_000)
    ]


def test_normalise_rejects_non_empty_output_directory(spark, folder):
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, folder / "streams", folder / "streams")
