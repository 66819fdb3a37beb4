import hashlib
import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import suffix_dedup
from halfstar.llm.arrays import get_byte_buffer
from halfstar.llm.queries import repeated_passages
from halfstar.llm.stretches import find_stretches, collapse_periodic_runs
from halfstar.llm.suffix_dedup import split_into_buckets, remove_repeated_substrings
from halfstar.llm.suffix_sort import Suffixes
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.made_up_corpus import (
    make_corpus_df,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import sort_rows, collect_sorted_rows, get_sample_data_dir


def assert_matches_brute_force(spark, rows: list[tuple], width: int, **options) -> None:
    actual = remove_repeated_substrings(
        make_corpus_df(spark, "documents", rows), width, **options
    ).collect()
    expected = [
        (doc_id, len((text or "").encode()), *result)
        for (doc_id, text, *_), result in zip(
            rows, remove_duplicate_spans([r[1] for r in rows], width)
        )
    ]
    actual = [(*row[:2], [*map(tuple, row.removed)], bytes(row.kept)) for row in actual]
    assert sort_rows(actual) == sort_rows(expected)


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"\xff", b"a" * 6]), max_size=9).map(b"".join)
    )
)
def test_multikey_quicksort_returns_sort_order_and_lcp_array(strings):
    data, offsets = get_byte_buffer(pa.array(strings, pa.binary()))
    result = Suffixes(data, offsets[:-1], offsets[1:]).sort()
    expected = sorted(strings)
    assert [strings[index] for index in result.order] == expected
    assert list(result.shared[1:]) == [
        len(commonprefix(pair)) for pair in pairwise(expected)
    ]


@pytest.mark.parametrize("width", [8, 50, 200])
def test_stretches_cover_each_window_once_regardless_of_text_offset(width):
    text = prose(0, 15_000)

    def find_stretches_with_padding(padding: str) -> np.ndarray:
        data, offsets = get_byte_buffer(pa.array([padding, text, padding]))
        stretches = find_stretches(data, offsets, width)
        return np.array(stretches.where(stretches.row == 1)[1:4]) - offsets[1]

    start, end, _ = unpadded = find_stretches_with_padding("")
    assert np.array_equal(unpadded, find_stretches_with_padding(prose(1, 777)))
    assert [*start, len(text.encode()) - width + 1] == [0, *(end - width + 1)]


@pytest.mark.parametrize("unit", ["a", "ab", "a line of text\n"])
def test_periodic_text_collapses_to_few_stretches(unit):
    data, offsets = get_byte_buffer(pa.array([prose(0) + unit * 100_000 + prose(1)]))
    stretches, runs = collapse_periodic_runs(data, find_stretches(data, offsets, 200))
    assert len(stretches.row) < 400 and len(runs.row) == 1


def test_only_removes_passages_meeting_minimum_length(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=600))
    too_short = passage[:199]
    long_enough = passage[200:400]
    texts = [f"1{too_short}2", f"3{too_short}4", f"é{long_enough}é", f"©{long_enough}è"]
    split_across_docs = [passage[400:500], passage[500:], passage[400:]]
    rows = list(
        enumerate([*texts, *split_across_docs, "y" * 200, "z" * 201], start=1_000)
    )
    assert_matches_brute_force(spark, rows + make_edge_case_documents(), 200)


def make_documents_with_frequent_passage(width: int, alphabet: str) -> list[tuple]:
    rng = random.Random(width)

    def random_text(length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    frequent_passage = random_text(width * 3 // 4)
    affixes = [random_text(rng.randint(0, width)) for _ in range(25)]
    texts = [
        rng.choice(affixes) + frequent_passage + rng.choice(affixes) for _ in range(100)
    ]
    texts += [
        random_text(5) + frequent_passage + random_text(width // 4) for _ in range(100)
    ]
    texts += [
        random_text(9) + random_text(rng.randint(1, 9)) * (width // 3) + random_text(9)
        for _ in range(20)
    ]
    return documents(texts)


@pytest.mark.parametrize("width, alphabet", [(8, "abcd"), (24, "ab\0"), (200, "ab")])
def test_finds_duplicates_across_bucket_boundaries(large_scale_spark, width, alphabet):
    rows = make_documents_with_frequent_passage(width, alphabet)
    assert_matches_brute_force(large_scale_spark, rows, width, bucket_rows=40)


def test_handles_more_buckets_than_range_partitions(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MAX_RANGES", 1)
    assert_matches_brute_force(
        spark, make_documents_with_frequent_passage(24, "abc"), 24, bucket_rows=15
    )


def test_splits_oversized_range_partitions_caused_by_poor_sampling(spark, monkeypatch):
    session = spark.newSession()
    called_functions = []
    map_batches = suffix_dedup.map_batches
    session.conf.set("spark.sql.execution.rangeExchange.sampleSizePerPartition", "1")

    def spy_map_batches(df, function, schema):
        called_functions.append(function.func.__name__)
        return map_batches(df, function, schema)

    monkeypatch.setattr(suffix_dedup, "map_batches", spy_map_batches)
    assert_matches_brute_force(
        session, make_documents_with_frequent_passage(8, "abcd"), 8, bucket_rows=6
    )
    assert "_compare_in_turn" in called_functions


def test_buckets_respect_size_limit_and_range_boundaries():
    batches = [
        pa.record_batch({"range": ranges})
        for ranges in ([1, 1], [1] * 7 + [4], [4, 4, 4])
    ]
    buckets = [
        pa.concat_batches(parts)["range"].tolist()
        for parts in split_into_buckets(batches, 4)
    ]
    assert buckets == [[1] * 4, [1] * 4, [1], [4] * 3, [4]]


def test_query_hashes_deduplicated_sample_text(spark):
    docs = pq.read_table(
        f"{get_sample_data_dir('sf0.001')}/documents.parquet"
    ).to_pydict()
    sizes = [len(text.encode()) for text in docs["text"]]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, (spans, kept_bytes) in zip(
            docs["doc_id"], sizes, remove_duplicate_spans(docs["text"], 200)
        )
    ]
    assert collect_sorted_rows(
        repeated_passages(spark, get_sample_data_dir("sf0.001"))
    ) == sort_rows(expected)
