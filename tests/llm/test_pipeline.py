"""Test that each pipeline stage transforms the output of the previous stage."""

import re
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from halfstar.llm.mixing import Mix
from halfstar.llm.queries import (
    PACKING_TOKENIZER,
    quality_verdicts,
    resolve_tokenizer_path,
)
from halfstar.sources.store import Store
from tests.llm import brute_force
from tests.llm.made_up_corpus import (
    make_corpus_df,
    make_edge_case_documents,
    write_corpus,
)
from tests.support import sort_rows, get_sample_data_dir, stopping_after


def get_stage_versions(spark, folder) -> list[int]:
    return [
        Store(spark, folder / name).latest().number
        for name, _ in corpus_pipeline.STAGES
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return the output directory of a run interrupted in its fourth stage and then resumed."""
    folder = tmp_path_factory.mktemp("pipeline")
    with stopping_after(Mix, "documents"):
        corpus_pipeline.run(spark, get_sample_data_dir("sf0.001"), folder)
    assert get_stage_versions(spark, folder) == [1, 1, 1, 0, 0]
    corpus_pipeline.run(spark, get_sample_data_dir("sf0.001"), folder)
    return folder


@pytest.fixture(scope="module")
def stages(folder) -> list[list[dict]]:
    """Return the input rows followed by the output rows of each stage."""
    paths = [folder / name for name, _ in corpus_pipeline.STAGES]
    tables = map(
        pq.read_table, [f"{get_sample_data_dir('sf0.001')}/documents.parquet", *paths]
    )
    return [table.sort_by("doc_id").to_pylist() for table in tables]


def test_resumed_run_skips_completed_stages(spark, folder):
    corpus_pipeline.run(spark, get_sample_data_dir("sf0.001"), folder)
    assert get_stage_versions(spark, folder) == [1] * 5


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    corpus_pipeline.run(
        spark,
        write_corpus(tmp_path, documents=make_edge_case_documents()),
        tmp_path / "out",
    )
    filtered, deduplicated, masked, mixed, packed = (
        sort_rows(
            row.values() for row in pq.read_table(tmp_path / "out" / name).to_pylist()
        )
        for name, _ in corpus_pipeline.STAGES
    )
    assert filtered == sort_rows(
        r
        for r in make_edge_case_documents()
        if len(brute_force.split_words(r[1])) >= 10
    )
    rows_by_id_desc = sorted(
        filtered, key=lambda row: (row[0] is None, row[0]), reverse=True
    )
    assert deduplicated == sort_rows({row[1]: row for row in rows_by_id_desc}.values())
    assert masked == [(*row[:4], len(row[1])) for row in deduplicated]
    assert set(mixed) <= set(masked) and max(Counter(mixed).values()) == 3
    assert [row[0] for row in packed if row[1] == 0] == [row[0] for row in mixed]


def test_quality_filter_drops_rejected_documents(spark, stages):
    verdicts_df = quality_verdicts(spark, get_sample_data_dir("sf0.001"))
    kept_ids = {row.doc_id for row in verdicts_df.where("kept").collect()}
    assert (
        stages[0]
        != stages[1]
        == [row for row in stages[0] if row["doc_id"] in kept_ids]
    )


def test_deduplication_keeps_lowest_id_per_group(stages):
    pairs = brute_force.find_near_duplicate_pairs(
        [brute_force.simhash(row["text"]) for row in stages[1]], 2
    )
    min_ids = brute_force.min_component_ids([row["doc_id"] for row in stages[1]], pairs)
    assert (
        stages[1] != stages[2] == [row for row in stages[1] if row["doc_id"] in min_ids]
    )


def test_masking_only_changes_texts_with_secrets(stages):
    secret_pattern = re.compile("AKIA[A-Z0-9]{14}|[0-9a-fA-F]{16}")
    assert stages[2] != stages[3]
    for before, after in zip(stages[2], stages[3], strict=True):
        assert (before != after) == bool(secret_pattern.search(before["text"]))
        assert not secret_pattern.search(after["text"]) and after["n_chars"] == len(
            after["text"]
        )


def test_mixing_downsamples_and_upsamples_documents(stages):
    copy_counts = Counter(row["doc_id"] for row in stages[4])
    assert {copy_counts[row["doc_id"]] for row in stages[3]} == {0, 1, 2, 3}
    assert all(row in stages[3] for row in stages[4])
    words_before, words_after = (
        sum(len(row["text"].split()) for row in stage) for stage in stages[3:5]
    )
    assert words_after == pytest.approx(words_before, rel=0.05)


def test_packing_includes_every_document_copy(stages):
    packed_doc_ids = [row["doc_id"] for row in stages[5] if row["piece"] == 0]
    assert packed_doc_ids == [row["doc_id"] for row in stages[4]]
    assert len({(row["sequence_id"], row["offset"]) for row in stages[5]}) == len(
        stages[5]
    )


def test_packing_writes_all_tokens_in_contiguous_sequences(large_scale_spark, tmp_path):
    docs_df = make_corpus_df(large_scale_spark, "documents", make_edge_case_documents())
    corpus_pipeline.pack(large_scale_spark, docs_df, "").write.parquet(
        f"{tmp_path}/packed"
    )
    rows = pq.read_table(tmp_path / "packed").to_pylist()

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    expected = Counter()
    for doc_id, text, *_ in make_edge_case_documents():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected.update(
            (doc_id, n, ids[n : n + 2048].tobytes()) for n in range(0, len(ids), 2048)
        )
    assert (
        Counter((row["doc_id"], row["start"], row["ids"]) for row in rows) == expected
    )

    sequences = [
        list(group) for _, group in groupby(rows, lambda row: row["sequence_id"])
    ]
    assert sorted(pieces[0]["sequence_id"] for pieces in sequences) == list(
        range(len(sequences))
    )
    for pieces in sequences:
        *offsets, total = accumulate(
            (len(piece["ids"]) // 4 for piece in pieces), initial=0
        )
        assert [piece["offset"] for piece in pieces] == offsets and total <= 2048
