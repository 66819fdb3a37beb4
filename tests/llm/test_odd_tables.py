"""Run every query on empty tables and on edge-case rows with conflicting extra column names."""

from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from halfstar.llm import queries
from tests.llm.made_up_corpus import (
    make_edge_case_conversations,
    make_edge_case_documents,
    make_edge_case_embeddings,
    make_edge_case_pages,
    write_corpus,
)
from tests.support import collect_sorted_rows

PIECE_COLUMNS = "doc_id piece:int start length ids_crc32 sequence_id offset"

# Expected leading columns of each query's output schema. The type defaults to bigint.
OUTPUT_COLUMNS = {
    queries.url_verdicts: "page_id host:string path:string rule:string verdict:string",
    queries.simhash_near_duplicates: "doc_id fingerprint:string component_id",
    queries.warc_round_trip: (
        "page_id payload_bytes payload_digest:string record_type:string refers_to"
    ),
    queries.quality_verdicts: (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words "
        "base_failed:boolean kept:boolean"
    ),
    queries.source_mix: "doc_id size source_size target:double taken",
    queries.embedding_near_duplicates: "vec_id n_links component_id kept:boolean",
    queries.repeated_passages: "doc_id n_bytes n_removed n_spans kept_sha256:string",
    queries.token_counts: "doc_id n_bytes n_tokens over_limit:boolean",
    queries.secret_spans: "doc_id n_assign n_access n_hex base_sha256:string spans:string",
    queries.spelling_variants: "word:string form:string root:string n n_near form_n",
    queries.repaired_conversations: "conv_id turn role:string text:string given_turn",
    queries.document_languages: "doc_id held_out:boolean lang_pred:string score:double",
    queries.packed_sequences: PIECE_COLUMNS,
    corpus_pipeline.run: PIECE_COLUMNS,
}
INTERNAL_COLUMN_NAMES = (
    "row document node key count n content copies draw origin range place vocabulary secrets "
    "payload ids data lead space list first_id leader weight _hash _salt _salts "
    "conversation segment turns found languages"
)
CONFLICTING_COLUMNS = [
    c.split(":")[0]
    for c in " ".join([*OUTPUT_COLUMNS.values(), INTERNAL_COLUMN_NAMES, "a.b"]).split()
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently and map each (query, case) to a future of (dtypes, rows)."""
    rows = {
        "documents": make_edge_case_documents(),
        "pages": make_edge_case_pages(),
        "embeddings": make_edge_case_embeddings(),
    }
    rows["conversations"] = make_edge_case_conversations()
    data_dirs = {
        "empty": write_corpus(tmp_path_factory.mktemp("empty")),
        "plain": write_corpus(tmp_path_factory.mktemp("plain"), **rows),
        "clashing": write_corpus(
            tmp_path_factory.mktemp("clashing"), CONFLICTING_COLUMNS, **rows
        ),
    }

    def run_query(query, case: str) -> tuple[list, list]:
        result_df = query(spark, data_dirs[case])
        return result_df.dtypes, collect_sorted_rows(result_df)

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            (q, case): pool.submit(run_query, q, case)
            for q in reversed(OUTPUT_COLUMNS)
            for case in data_dirs
        }


@pytest.mark.parametrize("query", OUTPUT_COLUMNS)
def test_empty_input_returns_expected_schema_and_no_rows(results, query):
    expected = [
        tuple(f"{column}:bigint".split(":")[:2])
        for column in OUTPUT_COLUMNS[query].split()
    ]
    dtypes, rows = results[query, "empty"].result()
    assert dtypes[: len(expected)] == expected and rows == []


@pytest.mark.parametrize("query", OUTPUT_COLUMNS)
def test_conflicting_extra_columns_do_not_affect_output(results, query):
    dtypes, rows = results[query, "clashing"].result()
    assert rows and (dtypes, rows) == results[query, "plain"].result()
