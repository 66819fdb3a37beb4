from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from halfstar.llm.queries import COUNTING_MODEL, token_counts, resolve_tokenizer_path
from halfstar.llm.token_counts import TokenCounter, count_tokens
from halfstar.llm.vocabularies import SentencePieceVocabulary
from tests.llm.made_up_corpus import make_edge_case_documents, write_corpus
from tests.support import sort_rows, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [" ", " " * 17, "▁", "\n", "\r", "the", "ing", ");", "<s>", "'ll"]
ADDED_TOKENS = ["<|endoftext|>", "<|STARTOFTEXT|>"]
text_fragments = st.sampled_from(EDGE_CASE_FRAGMENTS + ADDED_TOKENS) | st.characters(
    codec="utf-8"
)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(COUNTING_MODEL))


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter.prove(resolve_tokenizer_path(COUNTING_MODEL))


@settings(max_examples=200)
@given(texts=st.lists(st.lists(text_fragments).map("".join), min_size=1))
def test_counts_match_sentencepiece(library, counter, texts):
    assert counter.count(pa.array(texts)).to_pylist() == [
        len(library.encode(t)) for t in texts
    ]


def test_whole_tokens_only_include_single_token_strings(counter):
    whole_tokens = {token.decode() for token in counter.whole_tokens.to_pylist()}
    assert counter.vocabulary.cuts_at_words and {"▁the", "▁▁"} <= whole_tokens
    assert not whole_tokens & {"<s>", "</s>", "<unk>", "<0x0A>"}


def test_whole_tokens_skip_bpe_merges(library, counter):
    patched_counter = replace(counter, whole_tokens=pa.array(["▁qxzqxz"], pa.binary()))
    assert patched_counter.count(pa.array(["qxzqxz qxzqxz"])).to_pylist() == [2]
    assert len(library.encode("qxzqxz")) > 1


def test_texts_are_not_split_when_vocabulary_has_multiword_tokens(library, counter):
    class MultiwordVocabulary(SentencePieceVocabulary):
        def strings(self):
            return [*super().strings(), "▁of▁the"]

    multiword_counter = replace(
        counter, vocabulary=MultiwordVocabulary(counter.vocabulary.model)
    )
    texts = ["of the  end", "", "a"]
    assert len(multiword_counter.vocabulary.pre_tokens(pa.array(texts))[0]) == 2
    assert multiword_counter.count(pa.array(texts)).to_pylist() == [
        len(library.encode(t)) for t in texts
    ]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def json_path(request) -> str:
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def json_counter(json_path) -> TokenCounter:
    return TokenCounter.prove(json_path)


@pytest.fixture(scope="module")
def json_count(json_path):
    tokenizer = Tokenizer.from_file(json_path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=200)
@given(texts=st.lists(st.lists(text_fragments).map("".join), min_size=1))
def test_json_tokenizer_counts_match_tokenizers_library(
    json_counter, json_count, texts
):
    assert json_counter.count(pa.array(texts)).to_pylist() == list(
        map(json_count, texts)
    )


def test_json_tokenizers_handle_edge_case_rows(
    spark, json_path, json_counter, json_count
):
    assert b"the" in json_counter.whole_tokens.to_pylist()
    rows = [row[:2] for row in make_edge_case_documents()]
    counts_df = count_tokens(
        spark.createDataFrame(rows, "doc_id bigint, text string"), json_path
    )
    expected = [(doc_id, json_count(text)) for doc_id, text in rows]
    assert collect_sorted_rows(counts_df.select("doc_id", "n_tokens")) == sort_rows(
        expected
    )


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="neither"):
        TokenCounter.prove("ranks.tiktoken")


def test_query_handles_edge_case_rows(spark, library, tmp_path):
    rows = make_edge_case_documents() + [(n, " ".join(["a"] * n)) for n in (4096, 4097)]
    expected_counts = [
        (r[0], len((r[1] or "").encode()), len(library.encode(r[1] or "")))
        for r in rows
    ]
    counts_df = token_counts(spark, write_corpus(tmp_path, documents=rows))
    assert collect_sorted_rows(counts_df) == sort_rows(
        (*row, row[2] > 4096) for row in expected_counts
    )
