"""Tests for sentence splitting and boilerplate detection. All texts are synthetic."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import sentences
from halfstar.llm.arrays import lengths_to_offsets
from halfstar.llm.sentences import MIN_LETTERS, Sentences, find_boilerplate

NOTICE = "this site uses cookies"
LICENCE = "all rights are reserved"
TEXT_FRAGMENTS = [
    NOTICE,
    NOTICE.upper(),
    LICENCE,
    "é",
    "漢字",
    "ab",
    "ba",
    "7",
    " ",
    ",",
    ".",
    "\n",
    "。",
]


def get_sentence_hashes(*texts: str) -> list[int]:
    return sorted(Sentences.of(pa.array(texts)).hashes)


def plain_evidence(text: str) -> str:
    sentence_words = (
        re.findall(r"[^\W\d]+", part) for part in re.split("[.\n。]", text.lower())
    )
    unique_sentences = dict.fromkeys(
        " ".join(sentence) + " " for sentence in sentence_words if sentence
    )
    without_boilerplate = "".join(
        sentence for sentence in unique_sentences if sentence != f"{NOTICE} "
    )
    return (
        without_boilerplate
        if len(without_boilerplate) >= MIN_LETTERS
        else "".join(unique_sentences)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
def test_evidence_text_matches_reference(texts):
    code_points, lengths = Sentences.of(pa.array(texts)).evidence(
        np.array(get_sentence_hashes(NOTICE))
    )
    decoded = "".join(map(chr, code_points)).replace("\0", " ")
    assert [decoded[a:b] for a, b in pairwise(lengths_to_offsets(lengths))] == list(
        map(plain_evidence, texts)
    )


def collect_boilerplate(spark, rows: list[tuple]) -> list[int]:
    return list(
        find_boilerplate(spark.createDataFrame(rows, "lang string, text string"))
    )


def test_boilerplate_requires_multiple_texts_in_multiple_languages(spark):
    rows = [("en", f"{NOTICE}. Yes. {LICENCE}.")] * 50 + [
        ("fr", f"Yes! {NOTICE} (2031)")
    ] * 3
    rows += [("fr", f"{LICENCE}. " * 9), ("fr", LICENCE), ("de", "")]
    assert collect_boilerplate(spark, rows) == get_sentence_hashes(NOTICE)
    assert collect_boilerplate(spark, []) == []


def test_boilerplate_requires_minimum_fraction_of_all_sentences(spark, monkeypatch):
    rows = [
        (lang, text) for lang in ("en", "fr") for text in [NOTICE] * 20 + [LICENCE] * 4
    ]
    assert collect_boilerplate(spark, rows) == get_sentence_hashes(NOTICE, LICENCE)
    monkeypatch.setattr(sentences, "RAREST_BOILERPLATE", 10)
    assert collect_boilerplate(spark, rows) == get_sentence_hashes(NOTICE)
