"""Tests for spelling variant detection. All words and misspellings are synthetic."""

import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.arrays import to_code_points
from halfstar.llm.gram_index import (
    GramDictionary,
    GramIndexSettings,
    find_one_edit_pairs,
)
from halfstar.llm.queries import spelling_variants
from halfstar.llm.spelling import VariantRules, group_variants
from tests.llm import brute_force
from tests.llm.made_up_corpus import documents, make_edge_case_documents, write_corpus
from tests.support import sort_rows, collect_sorted_rows

SMALL_GRAM_SETTINGS = GramIndexSettings(list_words=3, block_words=5)


def make_similar_words() -> list[str]:
    """Generate words over a small alphabet, from minimum length to very long, many one edit apart."""
    rng = random.Random(0)
    words = {"".join(letters) for n in (4, 5, 6) for letters in product("aé", repeat=n)}
    for length in [*range(7, 20), 32, 33, 49, 400] * 2:
        word = "".join(rng.choices("aab😀", k=length))
        for pos in 0, length - 1, *rng.choices(range(length), k=2):
            words |= {
                word[:pos] + replacement + word[pos + 1 :]
                for replacement in ("", "a", "b", "ba")
            }
    return sorted(words)


def make_words_df(spark, words: list[str]):
    return spark.createDataFrame(
        pa.table({"word": words, "n": [1] * len(words)})
    ).coalesce(2)


def to_code_point_matrix(word: str) -> np.ndarray:
    return to_code_points(pa.array([word]))[None]


@pytest.fixture(scope="module")
def dictionary(spark) -> GramDictionary:
    return GramDictionary.build(
        make_words_df(spark, make_similar_words()), SMALL_GRAM_SETTINGS
    )


def test_only_frequent_grams_are_extended(dictionary):
    common, rare = (
        dictionary.decompose(to_code_point_matrix(word))
        for word in ("aéaéaé", "uvwxyz")
    )
    assert (common.end - common.start).tolist() == [[3, 3, 3, 3, 2]]
    assert (rare.end - rare.start).tolist() == [[2] * 5]
    assert (common.affected(), rare.affected()) == (3, 2)


@settings(max_examples=300)
@given(word=st.text("aab😀", min_size=4, max_size=40), data=st.data())
def test_grams_affected_by_one_edit_stay_within_bound(dictionary, word, data):
    pos = data.draw(st.integers(0, len(word) - 1))
    edited = word[:pos] + data.draw(st.sampled_from("abz")) + word[pos + 1 :]
    before = dictionary.decompose(to_code_point_matrix(word))
    after = dictionary.decompose(to_code_point_matrix(edited))
    assert (before.key != after.key).sum() <= before.affected()[0] < before.key.size


@pytest.mark.parametrize(
    "shape",
    [SMALL_GRAM_SETTINGS, GramIndexSettings(), GramIndexSettings(max_frequent=1)],
)
def test_index_finds_each_one_edit_pair_exactly_once(large_scale_spark, shape):
    words = make_similar_words()
    pairs_df = find_one_edit_pairs(
        make_words_df(large_scale_spark, words), shape
    ).select("word", "other")
    expected = [
        pair for pair in combinations(words, 2) if brute_force.is_one_edit_apart(*pair)
    ]
    assert sorted(tuple(sorted(pair)) for pair in pairs_df.collect()) == expected


def test_selects_forms_by_count_with_tie_breaks_and_resolves_roots(large_scale_spark):
    chain = {"b" * step + "a" * (7 - step): 2**step for step in range(8)}
    ties = {
        "zzzzzz": 1,
        "zzzzzÿ": 2,
        "zzzzzy": 2,
        "zzzzzÀ": 2,
        "short": 9,
        "alonely": 3,
    }
    counts = chain | ties | {"mmmmmm": 2, "mmmmmmm": 3}
    occurrences = [None, *(word for word, n in counts.items() for _ in range(n))]
    words_df = large_scale_spark.createDataFrame(
        pa.table(dict.fromkeys(["word", "n", "form"], occurrences))
    )

    actual = collect_sorted_rows(
        group_variants(words_df, VariantRules(min_count=1, form_ratio=2))
    )
    assert actual == sort_rows(
        brute_force.find_spelling_variants(occurrences[1:], min_count=1, ratio=2)
    )
    assert ("aaaaaaa", "baaaaaa", "bbbbbbb", 1, 1, 2) in actual
    assert ("zzzzzz", "zzzzzy", "zzzzzy", 1, 3, 2) in actual


def test_query_matches_brute_force_on_edge_cases(spark, tmp_path):
    texts = [
        "ÉCOLIER Écolier×2 écolier_Ābcdefg " * 5,
        "Colier " * 25,
        f"{'y' * 9000} " * 25,
    ]
    rows = make_edge_case_documents() + documents([*texts, f"{'y' * 8999} " * 5])
    occurrences = [
        word
        for _, text, *_ in rows
        for word in brute_force.extract_alphabetic_words(text)
    ]
    actual = collect_sorted_rows(
        spelling_variants(spark, write_corpus(tmp_path, documents=rows))
    )
    assert actual == sort_rows(brute_force.find_spelling_variants(occurrences))
    assert ("y" * 8999, "y" * 9000, "y" * 9000, 5, 1, 25) in actual


@pytest.mark.parametrize("rule", [{"min_length": 3}, {"form_ratio": 1}])
def test_rejects_invalid_variant_rules(rule):
    with pytest.raises(ValueError):
        VariantRules(**rule)
