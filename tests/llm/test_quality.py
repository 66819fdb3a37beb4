"""Tests for the quality filter rules. The junk texts are synthetic."""

import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.llm.quality import (
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
)
from halfstar.llm.queries import quality_verdicts
from halfstar.llm.text_measures import COUNT_COLUMNS, measure_texts
from tests.llm.brute_force import (
    favourite_words,
    is_symbol_word,
    split_lowercase_words,
    split_words,
)
from tests.llm.made_up_corpus import (
    make_corpus_df,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.support import sort_rows, collect_sorted_rows, get_sample_data_dir

JUNK_TEXTS = [
    prose(100, 300).upper(),
    prose(101, 300).replace(" ", "### "),
    " ".join(str(n * 7919) for n in range(300)),
    prose(102, 300, "de"),
]
# A synthetic navigation menu that differs from prose only in its separators.
MENU_TEXT = prose(103, 40).replace(" ", " | ")


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def plain_classes(text: str) -> np.ndarray:
    def classify_character(character: str) -> int:
        category = unicodedata.category(character)
        if character in "\t\n\v\f\r" or character in "#*$%&|<>@\\_{}":
            category = "Z" if character.isspace() else "S"
        return 1 if category == "Lu" else "L_NZPSC".index(category[0].replace("M", "L"))

    counts = Counter(text)
    return np.bincount(
        list(map(classify_character, counts)), list(counts.values()), minlength=7
    )


def reference_word_bins(text: str, vocabulary: list[str]) -> np.ndarray:
    words = Counter(split_lowercase_words(text))
    counts = [
        *(words[w] for w in vocabulary),
        sum(words[w] for w in words if is_symbol_word(w)),
    ]
    return np.array([*counts, words.total() - sum(counts)])


def exceeds_divergence_limit(
    observed: np.ndarray, baseline: np.ndarray, limit: float, noise_factor: float
) -> bool:
    def entropy(probs: np.ndarray) -> float:
        return -sum(prob * np.log2(prob) for prob in probs if prob)

    p = observed / observed.sum()
    q = baseline / baseline.sum()
    divergence = entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2
    return divergence > limit**2 + noise_factor * (len(observed) - 1) / (
        8 * np.log(2) * observed.sum()
    )


def reference_verdicts(texts: list[str], originals: list[str]) -> list[bool]:
    """Return whether each text is kept, assuming all share one language and are copies of `originals`."""
    passing_texts = [text for text in originals if not reference_counts(text)[-1]]
    doc_freqs = Counter(
        word for text in passing_texts for word in favourite_words(text)
    )
    vocabulary = sorted(doc_freqs, key=lambda word: (-doc_freqs[word], word))[:32]
    baseline_classes = sum(map(plain_classes, passing_texts))
    baseline_words = sum(
        reference_word_bins(text, vocabulary) for text in passing_texts
    )

    def is_rejected(text: str) -> bool:
        observed = reference_word_bins(text, vocabulary)
        coarse_bins = (
            np.add.reduceat(bins, [0, len(bins) - 2, len(bins) - 1])
            for bins in (observed, baseline_words)
        )
        return (
            reference_counts(text)[-1]
            or len(text) >= 100
            and exceeds_divergence_limit(
                plain_classes(text), baseline_classes, 0.25, 10
            )
            or observed.sum() >= 50
            and (
                exceeds_divergence_limit(observed, baseline_words, 0.3, 2)
                or exceeds_divergence_limit(*coarse_bins, 0.3, 2)
            )
        )

    return [not is_rejected(text) for text in texts]


def test_verdicts_match_reference_across_noise_levels(large_scale_spark):
    def make_noisy_text(seed: int) -> str:
        # Synthetic noise: replace a seed-dependent fraction of words with numbers, uppercase, pipes or German.
        words = prose(seed, 8 + 3 * seed).split()
        junk = [str(7919**3 * seed), "SHOUTING", "|", "nicht"][seed % 4]
        noise_mask = np.random.default_rng(seed).random(len(words)) < seed % 11 / 25
        return " ".join(np.where(noise_mask, junk, words))

    originals = [
        *map(make_noisy_text, range(120)),
        *(prose(seed, 400) for seed in range(200, 260)),
    ]
    texts = originals + originals[5:9] * 30
    verdicts_df = evaluate_quality(
        make_corpus_df(large_scale_spark, "documents", documents(texts))
    )
    expected = reference_verdicts(texts, originals)
    assert [
        row[1] for row in collect_sorted_rows(verdicts_df.select("doc_id", "kept"))
    ] == expected
    assert 15 < expected[:120].count(False) < 105


def test_counts_match_reference(large_scale_spark):
    boundary_texts = [f"a b c d e {prose(30, n)} a b c d e" for n in (39, 40)]
    texts = [
        *boundary_texts,
        "a " * 5,
        "a " * 6,
        "a b c d e A b c d e",
        prose(31, 9),
        prose(31, 10),
        *JUNK_TEXTS,
    ]
    rows = make_edge_case_documents() + documents(texts)
    verdicts_df = evaluate_quality(make_corpus_df(large_scale_spark, "documents", rows))
    expected = sort_rows((doc_id, *reference_counts(text)) for doc_id, text, *_ in rows)
    assert (
        collect_sorted_rows(verdicts_df.select("doc_id", *COUNT_COLUMNS, "base_failed"))
        == expected
    )
    assert verdicts_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from(["a a a ", "b\n", *"aé A7\t.#😀\x1c"])).map(
                "".join
            ),
            st.sampled_from([None, "a", "b é"]),
        ),
        min_size=1,
    )
)
def test_metrics_are_independent_of_other_rows_in_batch(rows):
    texts, vocabularies = (pa.array(column, pa.string()) for column in zip(*rows))
    classes = ["abé", "A", "7", " \t\n", ".", "#😀", "\x1c"]
    for (text, vocabulary), actual in zip(
        rows, measure_texts(texts, vocabularies, 5).to_pylist()
    ):
        words = split_words(text.lower())
        vocabulary_counts = [words.count(word) for word in split_words(vocabulary)]
        assert (
            tuple(actual[name] for name in COUNT_COLUMNS) == reference_counts(text)[:-1]
        )
        assert actual["classes"] == [
            sum(c in members for c in text) for members in classes
        ]
        assert actual["words"] == [
            *vocabulary_counts,
            len(words) - sum(vocabulary_counts),
        ]


def test_jensen_shannon_distance_matches_definition(spark):
    def entropy(probs: np.ndarray) -> float:
        return -sum(prob * np.log2(prob) for prob in probs if prob)

    p = np.array([1, 0, 3]) / 4
    q = np.array([5, 2, 1]) / 8
    expected = [
        np.sqrt(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2),
        0,
        1,
        None,
    ]
    pairs = [
        ([1, 0, 3], [5, 2, 1]),
        ([1, 2, 0], [2, 4, 0]),
        ([1, 0], [0, 9]),
        ([0, 0], [1, 1]),
    ]
    distances = [jensen_shannon_distance(F.lit(a), F.lit(b)) for a, b in pairs]
    assert list(spark.range(1).select(*distances).first()) == pytest.approx(expected)


def test_drops_junk_even_when_its_duplicates_outnumber_prose(spark):
    clean = documents(prose(seed, 12 + 9 * seed) for seed in range(60))
    exempt = [
        (100, "1 2 3 4 5 6 7 8 9 10 11", "en", "src0", 0),
        (101, prose(0, 300, "de"), "de", "src0", 0),
        (102, prose(1, 300, "de"), None, "src0", 0),
    ]
    junk = documents(JUNK_TEXTS * 40) + [
        (103, JUNK_TEXTS[2], None, "src0", 0),
        (None, None, None, None, None),
    ]
    filtered_df = drop_low_quality(
        make_corpus_df(spark, "documents", clean + clean[:1] + exempt + junk)
    )
    assert collect_sorted_rows(filtered_df) == sort_rows(clean + clean[:1] + exempt)


def compute_verdicts_with(spark, extra_texts: list[str]) -> list:
    """Return the verdicts for the menu and 59 prose texts when evaluated alongside `extra_texts`."""
    rows = documents([MENU_TEXT, *map(prose, range(59)), *extra_texts])
    verdicts_df = evaluate_quality(make_corpus_df(spark, "documents", rows))
    return verdicts_df.where("doc_id < 60").orderBy("doc_id").collect()


def test_heavily_duplicated_long_document_does_not_affect_other_verdicts(spark):
    baseline, with_duplicates = (
        compute_verdicts_with(spark, [prose(104, 5000)] * n) for n in (1, 30)
    )
    assert [row.doc_id for row in with_duplicates if not row.kept] == [0]
    assert with_duplicates == baseline


def test_texts_failing_base_rules_do_not_affect_other_verdicts(spark):
    spam = [f"spam{n} " * 500 for n in range(40)]  # Synthetic test data.
    assert compute_verdicts_with(spark, spam) == compute_verdicts_with(spark, [])


def test_rejects_menu_even_when_its_separator_is_rare(spark):
    verdicts = compute_verdicts_with(
        spark, [f"{prose(104, 5000)} {n}" for n in range(30)]
    )
    assert [row.doc_id for row in verdicts if not row.kept] == [0]


def test_counts_symbol_only_words_in_any_script():
    texts = pa.array(["a | b » -- 😀", "é 漢字 ٣ 7 a| (b)", ""])
    metrics = measure_texts(texts, pa.nulls(3, pa.string()), 5)
    assert metrics.field("n_symbol_words").to_pylist() == [4, 0, 0]


def test_drops_keyword_lists_and_mislabelled_languages_of_at_least_fifty_words(spark):
    def make_junk_texts(n_words: int) -> list[str]:
        # Synthetic junk: German labelled as English, and prose with its stop words removed.
        keywords = [word for word in prose(n_words, 500).split() if len(word) > 4]
        return [prose(n_words, n_words, "de"), " ".join(keywords[:n_words])]

    clean = [prose(seed, 400 if seed < 40 else 50) for seed in range(90)]
    expected_texts = clean + make_junk_texts(49)
    rows = documents(
        expected_texts
        + make_junk_texts(50)
        + make_junk_texts(70)
        + make_junk_texts(150)
    )
    filtered_df = drop_low_quality(make_corpus_df(spark, "documents", rows))
    assert collect_sorted_rows(filtered_df) == sort_rows(documents(expected_texts))


def test_uses_trusted_documents_as_baseline(spark):
    trusted_df = make_corpus_df(spark, "documents", documents(map(prose, range(20))))
    texts = [prose(99, 300), *(prose(seed, 300, "de") for seed in range(30))]
    verdicts_df = evaluate_quality(
        make_corpus_df(spark, "documents", documents(texts)), trusted=trusted_df
    )
    assert collect_sorted_rows(verdicts_df.where("kept").select("doc_id")) == [(0,)]


def test_near_duplicate_junk_in_a_third_of_rows_does_not_skew_baseline(spark):
    data_dir = get_sample_data_dir("sf0.01")
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pandas()
    labelled = docs.merge(pq.read_table(f"{data_dir}/labels.parquet").to_pandas())
    base_passed = labelled[[not reference_counts(text)[-1] for text in labelled.text]]
    junk = max(
        base_passed[base_passed.quality == 0].itertuples(),
        key=lambda row: len(row.text),
    )
    near_duplicates = [
        (-n, f"{junk.text} p{n}", junk.lang) for n in range(1, len(docs) // 2 + 1)
    ]
    corpus_df = make_corpus_df(
        spark, "documents", [*docs.itertuples(index=False), *near_duplicates]
    )

    kept_ids = [
        row.doc_id for row in drop_low_quality(corpus_df).select("doc_id").collect()
    ]
    keep_rates = base_passed.doc_id.isin(kept_ids).groupby(base_passed.quality).mean()
    assert min(kept_ids) >= 0 and keep_rates[1] >= 0.99 and keep_rates[0] < 0.1


def test_verdicts_agree_with_sample_labels(spark):
    labels = pq.read_table(f"{get_sample_data_dir('sf0.1')}/labels.parquet").to_pandas()
    verdicts = (
        quality_verdicts(spark, get_sample_data_dir("sf0.1"))
        .toArrow()
        .to_pandas()
        .merge(labels)
    )
    keep_rates = verdicts[~verdicts.base_failed].groupby("quality").kept.mean()
    assert keep_rates[1] > 0.995 and keep_rates[0] < 0.1
