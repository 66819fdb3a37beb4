"""Tests for language identification. The languages and their texts are synthetic."""

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from halfstar.llm import language_id
from halfstar.llm.language_id import LanguageModel
from halfstar.llm.language_mixture import Spans, select_languages
from halfstar.llm.queries import document_languages
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, make_corpus_df, write_corpus
from tests.support import collect_sorted_rows, get_sample_data_dir

# The first two languages share an alphabet, so only higher-order n-grams distinguish them.
SYLLABLES = {
    "open": "ba ke li mo nu ra".split(),
    "closed": "ab ek il om un ar".split(),
    "cyrillic": "ба ке ли мо ну ра".split(),
    "devanagari": "कि मो नु रा बे".split(),
}
TEXTS_WITHOUT_LETTERS = [None, "", " \n", "12 + 34 = 46!", "😀 ½ ²", "́"]


def generate_text(lang: str, seed: int, n_words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


def make_labelled_documents() -> list[tuple]:
    langs = list(SYLLABLES) * 15
    return [(n, generate_text(lang, n), lang, "web", 0) for n, lang in enumerate(langs)]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    unusable_rows = [
        (None, None, "none"),
        (1, "123", "digits"),
        (2, "unlabelled words", None),
    ]
    return LanguageModel.fit(
        make_corpus_df(spark, "documents", make_labelled_documents() + unusable_rows)
    )


def classify_texts(model: LanguageModel, *texts: str) -> list[dict]:
    return model.judge(pa.array(texts)).to_pylist()


def test_fit_learns_only_languages_with_letters(model):
    assert model.languages == tuple(sorted(SYLLABLES))
    assert np.exp(model.log_probabilities, dtype=float).sum(axis=0) == pytest.approx(
        1, rel=1e-4
    )


@pytest.mark.parametrize("lang", SYLLABLES)
@pytest.mark.parametrize("n_words", [2, 50, 50_000])
def test_identifies_monolingual_text_regardless_of_case(model, lang, n_words):
    text = generate_text(lang, -1, n_words)
    result, uppercase_result = classify_texts(
        model, text, text.upper().replace(" ", ", 7 ")
    )
    assert (
        result == uppercase_result
        and result["lang_pred"] == lang
        and result["score"] > 0.9
    )
    assert result["languages"] == [{"lang": lang, "share": 1.0}]


@pytest.mark.parametrize(
    "words",
    [
        {"open": 700, "closed": 300},
        {"closed": 500, "devanagari": 300, "cyrillic": 200},
        {"open": 980, "cyrillic": 20},
    ],
)
def test_recovers_language_shares_of_multilingual_text(model, words):
    (result,) = classify_texts(
        model, " ".join(generate_text(lang, 0, words[lang]) for lang in reversed(words))
    )
    shares = {entry["lang"]: 1000 * entry["share"] for entry in result["languages"]}
    assert list(shares) == list(words) and shares == pytest.approx(words, abs=6)
    assert 1000 * result["score"] == pytest.approx(words[result["lang_pred"]], abs=6)


def test_repeated_sentence_is_counted_once(model):
    base_text = f"{generate_text('open', 1, 20)}. {generate_text('closed', 2, 4)}."
    (result,) = classify_texts(
        model, base_text + f" {generate_text('closed', 2, 4).upper()}!" * 500
    )
    assert result["lang_pred"] == "open" and [result] == classify_texts(
        model, base_text
    )


def test_boilerplate_does_not_outweigh_short_text(spark):
    boilerplate = (
        f"{generate_text('closed', -2, 30)}. {generate_text('closed', -3, 30)}"
    )
    rows = [
        (n, f"{text}\n{boilerplate} {1990 + n}", lang)
        for n, text, lang, *_ in make_labelled_documents()
    ]
    docs_df = make_corpus_df(spark, "documents", rows)
    texts = [f"{generate_text(lang, -1, 5)}\n{boilerplate}" for lang in SYLLABLES] + [
        boilerplate,
        f"{boilerplate}. ба",
    ]

    def predict_languages(model: LanguageModel) -> list[str]:
        return [result["lang_pred"] for result in classify_texts(model, *texts)]

    assert predict_languages(LanguageModel.fit(docs_df)) == [
        *SYLLABLES,
        "closed",
        "closed",
    ]
    assert set(
        predict_languages(LanguageModel.fit(docs_df, discount_boilerplate=False))
    ) == {"closed"}


def test_batch_predictions_match_single_text_predictions(model):
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        generate_text("open", 1) + generate_text("closed", 2),
        "ba",
        "7",
    ]
    assert classify_texts(model, *texts) == [
        classify_texts(model, text)[0] for text in texts
    ]


def test_unknown_letters_score_low(model):
    assert classify_texts(model, "漢字")[0]["score"] < 0.7


@pytest.mark.parametrize("seed", range(12))
def test_select_languages_matches_exhaustive_subset_search(seed):
    rng, penalty = np.random.default_rng(seed), 12.0
    true_labels = rng.choice(4, size=40, p=rng.dirichlet([0.4] * 4))
    spans = Spans.of(
        rng.normal(size=(40, 4)) + 9 * np.eye(4)[true_labels], np.array([40])
    )

    def score_subset(languages: tuple) -> tuple[float, list]:
        shares = np.isin(range(4), languages) / len(languages)
        for _ in range(500):
            joint = spans.likelihoods * shares
            shares = (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)
        return np.log(spans.likelihoods @ shares).sum() - penalty * len(
            languages
        ), list(shares)

    _, best_shares = max(
        score_subset(subset)
        for n in range(1, 5)
        for subset in combinations(range(4), n)
    )
    assert select_languages(spans, np.array([penalty]))[0] == pytest.approx(
        best_shares, abs=1e-6
    )


def test_model_size_is_bounded_with_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MODEL_CELLS", 1 << 16)
    rows = [(n, f"{chr(0x4E00 + n) * 3} " * 9, f"lang{n}") for n in range(50)]
    bounded_model = LanguageModel.fit(
        make_corpus_df(spark, "documents", rows).coalesce(1)
    )
    assert bounded_model.log_probabilities.shape == (1024, 50)
    results = classify_texts(bounded_model, *(text for _, text, _ in rows))
    assert [row["lang_pred"] for row in results] == [lang for *_, lang in rows]


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = make_corpus_df(spark, "documents", [(1, "some words"), (2, None)])
    predictions_df = LanguageModel.fit(docs_df).identify(
        docs_df.withColumnRenamed("source", "score")
    )
    assert [row[-3:] for row in collect_sorted_rows(predictions_df)] == [
        ("und", 0.0, [])
    ] * 2


def test_held_out_rows_do_not_leak_into_training(spark, tmp_path_factory):
    rows = make_labelled_documents() + [
        (100 + n, text, "open") for n, text in enumerate(TEXTS_WITHOUT_LETTERS)
    ]
    relabelled_rows = [
        (*row[:2], "leak", "elsewhere") if is_held_out(row[0]) else row for row in rows
    ]
    results, relabelled_results = (
        collect_sorted_rows(
            document_languages(
                spark, write_corpus(tmp_path_factory.mktemp("d"), documents=r)
            )
        )
        for r in (rows, relabelled_rows)
    )
    expected_langs = [row[2] for row in make_labelled_documents()] + ["und"] * len(
        TEXTS_WITHOUT_LETTERS
    )
    assert results == relabelled_results
    assert [row[1:3] for row in results] == [
        (is_held_out(r[0]), lang) for r, lang in zip(rows, expected_langs)
    ]


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pandas()
    predictions = (
        document_languages(spark, data_dir)
        .drop("languages")
        .toArrow()
        .to_pandas()
        .merge(docs)
    )
    scored = predictions[predictions.held_out & (predictions.lang_pred != "und")]
    assert len(predictions) == len(docs) and predictions.score.between(0, 1).all()
    assert len(scored) > 200 and (scored.lang_pred == scored.lang).mean() > 0.98
