import pyarrow as pa
import pytest

from halfstar.llm.reference_texts import build_vocabularies, select_representatives
from halfstar.llm.text_measures import sketch_texts
from tests.llm.brute_force import favourite_words
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, prose
from tests.support import collect_sorted_rows

SKETCH_SCHEMA = "content struct<lang string, hash bigint>, bands array<bigint>, favourites array<string>"


def compute_sketches(*texts: str) -> list[dict]:
    return sketch_texts(pa.array(texts), 5).to_pylist()


def test_sketch_top_words_and_bands_are_independent_of_batch():
    texts = [
        "",
        *filter(None, EDGE_CASE_TEXTS),
        prose(0),
        prose(1, 5_000),
        "The the | | É é 7 7",
        "a",
    ]
    sketches = compute_sketches(*texts)
    assert [set(sketch["favourites"]) for sketch in sketches] == list(
        map(favourite_words, texts)
    )
    assert [sketch["bands"] for sketch in sketches] == [
        compute_sketches(text)[0]["bands"] for text in texts
    ]


@pytest.mark.parametrize("n_words", [12, 100, 2_000])
def test_only_near_duplicates_share_an_lsh_band(n_words):
    words = prose(0, n_words).split()
    near_duplicates = [
        " ".join(
            [*(w if (i + n) % 50 else "new" for i, w in enumerate(words, 1)), f"p{n}"]
        )
        for n in range(37)
    ]
    original, *others = compute_sketches(
        " ".join(words), *near_duplicates, *(prose(n, n_words) for n in range(1, 38))
    )
    has_shared_band = [
        bool(set(original["bands"]) & set(other["bands"])) for other in others
    ]
    assert has_shared_band == [True] * 37 + [False] * 37


def test_selects_lowest_hash_as_group_representative(spark):
    bands_by_hash = {1: [10, 11], 2: [11, 12], 3: [12, 13], 4: [14], 5: [], 6: []}
    rows = [(("en", n), bands, ["a"]) for n, bands in bands_by_hash.items()] * 2 + [
        ((None, 2), [11], [])
    ]
    representatives_df = select_representatives(
        spark.createDataFrame(rows, SKETCH_SCHEMA)
    ).select("content.*")
    assert collect_sorted_rows(representatives_df) == [
        (None, 2),
        ("en", 1),
        ("en", 4),
        ("en", 5),
        ("en", 6),
    ]


def test_vocabulary_selects_top_words_by_document_frequency(spark):
    top_words = [
        ("en", "zyx"),
        ("en", "zb"),
        ("en", "zy"),
        ("de", "q"),
        ("fr", ""),
        (None, "a"),
    ]
    rows = [((lang, n), [], list(words)) for n, (lang, words) in enumerate(top_words)]
    vocabularies_df = build_vocabularies(spark.createDataFrame(rows, SKETCH_SCHEMA), 3)
    assert collect_sorted_rows(vocabularies_df) == [("de", "q"), ("en", "b y z")]
