"""Language identification for monolingual and multilingual documents.

Each language is modeled by its character n-gram frequencies, which Spark counts over all labelled
texts. N-grams are hashed into a fixed number of buckets, so model size is independent of corpus
size. At inference time, a text's letters are split into short spans, each span is scored against
every language, and `language_mixture` estimates the proportions. Duplicate sentences and
boilerplate are excluded from both training and inference (see `sentences`). Texts are processed
within their partitions and never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import build_list_array, lengths_to_offsets
from halfstar.llm.language_mixture import Spans, main_language_score, select_languages
from halfstar.llm.sentences import (
    NO_BOILERPLATE,
    SPELLING_BLOCK_BYTES,
    Sentences,
    find_boilerplate,
)
from halfstar.llm.tables import sanitize_text
from halfstar.llm.tasks import Batches, map_batches, iter_text_blocks, make_text_udf
from halfstar.sources.scratch import materialize, release

UNDETERMINED = "und"

GRAM_ORDERS = 4
BUCKET_BITS = 18

# Maximum number of model parameters. With more than 64 languages, buckets are merged to fit.
MAX_MODEL_CELLS = 1 << 24
MAX_LANGUAGES = 1 << 14

# Fraction of each language's probability mass treated as noise and spread uniformly over buckets.
SMOOTHING = 0.01

# About four words. Longer spans classify more reliably; shorter ones track language switches better.
SPAN_LETTERS = 24

# Each additional language must raise a text's log-likelihood by more than PENALTY * log(length).
PENALTY = 4.0

_RESULT_TYPE = (
    "lang_pred string, score double, languages array<struct<lang string, share double>>"
)
_ODD_MULTIPLIERS = np.uint32(0x01000193), np.uint32(0x9E3779B1)
_CELLS_AT_ONCE = 1 << 20
_OPEN_TALLIES = 32


def _hash_ngram_buckets(letters: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Yield, for each order, the hash bucket of the n-gram ending at each letter or 0 terminator.

    N-grams do not cross word boundaries.
    """
    rolling_mult, bucket_mult = _ODD_MULTIPLIERS
    prefix_hash = np.zeros_like(letters)
    is_in_word = letters > 0
    for order in range(GRAM_ORDERS):
        ngram_hash = (prefix_hash + letters) * rolling_mult
        yield (ngram_hash + np.uint32(order)) * bucket_mult >> np.uint32(32 - bits)
        prefix_hash = np.roll(ngram_hash * is_in_word, 1)


def _count_ngrams(batches: Batches, boilerplate: np.ndarray) -> Batches:
    counts_by_lang = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))

    def flush_counts() -> Batches:
        while counts_by_lang:
            lang, counts = counts_by_lang.popitem()
            buckets = np.flatnonzero(counts)
            columns = [pa.repeat(lang, len(buckets)), buckets, counts[buckets]]
            yield pa.record_batch(columns, ["lang", "bucket", "n"])

    for block in iter_text_blocks(batches, SPELLING_BLOCK_BYTES):
        for lang in block["lang"].unique().to_pylist():
            sentences = Sentences.of(
                block["text"].filter(pc.equal(block["lang"], lang))
            )
            letters, _ = sentences.evidence(boilerplate)
            for buckets in _hash_ngram_buckets(letters, BUCKET_BITS):
                np.add.at(counts_by_lang[lang], buckets, 1)
            if len(counts_by_lang) > _OPEN_TALLIES:
                yield from flush_counts()
    yield from flush_counts()


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram model with sorted `languages` and a bucket-by-language log-probability matrix.

    `boilerplate` holds the sorted hashes of sentences that were frequent in several languages.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    boilerplate: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, discount_boilerplate: bool = True) -> "LanguageModel":
        """Train on the full `text` of every row with a non-null `lang`, including duplicate rows.

        Languages whose texts contain no letters are skipped, and empty input gives a model with no
        languages. Raises `ValueError` if there are more than `MAX_LANGUAGES`. If
        `discount_boilerplate` is false, boilerplate is counted as regular text, which saves a pass.
        """
        texts = docs.where(F.isnotnull("lang")).select(
            "lang", sanitize_text().alias("text")
        )
        boilerplate = (
            find_boilerplate(texts) if discount_boilerplate else NO_BOILERPLATE
        )
        count_ngrams = partial(_count_ngrams, boilerplate=boilerplate)
        partial_counts = map_batches(
            texts, count_ngrams, "lang string, bucket bigint, n bigint"
        )
        counts = materialize(
            partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        )
        distinct_langs = counts.select("lang").distinct().limit(MAX_LANGUAGES + 1)
        languages = sorted(row.lang for row in distinct_langs.collect())
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")

        bits = min(
            BUCKET_BITS, (MAX_MODEL_CELLS // max(len(languages), 1)).bit_length() - 1
        )
        bucket = F.shiftright("bucket", BUCKET_BITS - bits).alias("bucket")
        cells = counts.groupBy("lang", bucket).agg(F.sum("n").alias("n")).toArrow()
        release(counts)
        table = np.zeros((1 << bits, len(languages)))
        lang_idx = pc.index_in(cells["lang"], pa.array(languages, pa.string()))
        table[cells["bucket"].to_numpy(), lang_idx.to_numpy()] = cells["n"].to_numpy()
        probabilities = (1 - SMOOTHING) * table / table.sum(axis=0) + SMOOTHING / len(
            table
        )
        return cls(
            tuple(languages), np.log(probabilities).astype(np.float32), boilerplate
        )

    def identify(self, docs: DataFrame, penalty: float = PENALTY) -> DataFrame:
        """Add `lang_pred`, its `score` in [0, 1], and all `languages` detected in each `text`.

        `languages` lists each `lang` with its `share` of the text's distinct non-boilerplate
        sentences, in descending order of share with ties in model order. If a text has very little
        such content, its boilerplate is used as well. Null texts and texts without letters get
        `und`, a score of 0 and an empty list, as do all texts if the model has no languages. Texts
        are not truncated, and each result depends only on that row's text. Existing columns with
        these three names are replaced, and empty input returns no rows.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        block_bytes = _CELLS_AT_ONCE // max(len(self.languages), 1)

        def predict_block(texts: pa.Array) -> pa.Array:
            return broadcast_model.value.judge(texts, penalty)

        predict_udf = make_text_udf(
            docs.sparkSession, predict_block, _RESULT_TYPE, block_bytes
        )
        row_struct = F.struct("*").alias("row")
        df = docs.drop("lang_pred", "score", "languages")
        return df.select(
            row_struct, predict_udf(sanitize_text()).alias("found")
        ).select("row.*", "found.*")

    def score_spans(self, letters: np.ndarray, sizes: np.ndarray) -> Spans:
        """Split each text evenly into spans and score them, averaging over the n-gram orders."""
        counts = -(-sizes // SPAN_LETTERS)
        row = np.repeat(np.arange(len(sizes)), counts)
        starts = (
            (np.arange(len(row)) - lengths_to_offsets(counts)[row])
            * sizes[row]
            // counts[row]
        )
        bounds = np.append(lengths_to_offsets(sizes)[row] + starts, len(letters))

        table, span_scores = self.log_probabilities, []
        buckets_by_order = list(
            _hash_ngram_buckets(letters, len(table).bit_length() - 1)
        )
        chunk_size = max(_CELLS_AT_ONCE // SPAN_LETTERS // len(self.languages), 1)
        for chunk_start in range(0, len(row), chunk_size):
            chunk = bounds[chunk_start : chunk_start + chunk_size + 1]
            scores = sum(
                table.take(buckets[chunk[0] : chunk[-1]], axis=0)
                for buckets in buckets_by_order
            )
            span_scores.append(np.add.reduceat(scores, chunk[:-1] - chunk[0]))
        return Spans.of(np.concatenate(span_scores) / GRAM_ORDERS, counts)

    def judge(self, texts: pa.Array, penalty: float = PENALTY) -> pa.Array:
        """Compute the three output columns of `identify` for one block of texts."""
        letters, sizes = Sentences.of(texts).evidence(self.boilerplate)
        labels = pa.array([*self.languages, UNDETERMINED])
        shares = np.zeros((len(texts), len(labels)))
        scores = np.zeros(len(texts))
        is_scorable = (sizes > 0) & bool(self.languages)
        if is_scorable.any():
            spans = self.score_spans(letters, sizes[is_scorable])
            shares[is_scorable, :-1] = select_languages(
                spans, penalty * np.log(sizes[is_scorable])
            )
            scores[is_scorable] = main_language_score(spans, shares[is_scorable, :-1])

        row, lang = np.nonzero(shares)
        lang = lang[np.lexsort([-shares[row, lang], row])]
        pairs = pa.StructArray.from_arrays(
            [labels.take(lang), shares[row, lang]], ["lang", "share"]
        )
        lang_pred = labels.take(
            np.where(is_scorable, shares.argmax(axis=1), len(self.languages))
        )
        columns = [lang_pred, scores, build_list_array(row, pairs, len(texts))]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "languages"])
