"""Find all word pairs at edit distance one, using an inverted index of variable-length grams.

Based on Li, Wang and Yang, "VGRAM" (2007). Here a gram is specific to one word length and one
position, so its frequency equals the length of its posting list.

1. The dictionary is a trie of grams, pruned by frequency: only frequent grams are extended.
2. A word is decomposed into the longest gram in the trie at each of its positions.
3. An edit changes only the grams that cover it. The maximum number of grams overlapping at any
   position is the word's `affected` bound, and a word one edit away shares all its other grams.
4. A lookup merges a word's posting lists without scanning the long ones. It probes the two
   shortest whose grams cannot both be affected by one edit, and checks the remaining lists
   against each posting's `signature`.
5. Candidates missing from no more lists than their bound allows are verified by edit distance.

No gram covers more than half a word, so two such lists always exist and no pair is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import to_code_points, splitmix64_hash
from halfstar.llm.tasks import Batches, map_batches

MIN_GRAM_LENGTH = 2
MIN_WORD_LENGTH = 2 * MIN_GRAM_LENGTH

# Longer words pack several characters into each position, which bounds the postings per word.
MAX_POSITIONS = 16

_POSTING_SCHEMA = (
    "word string, n bigint, gram bigint, list_size bigint, signature bigint"
)


@dataclass(frozen=True)
class GramIndexSettings:
    """Index tuning parameters. They affect how work is distributed, never which pairs are found.

    A gram is frequent if it occurs in more than `list_words` words. That threshold is raised until
    at most `max_frequent` grams of each of the seven widths can exceed it, which bounds the
    dictionary size. A posting list that is still longer than `block_words` is split into blocks
    and searched by multiple tasks.
    """

    list_words: int = 48
    max_frequent: int = 250_000
    block_words: int = 512


class Grams(NamedTuple):
    """Gram key, end position and posting list size (0 if infrequent), per word and position."""

    key: np.ndarray
    end: np.ndarray
    list_size: np.ndarray

    @property
    def start(self) -> np.ndarray:
        return np.arange(self.key.shape[1])

    def signature(self) -> np.ndarray:
        """Return a 64-bit mask per word, with a bit set for each of its grams."""
        return np.bitwise_or.reduce(np.int64(1) << (self.key & 63), axis=1)

    def affected(self) -> np.ndarray:
        """Return the maximum number of grams that a single edit can change in each word."""
        positions = np.arange(len(self.start) + MIN_GRAM_LENGTH - 1)[:, None, None]
        return (
            ((self.start <= positions) & (positions < self.end)).sum(axis=2).max(axis=0)
        )


def _encode_positions(code_points: np.ndarray) -> tuple[np.ndarray, int]:
    """Return an integer code per word and position, and the number of characters per position."""
    stride = -(-code_points.shape[1] // MAX_POSITIONS)
    padded = np.pad(
        code_points.astype(np.int64), [(0, 0), (0, -code_points.shape[1] % stride)]
    )
    weights = splitmix64_hash(np.arange(1, stride + 1)) | 1
    return padded.reshape(len(code_points), -1, stride) @ weights, stride


@dataclass(frozen=True)
class GramDictionary:
    """Sorted `keys` of the frequent grams (the trie's inner nodes), with posting list `sizes`."""

    keys: np.ndarray
    sizes: np.ndarray

    @classmethod
    def build(
        cls, words: DataFrame, settings: GramIndexSettings = GramIndexSettings()
    ) -> "GramDictionary":
        """Build the trie level by level, counting the grams of every distinct `word` per level."""
        n_postings = words.agg(
            F.sum(F.least(F.length("word"), F.lit(MAX_POSITIONS)))
        ).first()[0]
        threshold = max(settings.list_words, (n_postings or 0) // settings.max_frequent)
        dictionary = cls(*np.zeros((2, 0), np.int64))
        for width in range(MIN_GRAM_LENGTH, MAX_POSITIONS // 2 + 1):
            broadcast_dictionary = words.sparkSession.sparkContext.broadcast(dictionary)
            count_grams = partial(
                _count_grams, dictionary=broadcast_dictionary, width=width
            )
            partial_counts = map_batches(
                words.select("word"), count_grams, "gram bigint, n bigint"
            )
            totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n"))
            frequent = totals.where(F.col("n") > threshold).toArrow()
            if not len(frequent):
                break
            keys = np.append(dictionary.keys, frequent["gram"])
            order = np.argsort(keys)
            dictionary = cls(
                keys[order], np.append(dictionary.sizes, frequent["n"])[order]
            )
        return dictionary

    def _list_sizes(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros_like(keys)
        idx = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[idx] == keys, self.sizes[idx], 0)

    def decompose(self, code_points: np.ndarray) -> Grams:
        """Decompose equal-length words, given as the rows of a code point matrix, into grams."""
        codes, _ = _encode_positions(code_points)
        n_positions = codes.shape[1]
        shape = len(codes), n_positions - MIN_GRAM_LENGTH + 1
        row, start = (axis.ravel() for axis in np.indices(shape))
        key = splitmix64_hash(code_points.shape[1] * MAX_POSITIONS + start)
        end = start.copy()
        list_size = np.zeros_like(start)
        active = np.arange(len(start))
        for width in range(1, n_positions // 2 + 1):
            key[active] = splitmix64_hash(key[active] + codes[row[active], end[active]])
            end[active] += 1
            if width >= MIN_GRAM_LENGTH:
                list_size[active] = self._list_sizes(key[active])
                active = active[(list_size[active] > 0) & (end[active] < n_positions)]
        return Grams(key.reshape(shape), end.reshape(shape), list_size.reshape(shape))


def _group_by_word_length(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split each batch by word length, yielding the rows and their words as a code point matrix."""
    for batch in batches:
        lengths = pc.utf8_length(batch["word"]).to_numpy()
        for length in np.unique(lengths):
            rows = batch.filter(lengths == length)
            yield rows, to_code_points(rows["word"]).reshape(len(rows), length)


def _count_grams(batches: Batches, dictionary: Broadcast, width: int) -> Batches:
    for _, code_points in _group_by_word_length(batches):
        if code_points.shape[1] >= 2 * width:
            grams = dictionary.value.decompose(code_points)
            gram_counts = np.unique(
                grams.key[grams.end - grams.start == width], return_counts=True
            )
            yield pa.record_batch(list(gram_counts), ["gram", "n"])


def _build_posting_batch(
    words: pa.RecordBatch,
    grams: Grams,
    row: np.ndarray,
    start: np.ndarray,
    **word_columns: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per selected gram, with its word and that word's values in `word_columns`."""
    columns = {name: words[name].take(row) for name in ("word", "n")}
    columns |= {"gram": grams.key[row, start], "list_size": grams.list_size[row, start]}
    return pa.record_batch(
        columns | {name: values[row] for name, values in word_columns.items()}
    )


def _emit_postings(batches: Batches, dictionary: Broadcast) -> Batches:
    for words, code_points in _group_by_word_length(batches):
        grams = dictionary.value.decompose(code_points)
        all_indices = (axis.ravel() for axis in np.indices(grams.key.shape))
        yield _build_posting_batch(
            words,
            grams,
            *all_indices,
            signature=grams.signature(),
            affected=grams.affected(),
        )


def _emit_probes(batches: Batches, dictionary: Broadcast) -> Batches:
    """Emit two probes per word for words of equal length, and two for words one character shorter.

    A word one edit away shares this word's prefix before the edit and its suffix after it. The
    first probe therefore finds the matches that share the prefix up to `cut`, and the second,
    further to the right, finds all the others.
    """
    for words, code_points in _group_by_word_length(batches):
        row = np.arange(len(words))
        length = code_points.shape[1]
        for n_deleted in range(1 + (length > MIN_WORD_LENGTH)):
            head = dictionary.value.decompose(code_points[:, : length - n_deleted])
            tail = dictionary.value.decompose(code_points[:, 1:]) if n_deleted else head
            scan_cost = head.list_size[:, :, None] + tail.list_size[:, None, :]
            scan_cost = np.where(head.end[:, :, None] <= tail.start, scan_cost, np.inf)
            head_start, tail_start = np.divmod(
                scan_cost.reshape(len(row), -1).argmin(axis=1), len(tail.start)
            )
            common_cols = {
                "signature": head.signature() | tail.signature(),
                "cut": head.end[row, head_start].astype(np.int32)
                * _encode_positions(code_points[:1, n_deleted:])[1],
                "is_longer": np.full(len(row), bool(n_deleted)),
            }
            yield _build_posting_batch(
                words,
                head,
                row,
                head_start,
                **common_cols,
                agrees=np.ones(len(row), bool),
            )
            yield _build_posting_batch(
                words,
                tail,
                row,
                tail_start,
                **common_cols,
                agrees=np.zeros(len(row), bool),
            )


def find_one_edit_pairs(
    words: DataFrame, settings: GramIndexSettings = GramIndexSettings()
) -> DataFrame:
    """Return `word`, `n`, `other` and `other_n` once for each pair of words at edit distance one.

    `words` must have distinct `word` values of at least `MIN_WORD_LENGTH` code points, each with
    its `n`. It is scanned several times, so it should be materialized.
    """
    dictionary = words.sparkSession.sparkContext.broadcast(
        GramDictionary.build(words, settings)
    )
    posting_schema = f"{_POSTING_SCHEMA}, affected bigint"
    probe_schema = f"{_POSTING_SCHEMA}, cut int, is_longer boolean, agrees boolean"
    postings = map_batches(
        words, partial(_emit_postings, dictionary=dictionary), posting_schema
    )
    probes = map_batches(
        words, partial(_emit_probes, dictionary=dictionary), probe_schema
    )

    n_blocks = F.greatest(F.ceil(F.col("list_size") / settings.block_words), F.lit(1))
    salted_postings = postings.select(
        "gram",
        F.pmod(F.xxhash64("word"), n_blocks).alias("block"),
        F.col("word").alias("other"),
        F.col("n").alias("other_n"),
        F.col("signature").alias("other_signature"),
        "affected",
    )
    replicated_probes = probes.withColumn(
        "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    # Use a single CASE expression so the cheap filters are evaluated before the edit distance.
    is_match = """CASE
        WHEN bit_count(other_signature & ~signature) > affected THEN false
        WHEN NOT is_longer AND word >= other THEN false
        WHEN levenshtein(word, other, 1) != 1 THEN false
        ELSE startswith(other, left(word, cut)) = agrees END"""
    candidates = replicated_probes.join(
        salted_postings.hint("merge"), ["gram", "block"]
    )
    return candidates.where(is_match).select("word", "n", "other", "other_n")
