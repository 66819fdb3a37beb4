"""Sentence splitting and filtering for language identification.

Two kinds of sentence are filtered out. Duplicates within a text add no information, however often
they repeat. *Boilerplate*, such as a cookie notice or a licence, appears in documents of any
language and can outweigh the content of a short text (see Wenzek et al., "CCNet", 2019).

Sentences are normalized to their lowercase words, so digits and punctuation are ignored.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from halfstar.llm.arrays import (
    to_code_points,
    segment_counts,
    lengths_to_offsets,
    is_run_start,
)
from halfstar.llm.tasks import (
    Batches,
    map_batches,
    materialize_and_release,
    iter_text_blocks,
)
from halfstar.sources.scratch import release

# Sentence terminators: line breaks and Latin, CJK, Arabic and Indic end punctuation.
SENTENCE_ENDS = "\n\r.!?。！？؟۔।॥"

# About three words. Shorter sequences repeat by chance and are too short to represent a text.
MIN_LETTERS = 16

# A sentence is common in a language if it appears in at least this many of its texts, and those
# occurrences account for at least 1 / `RAREST_BOILERPLATE` of all sentences.
MIN_BOILERPLATE_TEXTS = 3
RAREST_BOILERPLATE = 1 << 22

# Small enough that a block's letter arrays fit in the CPU cache.
SPELLING_BLOCK_BYTES = 1 << 18

NO_BOILERPLATE = np.empty(0, np.int64)

_MARKS_END = 0x20000
_OTHER, _END, _MARK, _LETTER = range(4)


@cache
def _build_character_kind_table() -> np.ndarray:
    """Build a lookup table classifying code points as terminator, combining mark, letter or other."""
    is_letter = np.strings.isalpha(
        np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    )
    kinds = np.where(is_letter, np.uint8(_LETTER), np.uint8(_OTHER))
    kinds[[n for n in range(_MARKS_END) if unicodedata.category(chr(n))[0] == "M"]] = (
        _MARK
    )
    kinds[list(map(ord, SENTENCE_ENDS))] = _END
    return kinds


@dataclass(frozen=True)
class Sentences:
    """The sentences in a block of texts, with the length, row index and hash of each.

    `letters` concatenates all words in lowercase, each terminated by a 0. A text with no letters
    has no sentences.
    """

    letters: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        terminated = pc.binary_join_element_wise(
            pc.utf8_lower(texts.cast(pa.string())), "", "\n"
        )
        code_points = to_code_points(terminated)
        sizes = pc.utf8_length(terminated).to_numpy()
        kinds = _build_character_kind_table().take(code_points)
        offsets = lengths_to_offsets(sizes)
        has_letter = np.maximum.reduceat(kinds, offsets[:-1]) == _LETTER
        is_in_word = (kinds >= _MARK) & np.repeat(has_letter, sizes)
        keep_mask = is_in_word | np.roll(is_in_word, 1)
        letters = (code_points * is_in_word)[keep_mask]

        bounds = np.append(0, np.flatnonzero(kinds == _END) + 1)
        lengths = np.diff(bounds) - segment_counts(~keep_mask, bounds)
        rows = np.searchsorted(offsets, bounds[1:][lengths > 0]) - 1
        lengths = lengths[lengths > 0]
        buffer = memoryview(letters)
        spans = pairwise(lengths_to_offsets(lengths).tolist())
        hashes = np.array(
            [xxh3_64_intdigest(buffer[start:end]) for start, end in spans], np.uint64
        )
        return cls(letters, lengths, rows, hashes.view(np.int64), len(texts))

    def is_new(self) -> np.ndarray:
        """Return a mask marking the first occurrence of each sentence within its text."""
        order = np.argsort(self.hashes, stable=True)
        is_first = np.empty(len(self.rows), bool)
        is_first[order] = is_run_start(self.hashes[order], self.rows[order])
        return is_first

    def evidence(self, boilerplate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the `letters` of the filtered sentences and the letter count per text.

        Sentences are deduplicated within each text, and those in the sorted `boilerplate` hashes
        are dropped. A text keeps its boilerplate if fewer than `MIN_LETTERS` would remain.
        """
        is_first = self.is_new()
        upper = np.searchsorted(boilerplate, self.hashes, side="right")
        is_content = is_first & (upper == np.searchsorted(boilerplate, self.hashes))
        keep_mask = np.where(
            (self._sizes(is_content) >= MIN_LETTERS)[self.rows], is_content, is_first
        )
        return self.letters[np.repeat(keep_mask, self.lengths)], self._sizes(keep_mask)

    def _sizes(self, mask: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.lengths * mask, self.n_texts).astype(
            np.int64
        )


def _emit_sentences(batches: Batches) -> Batches:
    """Yield each text's distinct sentences with `n` = 1, plus a null-keyed total row per block."""
    for block in iter_text_blocks(batches, SPELLING_BLOCK_BYTES):
        sentences = Sentences.of(block["text"])
        eligible = sentences.is_new() & (sentences.lengths >= MIN_LETTERS)
        langs = block["lang"].take(sentences.rows[eligible])
        hashes = sentences.hashes[eligible]
        batch = pa.record_batch(
            [langs, hashes, np.ones_like(hashes)], ["lang", "hash", "n"]
        )
        yield batch
        yield pa.RecordBatch.from_pylist([{"n": len(batch)}], batch.schema)


def find_boilerplate(texts: DataFrame) -> np.ndarray:
    """Return the sorted hashes of sentences that are common in two or more languages.

    The sentences of each `text` are counted by `lang`; neither column may be null. Only hashes are
    shuffled, and a frequent hash only once per task. The frequency threshold bounds the result at
    `RAREST_BOILERPLATE` / 2 hashes (16 MB).
    """
    sentences = map_batches(
        texts, _emit_sentences, "lang string, hash bigint, n bigint"
    )
    counts = sentences.groupBy("lang", "hash").agg(F.sum("n").alias("n"))
    repeated = materialize_and_release(
        counts.where(F.col("n") >= MIN_BOILERPLATE_TEXTS)
    )
    total = repeated.where(F.isnull("hash")).select("n").scalar()
    common = repeated.where(F.col("n") >= total / RAREST_BOILERPLATE)
    boilerplate = (
        common.groupBy("hash").count().where("count > 1").select("hash").toArrow()
    )
    release(repeated)
    return np.sort(boilerplate["hash"].to_numpy())
