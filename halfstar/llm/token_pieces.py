"""Tokenise documents and split the token ids into pieces that fit a training sequence."""

import json
import re
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from halfstar.llm.arrays import (
    get_byte_buffer,
    binary_array_from_offsets,
    lengths_to_offsets,
)
from halfstar.llm.tables import sanitize_text
from halfstar.llm.tasks import Batches, map_batches, iter_text_blocks
from halfstar.llm.vocabularies import load_tokenizer

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# Size limit of each worker's word-to-ids cache. Frequent words appear early, so nothing is evicted.
MAX_CACHE_BYTES = 24 << 20

# Normalisers, pre-tokenisers and regex patterns known to process a word independently of its
# position and to leave words consisting only of a-z unchanged.
_WORD_LEVEL_STEPS = frozenset(
    "NFC NFD NFKC NFKD Lowercase StripAccents BertNormalizer "
    "Whitespace WhitespaceSplit BertPreTokenizer Punctuation Digits".split()
)
_WORD_LEVEL_PATTERNS = (
    r"\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
)


def _is_word_level_step(step: dict | None) -> bool:
    match step:
        case None:
            return True
        case {"normalizers": steps} | {"pretokenizers": steps}:
            return all(map(_is_word_level_step, steps))
        case {"type": "Split" | "Replace", "pattern": {"Regex": pattern}}:
            return pattern in _WORD_LEVEL_PATTERNS and step.get("content", " ") == " "
        case {"type": "ByteLevel"}:
            return not step["add_prefix_space"]
    return step["type"] in _WORD_LEVEL_STEPS


class TextEncoder:
    """Encodes texts with the `tokenizers` library, without special tokens, truncation or padding.

    If the tokeniser splits on whitespace and discards it, a text's ids are the concatenated ids of
    its words, so each distinct word is encoded only once. Other tokenisers encode the full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return load_tokenizer(self._definition)

    @cached_property
    def is_wordwise(self) -> bool:
        config = json.loads(self._definition)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        probe = (
            pre_tokenizer.pre_tokenize_str("a b\tc\nd\ve\ff\rg")
            if pre_tokenizer
            else []
        )
        return (
            [word for word, _ in probe] == list("abcdefg")
            and _is_word_level_step(config["normalizer"])
            and _is_word_level_step(config["pre_tokenizer"])
            and not any(
                re.search(r"\s|^\w+$", token["content"])
                for token in config["added_tokens"]
            )
        )

    def _ids(self, string: str) -> bytes:
        if (
            self.is_wordwise
            and string.isascii()
            and string.isalpha()
            and string.islower()
        ):
            ids = [token.id for token in self._tokenizer.model.tokenize(string)]
        else:
            ids = self._tokenizer.encode_batch_fast([string], add_special_tokens=False)[
                0
            ].ids
        return array("I", ids).tobytes()

    def _encode_each(self, strings: pa.Array) -> pa.Array:
        return pa.array(map(self._ids, strings.to_pylist()), pa.binary())

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words))
        uncached_words = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        new_entries = pa.table(
            [uncached_words, self._encode_each(uncached_words)],
            schema=self._known.schema,
        )
        if (
            len(uncached_words)
            and self._known.nbytes + new_entries.nbytes <= MAX_CACHE_BYTES
        ):
            self._known = pa.concat_tables([self._known, new_entries])
        lookup = pa.concat_tables([cache_hits, new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if self.is_wordwise:
            words = pc.ascii_split_whitespace(texts)
            encoded = words.flatten().dictionary_encode()
            data, offsets = get_byte_buffer(
                self._encode_distinct(encoded.dictionary).take(encoded.indices)
            )
            offsets = offsets[words.offsets.to_numpy()]
        else:
            data, offsets = get_byte_buffer(self._encode_each(texts))
        return data.view(np.uint32), offsets // ID_TYPE.itemsize


def tokenize_into_pieces(
    docs_df: DataFrame, tokenizer_path: str, max_length: int, end_id: int = 0
) -> DataFrame:
    """Tokenise each text, append `end_id`, and split the ids into pieces of `max_length`.

    Returns rows of `PIECE_SCHEMA`. Only a document's last piece may be shorter. `start` is the
    piece's token offset within the document. Null or empty text produces only `end_id`. Every row,
    including duplicates, is treated as a document, other columns are ignored, and empty input
    returns no rows. `tokenizer_path` is a `tokenizers` JSON file and is only read on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = docs_df.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_json))

    def tokenize_partition(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            ids, offsets = encoder.value.encode(block["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE)
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // max_length)
            row_idx = np.repeat(np.arange(len(block)), n_pieces)
            piece_idx = np.arange(len(row_idx)) - lengths_to_offsets(n_pieces)[row_idx]
            lengths = np.minimum(
                doc_lengths[row_idx] - piece_idx * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_length,
                    "length": lengths,
                    "ids": binary_array_from_offsets(
                        ids.view(np.uint8),
                        lengths_to_offsets(lengths) * ID_TYPE.itemsize,
                    ),
                }
            )

    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return map_batches(texts_df, tokenize_partition, PIECE_SCHEMA)
