"""Tokeniser wrappers exposing the two steps of token counting: pre-tokenisation and merging.

Each class stores only the file's contents, so it can be sent to executors without the file.
"""

import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from halfstar.llm.arrays import get_byte_buffer, binary_array_from_offsets

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

# Serialised protobuf appended to a model to disable its normaliser for already normalised text.
# It overrides four fields of `normalizer_spec` (field 3 of the model).
_IDENTITY_NORMALISER_SPEC = (
    b"\x1a\x08"
    b"\x12\x00"  # precompiled_charsmap: empty
    b"\x18\x00"  # add_dummy_prefix: false
    b"\x20\x00"  # remove_extra_whitespaces: false
    b"\x28\x00"  # escape_whitespaces: false
)


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokeniser from a JSON string, with truncation and padding disabled."""
    # Each task has a single core, so the library's thread pool only adds time and memory overhead.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@dataclass(frozen=True)
class SentencePieceVocabulary:
    """A SentencePiece `.model` vocabulary. Special strings such as `<s>` are treated as plain text."""

    model: bytes

    @cached_property
    def _normaliser(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _merger(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self.model + _IDENTITY_NORMALISER_SPEC
        )

    def strings(self) -> list[str]:
        return self._merger.id_to_piece(list(range(self._merger.vocab_size())))

    @cached_property
    def cuts_at_words(self) -> bool:
        """Whether text can be split at word boundaries: no piece spans a word and the next space."""
        pieces = self.strings()
        return SPACE_MARKER in pieces and not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens (words with their leading spaces) and the per-text offsets.

        If the vocabulary does not allow splitting at word boundaries, each text is one pre-token.
        """
        normalised = pa.array(
            self._normaliser.normalize(texts.to_pylist()), pa.string()
        )
        data, offsets = get_byte_buffer(normalised)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self.cuts_at_words:
            byte0, byte1, byte2 = SPACE_MARKER.encode()
            is_space = (
                (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
            )
            is_boundary[3:-3] |= is_space[3:] & ~is_space[:-3]
        boundaries = np.flatnonzero(is_boundary)
        return binary_array_from_offsets(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def merged_sizes(self, pre_tokens: list[str]) -> list[int]:
        return list(map(len, self._merger.encode(pre_tokens, num_threads=1)))


@dataclass(frozen=True)
class JsonVocabulary:
    """A `tokenizers` `.json` vocabulary. Added-token strings in a text are encoded as those tokens."""

    definition: str

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return load_tokenizer(self.definition)

    def _normalised(self, text: str) -> str:
        normaliser = self._tokenizer.normalizer
        return text if normaliser is None else normaliser.normalize_str(text)

    @cached_property
    def _added(self) -> list[tuple[str, str]]:
        tokens = self._tokenizer.get_added_tokens_decoder().values()
        return [(token.content, self._normalised(token.content)) for token in tokens]

    def _cut(self, text: str) -> list[str | None]:
        normalised = self._normalised(text)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if not normalised or any(
            raw_token in text or norm_token in normalised
            for raw_token, norm_token in self._added
        ):
            return [None] * len(self._tokenizer.encode(text, add_special_tokens=False))
        if pre_tokenizer is None:
            return [normalised]
        return [
            pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalised)
        ]

    def strings(self) -> list[str]:
        """Return the vocabulary's tokens in pre-token form, without the end-of-word suffix."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        return sorted(
            {token.removesuffix(suffix) for token in self._tokenizer.get_vocab()}
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens produced by the library and the per-text offsets.

        An added token affects how the surrounding text is split, so a text containing one is
        encoded in full and produces one null placeholder per token.
        """
        pre_token_lists = pa.array(
            map(self._cut, texts.to_pylist()), pa.list_(pa.string())
        )
        return (
            pre_token_lists.flatten().cast(pa.binary()),
            pre_token_lists.offsets.to_numpy(),
        )

    def merged_sizes(self, pre_tokens: list[str]) -> list[int]:
        return list(map(len, map(self._tokenizer.model.tokenize, pre_tokens)))


Vocabulary = SentencePieceVocabulary | JsonVocabulary


def read_vocabulary(path: str) -> Vocabulary:
    """Read a vocabulary from a `.model` or `.json` file."""
    match (file := Path(path)).suffix:
        case ".model":
            return SentencePieceVocabulary(file.read_bytes())
        case ".json":
            return JsonVocabulary(file.read_text(encoding="utf-8"))
    raise ValueError(
        f"{path} is neither a SentencePiece .model nor a tokenizers .json file"
    )
