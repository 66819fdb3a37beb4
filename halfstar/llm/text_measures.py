"""Text counts and histograms used by the quality rules, computed one block of texts at a time."""

import sys
import unicodedata
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from halfstar.llm.arrays import (
    get_byte_buffer,
    to_code_points,
    segment_counts,
    bytes_isin,
    build_list_array,
    lengths_to_offsets,
    splitmix64_hash,
    is_run_start,
    segment_sums,
)

SYMBOLS = b"#*$%&|<>"

# Character classes are script-independent: caseless letters count as lowercase.
CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)
_CLASS_OF_CATEGORY = {
    "L": "letter",
    "M": "letter",
    "Lu": "capital",
    "N": "digit",
    "Z": "space",
    "P": "punctuation",
    "S": "symbol",
    "C": "other",
}

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
HISTOGRAM_COLUMNS = ("classes", "words")
SYMBOL_WORDS_COLUMN = "n_symbol_words"

# MinHash LSH parameters. Two texts almost certainly collide in at least one band at a shingle
# Jaccard similarity of 0.8, and rarely collide below 0.1.
SHINGLE_WORDS = 5
NUM_BANDS = 16
BINS_PER_BAND = 4

# A frequent word occurs more than once and accounts for at least this percentage of a text's words.
FREQUENT_WORD_PERCENT = 1

_ODD_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


@cache
def _build_class_table() -> np.ndarray:
    """Build a lookup table from each code point to its index in `CHARACTER_CLASSES`."""
    categories = pa.array(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    )
    encoded = categories.dictionary_encode()
    class_names = (
        _CLASS_OF_CATEGORY.get(c, _CLASS_OF_CATEGORY[c[0]])
        for c in encoded.dictionary.tolist()
    )
    table = np.fromiter(map(CHARACTER_CLASSES.index, class_names), np.uint8)[
        encoded.indices.to_numpy()
    ]
    table[list(b"\t\n\v\f\r")] = CHARACTER_CLASSES.index("space")
    table[list(SYMBOLS + b"@\\_{}")] = CHARACTER_CLASSES.index("symbol")
    return table


def _class_histograms(texts: pa.Array) -> pa.Array:
    classes = _build_class_table().take(to_code_points(texts))
    spans = pairwise(lengths_to_offsets(pc.utf8_length(texts).to_numpy()).tolist())
    histograms = [
        np.bincount(classes[start:end], minlength=len(CHARACTER_CLASSES))
        for start, end in spans
    ]
    return pa.array(histograms, pa.list_(pa.int64()))


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the flattened words of all texts, each word's row index, and the per-row offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(word_lists.flatten(), "")
    row_ids = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    return (
        word_lists.flatten().filter(is_word),
        row_ids,
        np.searchsorted(row_ids, np.arange(len(texts) + 1)),
    )


def is_symbol_word(words: pa.Array) -> np.ndarray:
    """Return a mask of the words that contain no Unicode letter or digit."""
    return ~pc.match_substring_regex(words, r"[\p{L}\p{N}]").to_numpy(
        zero_copy_only=False
    )


def _window_hashes(values: np.ndarray, seeds: np.ndarray, width: int) -> np.ndarray:
    n_windows = max(len(values) - width + 1, 0)
    hashes = seeds[:n_windows]
    for shift in range(width):
        hashes = hashes * _ODD_MULTIPLIER + values[shift : shift + n_windows]
    return hashes


def _is_in_repeated_window(
    word_ids: np.ndarray, row_ids: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the words covered by a `width`-word window that repeats in the same text.

    Hashing eliminates almost all windows. The remaining candidates are compared word by word.
    """
    hashes = _window_hashes(word_ids, row_ids, width)
    sorted_hashes = np.sort(hashes)
    starts = np.flatnonzero(
        pc.is_in(hashes, pa.array(sorted_hashes[~is_run_start(sorted_hashes)]))
    )
    starts = starts[row_ids[starts] == row_ids[starts + width - 1]]

    windows = np.array(
        [row_ids[starts], *(word_ids[starts + shift] for shift in range(width))]
    )
    order = np.lexsort(windows)
    is_first = is_run_start(*windows[:, order])
    repeated_starts = starts[order][~(is_first & np.roll(is_first, -1))]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[np.add.outer(repeated_starts, np.arange(width))] = True
    return is_covered


def _word_histograms(
    words: pa.DictionaryArray, row_ids: np.ndarray, vocabularies: pa.Array
) -> pa.Array:
    """Count each text's vocabulary words, ignoring ASCII case. A final bin counts all other words."""
    vocab_words, vocab_row_ids, offsets = _split_words(vocabularies)
    vocab_words = vocab_words.dictionary_encode()
    vocab_size = len(vocab_words.dictionary)
    vocab_ids = pc.index_in(
        pc.ascii_lower(words.dictionary), vocab_words.dictionary
    ).fill_null(-1)
    vocab_ids = vocab_ids.take(words.indices).to_numpy()
    word_keys = np.sort((row_ids * vocab_size + vocab_ids)[vocab_ids >= 0])
    vocab_keys = vocab_row_ids * vocab_size + vocab_words.indices.to_numpy()
    vocab_counts = np.searchsorted(
        word_keys, vocab_keys, side="right"
    ) - np.searchsorted(word_keys, vocab_keys)
    oov_counts = np.bincount(row_ids, minlength=len(vocabularies)) - segment_sums(
        vocab_counts, offsets
    )
    list_offsets = (offsets + np.arange(len(offsets))).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, np.insert(vocab_counts, offsets[1:], oov_counts)
    )


def _minhash_band_keys(
    words: pa.DictionaryArray, row_ids: np.ndarray, n_texts: int
) -> pa.Array:
    """Compute each text's MinHash band keys, using one-permutation hashing to bin the shingles."""
    word_bytes = words.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxh64_intdigest, word_bytes), np.uint64).view(np.int64)
    hashes = hashes[words.indices.to_numpy()]
    shingles = splitmix64_hash(
        _window_hashes(hashes, np.zeros_like(hashes), SHINGLE_WORDS)
    )
    shingle_row_ids = row_ids[: len(shingles)]
    is_within_text = shingle_row_ids == row_ids[SHINGLE_WORDS - 1 :]

    n_bins = NUM_BANDS * BINS_PER_BAND
    empty_sentinel = np.iinfo(np.int64).max
    min_hashes = np.full(n_texts * n_bins, empty_sentinel)
    np.minimum.at(
        min_hashes,
        (shingle_row_ids * n_bins + shingles % n_bins)[is_within_text],
        shingles[is_within_text],
    )
    min_hashes = min_hashes.reshape(n_texts, NUM_BANDS, BINS_PER_BAND)
    row_idx, band_idx = np.nonzero((min_hashes != empty_sentinel).any(axis=2))
    return build_list_array(row_idx, min_hashes[row_idx, band_idx].sum(axis=1), n_texts)


def _extract_frequent_words(
    words: pa.DictionaryArray, row_ids: np.ndarray, word_counts: np.ndarray
) -> pa.Array:
    """Return each text's frequent words that contain a letter or digit, ASCII-lowercased."""
    lowercased = pc.ascii_lower(words.dictionary).dictionary_encode()
    n_distinct = max(len(lowercased.dictionary), 1)
    word_ids = lowercased.indices.take(words.indices).to_numpy()
    pair_keys, counts = np.unique(row_ids * n_distinct + word_ids, return_counts=True)
    (row_idx, word_idx), counts = (
        np.divmod(pair_keys[counts > 1], n_distinct),
        counts[counts > 1],
    )
    repeated_words = lowercased.dictionary.take(word_idx)
    is_frequent = (
        100 * counts >= FREQUENT_WORD_PERCENT * word_counts[row_idx]
    ) & ~is_symbol_word(repeated_words)
    return build_list_array(
        row_idx[is_frequent], repeated_words.filter(is_frequent), len(word_counts)
    )


def sketch_texts(texts: pa.Array, repeat_window: int) -> pa.Array:
    """Return a struct of `n_words`, `n_repeat_words`, `bands` and `favourites` for each text."""
    words, row_ids, offsets = _split_words(texts)
    encoded = words.dictionary_encode()
    word_counts = np.diff(offsets)
    is_repeated = _is_in_repeated_window(
        encoded.indices.to_numpy(), row_ids, repeat_window
    )
    columns = {
        "n_words": word_counts,
        "n_repeat_words": segment_counts(is_repeated, offsets),
        "bands": _minhash_band_keys(encoded, row_ids, len(texts)),
        "favourites": _extract_frequent_words(encoded, row_ids, word_counts),
    }
    return pa.record_batch(columns).to_struct_array()


def measure_texts(
    texts: pa.Array, vocabularies: pa.Array, repeat_window: int
) -> pa.Array:
    """Return a struct of `COUNT_COLUMNS`, `HISTOGRAM_COLUMNS` and `SYMBOL_WORDS_COLUMN` per text.

    Each vocabulary is a string of space-separated words.
    """
    words, row_ids, offsets = _split_words(texts)
    encoded = words.dictionary_encode()
    data, byte_offsets = get_byte_buffer(texts)
    metrics = (
        np.diff(offsets),
        segment_sums(
            pc.utf8_length(encoded.dictionary).take(encoded.indices).to_numpy(), offsets
        ),
        segment_counts(bytes_isin(data, SYMBOLS), byte_offsets),
        np.fromiter(
            map(_count_duplicate_lines, texts.cast(pa.binary()).to_pylist()), np.int64
        ),
        segment_counts(
            _is_in_repeated_window(encoded.indices.to_numpy(), row_ids, repeat_window),
            offsets,
        ),
        _class_histograms(texts),
        _word_histograms(encoded, row_ids, vocabularies),
        segment_counts(
            is_symbol_word(encoded.dictionary)[encoded.indices.to_numpy()], offsets
        ),
    )
    return pa.StructArray.from_arrays(
        metrics, (*COUNT_COLUMNS, *HISTOGRAM_COLUMNS, SYMBOL_WORDS_COLUMN)
    )
