"""Sort the suffixes of a bucket with multikey quicksort (Bentley and Sedgewick, 1997).

Keys are seven bytes wide. Each three-way partitioning step is vectorized across all active
partitions, so the number of NumPy calls scales with recursion depth rather than suffix count.
"""

from dataclasses import dataclass

import numpy as np

from halfstar.llm.arrays import find_run_starts, is_run_start

_KEY_BYTES = 7
_PREFIX_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * n) for n in range(_KEY_BYTES + 1)], np.uint64
)
_BYTE_THRESHOLDS = np.array([1 << 8 * n for n in range(1, _KEY_BYTES + 1)], np.uint64)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded, big-endian uint64 at each byte offset of `data`, including its end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=1)


@dataclass(frozen=True)
class SortedSuffixes:
    """A suffix array (`order`) and its longest common prefix (LCP) array (`shared`)."""

    order: np.ndarray
    shared: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Return the dense rank of each suffix by its first `length` bytes."""
        ranks = np.empty(len(self.order), np.int64)
        ranks[self.order] = np.cumsum(self.shared < length)
        return ranks


class Suffixes:
    """The byte strings `data[starts[i]:ends[i]]`."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        self._words = sliding_uint64_view(data)
        self._starts = starts
        self._ends = ends

    def sort(self) -> SortedSuffixes:
        order = self._quicksort()
        lcp = np.zeros(len(order), np.int64)
        lcp[1:] = self._common_prefixes(order[:-1], order[1:])
        return SortedSuffixes(order, lcp)

    def _keys(self, suffixes: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        """Pack up to seven bytes from `depth` into a sort key, with their count in the low byte."""
        positions = self._starts[suffixes] + depth
        key_lengths = np.minimum(self._ends[suffixes] - positions, _KEY_BYTES)
        return self._words[positions] & _PREFIX_MASKS[key_lengths] | key_lengths.astype(
            np.uint64
        )

    def _quicksort(self) -> np.ndarray:
        order = np.arange(len(self._starts))
        active = order.copy()
        partition_ids = np.zeros_like(order)
        depth = np.zeros_like(order)
        rng = np.random.default_rng(0)
        while len(active):
            suffixes = order[active]
            keys = self._keys(suffixes, depth)
            partition_starts = find_run_starts(partition_ids)
            sizes = np.diff(partition_starts, append=len(partition_ids))
            pivots = np.repeat(keys[partition_starts + rng.integers(sizes)], sizes)
            equals_pivot = keys == pivots
            child_ids = 3 * partition_ids + equals_pivot + 2 * (keys > pivots)
            permutation = np.argsort(child_ids, kind="stable")
            order[active] = suffixes[permutation]

            is_start = is_run_start(child_ids[permutation])
            is_singleton = is_start & np.append(is_start[1:], True)
            is_exhausted = (equals_pivot & (keys & 0xFF < _KEY_BYTES))[permutation]
            is_active = ~(is_singleton | is_exhausted)
            active = active[is_active]
            partition_ids = np.cumsum(is_start)[is_active]
            depth = (depth + _KEY_BYTES * equals_pivot)[permutation][is_active]
        return order

    def _common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = np.zeros(len(left), np.int64)
        pairs = np.arange(len(left))
        depth = 0
        while len(pairs):
            a = self._keys(left[pairs], depth)
            b = self._keys(right[pairs], depth)
            n_equal = _KEY_BYTES - np.searchsorted(
                _BYTE_THRESHOLDS, a ^ b, side="right"
            )
            n_matched = np.minimum(
                n_equal, np.minimum(a & 0xFF, b & 0xFF).astype(np.int64)
            )
            lcp[pairs] += n_matched
            pairs = pairs[n_matched == _KEY_BYTES]
            depth = depth + _KEY_BYTES
        return lcp
