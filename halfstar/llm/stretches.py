"""Select a small set of suffixes that represents all sliding windows of a text.

A window's *anchor* (minimizer) is its substring of `choose_anchor_length` bytes with the smallest
hash (winnowing; see Schleimer et al., 2003). Identical windows have their anchor at the same
offset, and adjacent windows usually share one. A *stretch* is the span covered by all windows that
share an anchor, so a window is a duplicate only if another stretch matches its own far enough on
both sides of the anchor.
"""

from typing import NamedTuple

import numpy as np

from halfstar.llm.arrays import find_run_starts, is_run_start
from halfstar.llm.suffix_sort import sliding_uint64_view

MIN_WINDOW_BYTES = 8

_CHUNK_WINDOWS = 1 << 15
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def choose_anchor_length(window_bytes: int) -> int:
    """Choose a length that makes chance matches rare but leaves many candidates per window."""
    return 32 if window_bytes >= 128 else 16 if window_bytes >= 48 else 8


class Stretches(NamedTuple):
    """Stretches as parallel arrays. Positions are byte offsets into the block's text buffer."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    anchor_hash: np.ndarray

    def where(self, mask: np.ndarray) -> "Stretches":
        return Stretches(*(column[mask] for column in self))


def _find_anchor_changes(
    chunk: np.ndarray, window_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the windows in a chunk where the anchor changes, with each new anchor and its hash."""
    anchor_len = choose_anchor_length(window_bytes)
    hashes = sliding_uint64_view(chunk)[:-8] * _ODD_MULTIPLIER
    span = 8
    while span < anchor_len:
        hashes = ((hashes ^ hashes >> 29)[:-span] + hashes[span:]) * _ODD_MULTIPLIER
        span *= 2
    minima = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, window_bytes - anchor_len + 1 - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    windows = find_run_starts(minima)
    anchors = (minima[windows] & _LOW_32_BITS_MASK).astype(np.int64)
    return windows, anchors, hashes[anchors].view(np.int64)


def find_stretches(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int
) -> Stretches:
    """Find the stretches of each text delimited by `offsets`, independently of adjacent texts."""
    n_windows = len(data) - window_bytes + 1
    chunk_changes = [np.zeros((3, 0), np.int64)]
    for base in range(0, n_windows, _CHUNK_WINDOWS):
        chunk = data[base : base + _CHUNK_WINDOWS + window_bytes - 1]
        windows, anchors, hashes = _find_anchor_changes(chunk, window_bytes)
        chunk_changes.append([windows + base, anchors + base, hashes])
    changes = np.concatenate(chunk_changes, axis=1)
    first_window, anchor, anchor_hash = changes[:, is_run_start(changes[1])]

    row = np.searchsorted(offsets, anchor, side="right") - 1
    start = np.maximum(first_window, offsets[row])
    end = np.minimum(
        np.append(first_window, n_windows)[1:] - 1 + window_bytes, offsets[row + 1]
    )
    return Stretches(row, start, end, anchor, anchor_hash).where(
        end - start >= window_bytes
    )


def collapse_periodic_runs(
    data: np.ndarray, stretches: Stretches
) -> tuple[Stretches, Stretches]:
    """Drop consecutive duplicate stretches, returning the remainder and the collapsed runs.

    Periodic text such as `aaaa...` has a stretch at every byte. The whole run is known to be
    repeated, so its first stretch can represent the rest.
    """
    row, start, end, anchor, anchor_hash = stretches
    period = np.diff(start, prepend=0)
    group_starts = find_run_starts(
        row, anchor_hash, end - start, anchor - start, period
    )
    group_ends = np.append(group_starts, len(row))[1:]
    keep_mask = np.ones(len(row), bool)
    run_end = np.zeros(len(row), np.int64)
    is_candidate = (group_ends - group_starts > 1) & (period <= end - start)[
        group_starts
    ]
    for first, stop in zip(group_starts[is_candidate], group_ends[is_candidate]):
        text = data[start[first] : end[stop - 1]]
        step = period[first]
        periodic_end = (
            start[first]
            + step
            + np.argmax(np.append(text[step:] != text[:-step], True))
        )
        last = first + np.searchsorted(end[first:stop], periodic_end, side="right") - 1
        if last > first:
            keep_mask[first + 1 : last + 1], run_end[first] = False, end[last]
    return stretches.where(keep_mask), stretches._replace(end=run_end).where(
        run_end > 0
    )
