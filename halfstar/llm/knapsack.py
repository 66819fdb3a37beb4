"""Exact bounded knapsack solver for the highest-value piece lengths that fit in a sequence.

`prices` and `counts` are arrays indexed by length, from 0 to the sequence capacity.
"""

import numpy as np

# Upper bounds are computed for this much extra capacity so that later calls can reuse them.
_CAPACITY_SLACK = 16

# Above this many candidate lengths, recomputing the upper bounds is cheaper than a knapsack solve.
_SMALL_CANDIDATE_COUNT = 64

_MAX_CELLS_PER_CHUNK = 1 << 15
_EPSILON = 1e-12


def solve_bounded_knapsack(
    prices: np.ndarray, counts: np.ndarray, capacity: int
) -> list[int]:
    """Return the lengths that maximize the total price within `capacity`.

    Each length is used at most `counts[length]` times. Binary splitting groups its copies into
    0/1 items of 1, 2, 4, ... copies.
    """
    best, items = np.zeros(capacity + 1), []
    for length in np.flatnonzero(counts[: capacity + 1]).tolist():
        remaining = min(int(counts[length]), capacity // length)
        copies = 1
        while remaining:
            copies = min(copies, remaining)
            size = copies * length
            with_item = best[:-size] + copies * prices[length]
            items.append((length, copies, with_item > best[size:]))
            np.maximum(best[size:], with_item, out=best[size:])
            remaining, copies = remaining - copies, 2 * copies
    layout = []
    for length, copies, is_taken in reversed(items):
        if copies * length <= capacity and is_taken[capacity - copies * length]:
            layout += [length] * copies
            capacity -= copies * length
    return layout


def _max_plus_convolve(values: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Return the max-plus convolution of `values` and `kernel`, over full windows only."""
    n_windows = len(values) - len(kernel) + 1
    chunk_size = max(_MAX_CELLS_PER_CHUNK // len(kernel), 1)
    windows = np.ndarray(
        (n_windows, len(kernel)), values.dtype, values, strides=2 * values.strides
    )
    reversed_kernel = kernel[::-1].copy()
    chunks = (
        (windows[start : start + chunk_size] + reversed_kernel).max(1)
        for start in range(0, n_windows, chunk_size)
    )
    return np.concatenate(list(chunks))


def unbounded_knapsack_values(prices: np.ndarray) -> np.ndarray:
    """Return the maximum total price for every capacity, given unlimited copies of each length.

    Each iteration doubles the range of solved capacities. A layout for a new capacity consists of
    a layout for a solved capacity, one piece that crosses the end of the solved range, and a
    remainder that again fits a solved capacity.
    """
    best = np.zeros(1)
    while n_new := min(len(best), len(prices) - len(best)):
        crossing_values = _max_plus_convolve(prices[1 : len(best) + n_new], best)
        padded = np.concatenate([np.full(n_new - 1, -np.inf), crossing_values])
        best = np.concatenate([best, _max_plus_convolve(padded, best[:n_new])])
    return best


class PricingSolver:
    """Faster `solve_bounded_knapsack` for repeated calls where prices and counts never increase.

    The `unbounded_knapsack_values` from an earlier call are then upper bounds for all later calls.
    A greedy pass guided by those bounds finds a good layout and proves that most lengths cannot
    appear in a better one. The knapsack is solved over the remaining candidates only. If there are
    too many of them, the bounds are recomputed first.
    """

    def __init__(self) -> None:
        self._ceilings = np.zeros(0)

    def dearest(
        self, prices: np.ndarray, counts: np.ndarray, capacity: int
    ) -> list[int]:
        if has_bounds := capacity < len(self._ceilings):
            greedy_layout, candidates = self._follow_ceilings(prices, counts, capacity)
        if not has_bounds or np.count_nonzero(candidates) > _SMALL_CANDIDATE_COUNT:
            self._ceilings = unbounded_knapsack_values(
                (prices * (counts > 0))[: capacity + _CAPACITY_SLACK]
            )
            greedy_layout, candidates = self._follow_ceilings(prices, counts, capacity)
        knapsack_layout = solve_bounded_knapsack(
            prices, counts[: capacity + 1] * candidates, capacity
        )
        return (
            knapsack_layout
            if prices[knapsack_layout].sum() > prices[greedy_layout].sum()
            else greedy_layout
        )

    def _follow_ceilings(
        self, prices: np.ndarray, counts: np.ndarray, capacity: int
    ) -> tuple[list[int], np.ndarray]:
        """Return a greedy layout and a mask of the lengths that could appear in a better one."""
        remaining = counts[: capacity + 1].copy()
        available_prices = np.where(remaining > 0, prices[: capacity + 1], -np.inf)
        bounds = initial_bounds = available_prices + self._ceilings[capacity::-1]
        layout = []
        while length := int(bounds.argmax()):
            layout.append(length)
            capacity, remaining[length] = capacity - length, remaining[length] - 1
            if not remaining[length]:
                available_prices[length] = -np.inf
            bounds = available_prices[: capacity + 1] + self._ceilings[capacity::-1]
        return layout, initial_bounds > (1 + _EPSILON) * prices[layout].sum()
