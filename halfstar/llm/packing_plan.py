"""Compute a bin-packing plan (sequence counts per layout) from the histogram of piece lengths.

A *layout*, or configuration, is a multiset of lengths that fits in one sequence. The configuration
linear program (Gilmore and Gomory, 1961) minimizes the fractional number of sequences whose layouts
cover the demand for every length. It is solved approximately by multiplicative weights, following
Garg and Koenemann (2007): each length has a price, an exact knapsack over all lengths finds the
highest-value layout, some amount of that layout is added to the cover, and the prices of its
lengths decay according to the fraction of their demand just covered. Between passes, prices are
scaled up for lengths that ended up in inefficient layouts, so that they are placed earlier. The
prices also form a dual solution, whose lower bound provides the stopping criterion.

Each pass's cover is rounded down, and the remaining pieces are placed by best-fit decreasing.
Runtime depends on the number of distinct lengths, not on the number of pieces.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import count

import numpy as np

from halfstar.llm.knapsack import PricingSolver

Layout = tuple[int, ...]
Plan = Counter[Layout]
FractionalPlan = dict[Layout, float]

# The initial price is length ** (1 + LONG_PIECE_BONUS). Among equally full layouts this favors the
# one with longer pieces, which saves short pieces for filling gaps.
LONG_PIECE_BONUS = 0.002

# Covering a length's entire demand multiplies its price by exp(-PRICE_DECAY).
PRICE_DECAY = 0.002

# After pass n, each price is multiplied by unit_cost ** (LEARNING_RATE / sqrt(n)), where unit_cost
# is the length's cost per unit of price.
LEARNING_RATE = 0.5

# Stop once the best plan is within this relative tolerance of the dual bound, or after
# min(MAX_STALLED_PASSES, 2 * gap in sequences) consecutive passes improve by less than that.
TOLERANCE = 0.0001
MAX_STALLED_PASSES = 20

# Limits on the subset and piece counts when exhaustively repacking the emptiest sequences.
MAX_EXHAUSTIVE_SUBSETS = 1 << 16
MAX_EXHAUSTIVE_PIECES = 256

_EPSILON = 1e-6


def _build_greedy_cover(
    demand: np.ndarray, prices: np.ndarray, capacity: int
) -> FractionalPlan:
    """Run one pass, greedily adding the highest-value layouts until demand is covered exactly.

    Some layout must contain the longest length with remaining demand, so each knapsack is seeded
    with it. Long pieces are therefore placed while there is still a choice of pieces to add.
    """
    remaining = demand.copy()
    prices = prices.copy()
    solver = PricingSolver()
    cover: FractionalPlan = defaultdict(float)
    while (available := np.ceil(remaining - _EPSILON).clip(0)).any():
        longest = int(np.flatnonzero(available)[-1])
        available[longest] -= 1
        layout = longest, *sorted(
            solver.dearest(prices, available, capacity - longest), reverse=True
        )
        lengths, copies = np.unique(layout, return_counts=True)
        amount = (remaining[lengths] / copies).min()
        cover[layout] += amount
        remaining[lengths] -= amount * copies
        prices[lengths] *= np.exp(-PRICE_DECAY * amount * copies / demand[lengths])
    return cover


def _compute_unit_costs(
    demand: np.ndarray, prices: np.ndarray, cover: FractionalPlan
) -> np.ndarray:
    """Return each length's cost per unit of price. A sequence costs 1, split by piece price."""
    costs = np.zeros_like(prices)
    for layout, amount in cover.items():
        np.add.at(costs, list(layout), amount / prices[list(layout)].sum())
    return costs / demand.clip(1)


def compute_dual_bound(demand: np.ndarray, prices: np.ndarray, capacity: int) -> float:
    """Return a lower bound on the sequence count: total value over the maximum layout value."""
    best_layout = PricingSolver().dearest(prices, demand, capacity)
    return demand @ prices / prices[best_layout].sum() if best_layout else 0.0


def _length_based_bound(demand: np.ndarray, capacity: int) -> float:
    """Return the best dual bound from using raw or rounded lengths as prices.

    Lengths are rounded down to a grid, those below a threshold to zero, and those that leave less
    free space than the threshold up to a full sequence (Fekete and Schepers, 2001).
    """
    lengths = np.arange(capacity + 1)
    divisions = np.arange(2, 12)[:, None]
    quotient, remainder = np.divmod(lengths * divisions, capacity)
    fractions = lengths / capacity
    grids = np.vstack(
        [fractions, np.where(remainder > 0, quotient / (divisions - 1), fractions)]
    )
    prefix_sums = np.cumsum(np.pad(grids * demand, [(0, 0), (1, 0)]), axis=1)
    threshold = np.arange(capacity // 2 + 1)
    n_large = np.cumsum(np.append(0, demand[::-1]))[threshold]
    rounded_bound = (
        prefix_sums[:, capacity + 1 - threshold] - prefix_sums[:, threshold] + n_large
    ).max()
    return max(
        rounded_bound, compute_dual_bound(demand, lengths.astype(float), capacity)
    )


def solve_configuration_lp(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[FractionalPlan, int]]:
    """Yield each pass's fractional sequence counts per layout and the best lower bound so far."""
    demand = np.zeros(capacity + 1)
    demand[list(histogram)] = list(histogram.values())
    prices = np.arange(capacity + 1) ** (1 + LONG_PIECE_BONUS)
    bound = _length_based_bound(demand, capacity)
    for n_passes in count(1):
        cover = _build_greedy_cover(demand, prices, capacity)
        prices *= _compute_unit_costs(demand, prices, cover) ** (
            LEARNING_RATE / math.sqrt(n_passes)
        )
        bound = max(bound, compute_dual_bound(demand, prices, capacity))
        yield cover, math.ceil(bound - _EPSILON)


def best_fit_decreasing(
    plan: Mapping[Layout, int], pieces: Mapping[int, int], capacity: int
) -> Plan:
    """Extend the plan with `pieces`, longest first, each in the fullest sequence where it fits."""
    bins = sorted((capacity - sum(layout), layout, n) for layout, n in plan.items())
    for length, remaining in sorted(pieces.items(), reverse=True):
        while remaining:
            idx = bisect_left(bins, (length,))
            free_space, layout, n_open = (
                bins.pop(idx) if idx < len(bins) else (capacity, (), remaining)
            )
            per_bin = min(free_space // length, remaining)
            n_filled = min(n_open, remaining // per_bin)
            insort(
                bins,
                (free_space - per_bin * length, layout + (length,) * per_bin, n_filled),
            )
            if layout and n_open > n_filled:
                insort(bins, (free_space, layout, n_open - n_filled))
            remaining -= per_bin * n_filled
    merged: Plan = Counter()
    for _, layout, n in bins:
        merged[tuple(sorted(layout, reverse=True))] += n
    return merged


def _round_fractional_plan(
    cover: FractionalPlan, histogram: Mapping[int, int], capacity: int
) -> Plan:
    floored = {layout: math.floor(n) for layout, n in cover.items() if n >= 1}
    remaining = Counter(histogram)
    for layout, n in floored.items():
        for length in layout:
            remaining[length] -= n
    return best_fit_decreasing(floored, remaining, capacity)


def _pack_exhaustively(pieces: Counter[int], capacity: int) -> Plan:
    """Return an optimal plan for a small number of pieces by dynamic programming over subsets.

    For each subset, find the ordering with the smallest end offset under next-fit packing, where a
    piece that does not fit starts a new sequence.
    """
    lengths = np.array(list(pieces))[:, None]
    shape = [n + 1 for n in pieces.values()]
    subset_counts = np.indices(shape).reshape(len(shape), -1)
    strides = subset_counts.shape[1] // np.cumprod(shape)
    sizes = subset_counts.sum(axis=0)
    min_end, last_piece = np.zeros((2, subset_counts.shape[1]), np.int64)
    for size in range(1, pieces.total() + 1):
        subsets = np.flatnonzero(sizes == size)
        prev_end = min_end[subsets - strides[:, None]]
        free_space = -prev_end % capacity
        new_end = prev_end + free_space * (free_space < lengths) + lengths
        new_end[subset_counts[:, subsets] == 0] = np.iinfo(np.int64).max
        min_end[subsets], last_piece[subsets] = new_end.min(axis=0), new_end.argmin(
            axis=0
        )
    sequences = defaultdict(list)
    subset = len(min_end) - 1
    while subset:
        sequences[(min_end[subset] - 1) // capacity].append(
            lengths.item(last_piece[subset])
        )
        subset -= strides[last_piece[subset]]
    return Counter(tuple(sorted(layout, reverse=True)) for layout in sequences.values())


def _repack_emptiest_sequences(plan: Plan, capacity: int) -> Plan:
    """Repack the emptiest sequences optimally. A small enough plan is repacked entirely."""
    to_repack, pieces = Counter(), Counter()
    for layout in Counter(
        dict(sorted(plan.items(), key=lambda item: sum(item[0])))
    ).elements():
        combined = pieces + Counter(layout)
        n_subsets = math.prod(n + 1 for n in combined.values())
        if (
            n_subsets > MAX_EXHAUSTIVE_SUBSETS
            or combined.total() > MAX_EXHAUSTIVE_PIECES
        ):
            break
        to_repack[layout] += 1
        pieces = combined
    return plan - to_repack + _pack_exhaustively(pieces, capacity) if pieces else plan


def plan_packing(histogram: Mapping[int, int], capacity: int) -> Plan:
    """Return integer sequence counts per layout, with exactly one slot for every piece.

    The baseline rounds an empty cover, which is plain best-fit decreasing, so the result is never
    worse than that.
    """
    best, n_stalled = None, 0
    for cover, bound in solve_configuration_lp(histogram, capacity):
        plan = _repack_emptiest_sequences(
            _round_fractional_plan(cover, histogram, capacity), capacity
        )
        n_stalled = (
            n_stalled + 1
            if best and plan.total() >= (1 - TOLERANCE) * best.total()
            else 0
        )
        best = min(
            plan,
            best or _round_fractional_plan({}, histogram, capacity),
            key=Counter.total,
        )
        gap = best.total() - bound
        if gap <= TOLERANCE * bound or n_stalled >= min(MAX_STALLED_PASSES, 2 * gap):
            return best
