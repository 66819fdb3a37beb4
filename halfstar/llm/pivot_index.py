"""Pivot-permutation index that represents each vector by its nearest reference points (pivots).

Similar vectors rank the pivots in nearly the same order. Each vector is added to the inverted lists
of its first few pivots. Two vectors in a list are candidates if their longer permutation prefixes
share enough pivots (Tellez, Chavez and Navarro, "Succinct nearest neighbor search", 2013).

Pivots are fitted on a sample of one set of vectors with the same dimension:

- Pivot directions are mean-centred, so a component common to all vectors has no effect.
- Synthetic pairs at exactly the similarity threshold calibrate the number of lists per vector and
  the minimum number of shared pivots.
- Pivots cannot separate a dense cluster of near-duplicates, so each cluster gets a *ball* with its
  own list. By the triangle inequality, all pairs in its `CORE` match, and its vectors can only
  match each other or the `GUEST`s just outside it, so they need no other list.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A vector's role in a list. Core pairs are counted without being compared, and guest pairs are
# compared in other lists.
ZONES = CORE, MEMBER, GUEST = range(3)

MIN_PIVOTS = 64
MIN_POSTINGS = 3

# Number of vectors sampled in addition to the pivots, and of calibration pairs generated from them.
TRIAL_ROWS = 512
TRIAL_PAIRS = 1024

# Minimum pivot spacing as a multiple of the match distance, capped at half the median distance.
# Near-duplicate pivots would be ranked in random order and waste a vector's postings.
PIVOT_COUNT_FACTOR = 1.5

# Ball radius as a multiple of the distance to the cluster's farthest sampled vector.
BALL_MARGIN = 1.25

_MIN_BALL_SAMPLES = 3
_MAX_CORE_HISTORIES = 32
_TRIAL_NEIGHBOURS = 8
_EPSILON = 1e-6
_MAX_CELLS_PER_CHUNK = 1 << 21


@dataclass(frozen=True)
class IndexSettings:
    """Tuning parameters for the index.

    Each list split may miss `miss_rate` of the pairs at exactly the threshold; closer pairs are
    missed far less often. A split uses enough pivots to bring lists down to about `list_rows`,
    drawn from a hash-based sample of at most about `max_pivots` + `TRIAL_ROWS` distinct vectors.
    Lists larger than `split_rows` are split again, and those larger than `tile_rows` are compared
    in tiles.
    """

    miss_rate: float = 0.02
    prefix_pivots: int = 16
    max_pivots: int = 4096
    list_rows: int = 512
    tile_rows: int = 2048
    split_rows: int = 8192


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more lists to matrix rows, padding shorter lists with -1."""
    values = pc.list_flatten(lists).to_numpy()
    lengths = pc.list_value_length(lists).to_numpy()
    if lengths.min() == lengths.max():
        return values.reshape(len(lists), lengths[0])
    matrix = np.full((len(lists), lengths.max()), -1, values.dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, scaling first to avoid overflow when squaring.

    All-zero rows are unchanged.
    """
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix.astype(np.float64) / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(1)


def iter_row_chunks(rows: np.ndarray, n_columns: int) -> Iterator[np.ndarray]:
    """Yield row chunks small enough to bound the size of a chunk-by-`n_columns` matrix."""
    chunk_size = max(1, _MAX_CELLS_PER_CHUNK // max(n_columns, 1))
    return (
        rows[start : start + chunk_size]
        for start in range(0, max(len(rows), 1), chunk_size)
    )


def count_shared_values(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the non-negative values shared by each row of `left` and each row of `right`.

    Builds an inverted index of the right rows, then sums the entries for each left row's values.
    """
    values = np.intersect1d(left[left >= 0], right)

    def lookup_indices(matrix: np.ndarray) -> np.ndarray:
        return np.where(np.isin(matrix, values), np.searchsorted(values, matrix), -1)

    inverted_index = np.zeros((len(values) + 1, len(right)), np.uint8)
    inverted_index[lookup_indices(right), np.arange(len(right))[:, None]] = 1
    inverted_index[-1] = 0
    counts = np.zeros((len(left), len(right)), np.uint8)
    for column in lookup_indices(left).T:
        counts += inverted_index[column]
    return counts


def _cosine_to_distance(threshold: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(max(2 - 2 * threshold, 0))


def _pairwise_distances(unit_vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(
        (1 + np.square(points).sum(axis=1) - 2 * unit_vectors @ points.T).clip(0)
    )


def _pairs_within_distance(unit_vectors: np.ndarray, distance: float) -> np.ndarray:
    min_cosine = 1 - distance**2 / 2
    return np.concatenate(
        [
            chunk @ unit_vectors.T >= min_cosine
            for chunk in iter_row_chunks(unit_vectors, len(unit_vectors))
        ]
    )


class Balls(NamedTuple):
    """Dense clusters of near-duplicates. A vector is assigned to the first ball that contains it.

    A vector's *history* identifies the other lists in which its pairs may be counted. Each core
    accepts only a few `histories`, so that its pairs can be counted by grouping on history.
    """

    centres: np.ndarray
    radii: np.ndarray
    histories: np.ndarray
    link: float

    @classmethod
    def find(
        cls,
        sample: np.ndarray,
        history: np.ndarray,
        min_size: float,
        match_distance: float,
    ) -> "Balls":
        """Build balls around the sampled vectors that have at least `min_size` matches."""
        min_size = max(min_size, _MIN_BALL_SAMPLES)
        adjacency = _pairs_within_distance(sample, match_distance)
        degrees = adjacency.sum(axis=1)
        is_unassigned = np.ones(len(sample), bool)
        centres, radii, histories = [], [], []
        for seed in np.argsort(-degrees, kind="stable")[
            : np.count_nonzero(degrees >= min_size)
        ]:
            in_cluster = adjacency[seed] & is_unassigned
            if is_unassigned[seed] and np.count_nonzero(in_cluster) >= min_size:
                centres.append(sample[in_cluster].mean(axis=0))
                distances = _pairwise_distances(sample, centres[-1][None])[:, 0]
                radii.append(
                    np.clip(
                        BALL_MARGIN * distances[in_cluster].max(),
                        match_distance / 2,
                        match_distance,
                    )
                )
                values, counts = np.unique(history[in_cluster], return_counts=True)
                histories.append(
                    np.resize(values[np.argsort(-counts)], _MAX_CORE_HISTORIES)
                )
                is_unassigned &= distances > radii[-1]
        histories = np.array(histories, np.int64).reshape(-1, _MAX_CORE_HISTORIES)
        return cls(
            np.reshape(centres, (-1, sample.shape[1])),
            np.array(radii),
            histories,
            match_distance,
        )

    def post(
        self, unit_vectors: np.ndarray, history: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row index, ball index and zone of every posting, ordered by row."""
        distances = _pairwise_distances(unit_vectors, self.centres)
        inside = distances <= self.radii
        is_unassigned = inside.cumsum(axis=1) == inside
        row_idx, ball_idx = np.nonzero(
            is_unassigned & (distances <= self.radii + self.link + _EPSILON)
        )
        is_core = distances[row_idx, ball_idx] <= self.link / 2 - _EPSILON
        is_core &= (self.histories[ball_idx] == history[row_idx, None]).any(axis=1)
        return (
            row_idx,
            ball_idx,
            np.select([is_core, inside[row_idx, ball_idx]], [CORE, MEMBER], GUEST),
        )

    def hold(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the vectors that lie inside any ball."""
        return (_pairwise_distances(unit_vectors, self.centres) <= self.radii).any(
            axis=1
        )


def _generate_threshold_pairs(
    sample: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Generate calibration pairs whose cosine similarity equals `threshold`.

    Each sampled vector is paired with a copy rotated in a direction spanned by its neighbours.
    """
    rng = np.random.default_rng(0)
    pool = sample[-TRIAL_ROWS:]
    anchors = np.resize(pool, (TRIAL_PAIRS, pool.shape[1]))
    cosines = anchors @ pool.T
    nearest = np.argsort(np.where(cosines < threshold, -cosines, 2), axis=1)[
        :, :_TRIAL_NEIGHBOURS
    ]
    neighbour_a, neighbour_b = rng.permuted(nearest, axis=1).T[:2]
    delta = (
        pool[neighbour_a]
        - pool[neighbour_b]
        + rng.normal(scale=_EPSILON, size=anchors.shape)
    )
    orthogonal = normalize_rows(
        delta - anchors * (delta * anchors).sum(axis=1, keepdims=True)
    )
    return (
        anchors,
        threshold * anchors + math.sqrt(max(1 - threshold**2, 0)) * orthogonal,
    )


class Pivots(NamedTuple):
    """Pivot directions from `centre`. Each vector is indexed under its `n_posted` nearest."""

    centre: np.ndarray
    directions: np.ndarray
    n_prefix: int = 1
    n_posted: int = 1
    min_shared: int = 0

    @classmethod
    def single(cls, n_dims: int) -> "Pivots":
        """Create a single pivot, giving one list in which all pairs are candidates."""
        return cls(np.zeros(n_dims), np.ones((1, n_dims), np.float32))

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_pivots: int,
        threshold: float,
        settings: IndexSettings,
    ) -> "Pivots | None":
        """Fit pivots on sampled unit vectors; return None if they would not halve the pairs."""
        if len(sample) <= _TRIAL_NEIGHBOURS:
            return None
        median_distance = np.median(np.linalg.norm(np.diff(sample, axis=0), axis=1))
        candidates = sample[:n_pivots]
        centre = sample.mean(axis=0)
        too_close = _pairs_within_distance(
            candidates,
            min(
                PIVOT_COUNT_FACTOR * _cosine_to_distance(threshold), median_distance / 2
            ),
        )
        directions = normalize_rows(
            candidates[~np.tril(too_close, -1).any(axis=1)] - centre
        )
        n_prefix = min(settings.prefix_pivots, len(directions))
        pivots = cls(centre, directions.astype(np.float32), n_prefix)

        # Allocate 75% of the miss rate to pairs that share no list, and 25% to pairs that share
        # too few pivots.
        left_prefixes, right_prefixes = map(
            pivots.prefixes, _generate_threshold_pairs(sample, threshold)
        )
        same_pivot = left_prefixes[:, :, None] == right_prefixes[:, None, :]
        ranks = np.arange(1, n_prefix + 1)
        postings_needed = np.where(
            same_pivot, np.maximum.outer(ranks, ranks), n_prefix + 1
        ).min(axis=(1, 2))
        postings_quantile = np.quantile(
            postings_needed, 1 - 0.75 * settings.miss_rate, method="higher"
        )
        n_posted = max(int(postings_quantile), MIN_POSTINGS)
        list_fractions = np.bincount(left_prefixes[:, :n_posted].ravel()) / len(
            left_prefixes
        )
        if n_posted > n_prefix or np.square(list_fractions).sum() > 0.5:
            return None
        shared_counts = same_pivot.sum(axis=(1, 2))[postings_needed <= n_posted]
        min_shared = int(
            np.quantile(shared_counts, 0.25 * settings.miss_rate, method="lower")
        )
        return pivots._replace(n_posted=n_posted, min_shared=min_shared)

    def prefixes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's permutation prefix: its `n_prefix` nearest pivots, nearest first."""

        def rank_pivots(chunk: np.ndarray) -> np.ndarray:
            scores = (self.centre - chunk).astype(np.float32) @ self.directions.T
            nearest = np.argpartition(scores, self.n_prefix - 1)[:, : self.n_prefix]
            return np.take_along_axis(
                nearest, np.take_along_axis(scores, nearest, 1).argsort(), 1
            )

        return np.concatenate(
            list(map(rank_pivots, iter_row_chunks(unit_vectors, len(self.directions))))
        )


class Split(NamedTuple):
    """A partitioning of one list into smaller lists. If `is_last`, further splits will not help."""

    balls: Balls
    pivots: Pivots
    is_last: bool

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        history: np.ndarray,
        n_rows: int,
        n_pivots: int,
        threshold: float,
        settings: IndexSettings,
    ) -> "Split":
        """Fit a split on a randomly ordered sample of a list's `n_rows` unit vectors."""
        min_cluster_size = settings.list_rows / 4 * len(sample) / n_rows
        balls = Balls.find(
            sample, history, min_cluster_size, _cosine_to_distance(threshold)
        )
        unclustered = sample[~balls.hold(sample)]
        pivots = Pivots.fit(unclustered, n_pivots, threshold, settings)
        is_last = pivots is None and 2 * len(unclustered) > len(sample)
        return cls(balls, pivots or Pivots.single(sample.shape[1]), is_last)
