"""Alternating least squares (ALS): regress users and movies in turn on the other side's `profile`.

A profile is an array of a bias followed by any latent factors. The ratings are partitioned by user
into blocks once and never reshuffled. Each iteration sends every block the profiles of its movies,
fits the block's users locally, and returns the partial sums for each movie's regression. A heavily
skewed movie therefore costs only one row per block, and per-user sums are never shuffled.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import combinations_with_replacement, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numbers import double
from halfstar.operators.joins import RepeatedLookup
from halfstar.operators.prepare import filter_rated
from halfstar.operators.totals import totals_by
from halfstar.sources.scratch import materialize, release
from halfstar.sources.tables import RATING_KEY_COLUMNS

BYTES_PER_NUMBER = 8

# The approximate distinct movie count has a 5% standard error. Allow for five standard errors.
COUNT_MARGIN = 1.25

# Each task holds one block in memory. Fewer blocks mean fewer copies of each profile to shuffle.
MIN_BLOCK_ROWS = 50_000
MAX_BLOCK_ROWS = 4_000_000
ROWS_PER_STEP = 250_000


class RatingBlocks(NamedTuple):
    """Rated user-movie pairs, partitioned by `block`.

    Each row represents `n` ratings, and `excess` is the sum of their deviations from `mu`.
    `routes` maps each movie to the blocks that contain it.
    """

    mu: float | None
    rows: DataFrame
    routes: RepeatedLookup
    n_blocks: int

    def per_block(
        self,
        movies: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block's rows (sorted by user) with its movie profiles and apply `func`."""
        routed = self.routes.join(movies.select("movie_id", "profile"))
        block_profiles = routed.repartitionById(self.n_blocks, "block").groupBy("block")
        return (
            self.rows.groupBy("block")
            .cogroup(block_profiles)
            .applyInArrow(func, schema)
        )


def _assign_blocks(ratings: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each rating a `block` by user hash. Aggregate duplicate pairs in oversized blocks."""
    block = F.pmod(F.xxhash64("user_id"), n_blocks).cast("int").alias("block")
    rows = ratings.select(block, *RATING_KEY_COLUMNS, F.col("rating").cast("double"))
    unaggregated = rows.selectExpr(
        "block", *RATING_KEY_COLUMNS, "1L AS n", "rating AS total"
    )
    block_sizes = rows.groupBy("block").count().collect()
    if skewed_blocks := [
        key for key, size in block_sizes if size > COUNT_MARGIN * MAX_BLOCK_ROWS
    ]:
        is_skewed = F.col("block").isin(skewed_blocks)
        return unaggregated.where(~is_skewed).union(
            totals_by(rows.where(is_skewed), "block", *RATING_KEY_COLUMNS)
        )
    return unaggregated


@contextmanager
def rated_pairs(ratings: DataFrame, numbers_per_key: int) -> Iterator[RatingBlocks]:
    """Partition and cache the ratings for ALS with profiles of length `numbers_per_key`."""
    ratings, cores = (
        filter_rated(ratings),
        ratings.sparkSession.sparkContext.defaultParallelism,
    )
    counts = F.count("*"), F.approx_count_distinct("movie_id")
    mu, n_rows, n_movies = ratings.agg(F.avg("rating"), *counts).first()
    n_blocks = max(
        ceil(n_rows / MAX_BLOCK_ROWS), min(n_rows // MIN_BLOCK_ROWS, cores), 1
    )
    partitioned = _assign_blocks(ratings, n_blocks).repartitionById(n_blocks, "block")
    excess = (F.col("total") - F.col("n") * double(mu)).alias("excess")
    rows = partitioned.sortWithinPartitions("block", "user_id").select(
        "block", *RATING_KEY_COLUMNS, "n", excess
    )
    movie_bytes = ceil(
        n_movies * COUNT_MARGIN * BYTES_PER_NUMBER * (1 + numbers_per_key)
    )
    try:
        # The planner only uses a cached DataFrame's partitioning once the cache is materialized.
        rows.persist().count()
        block_movies = materialize(rows.select("block", "movie_id").distinct())
        with RepeatedLookup(block_movies, "movie_id", movie_bytes) as routes:
            yield RatingBlocks(mu, rows, routes, n_blocks)
        release(block_movies)
    finally:
        rows.unpersist()


def make_ridge_step(
    blocks: RatingBlocks, penalties: list[float], penalties_per_rating: list[float]
) -> Callable[[DataFrame, str], DataFrame]:
    """Build a ridge regression step that maps movie profiles and a key column to fitted profiles.

    The step returns the key column, `n` and `profile`. For "user_id" it fits the users with the
    movies held fixed. For "movie_id" it then also refits the movies against those users. Both
    penalty lists have one entry per profile element.
    """
    dim = len(penalties)
    fixed_reg = np.diag(penalties)
    per_rating_reg = np.diag(penalties_per_rating)
    triu_rows, triu_cols = np.triu_indices(dim)
    n_sums = len(triu_rows) + dim

    def equation_terms(n, residual, *factors) -> Iterator:
        """Yield a pair's terms of the normal equations, as arrays or columns, starting with `n`."""
        features = [1.0, *factors]
        yield from (n * a * b for a, b in combinations_with_replacement(features, 2))
        yield from (residual * value for value in features)

    def build_inputs(
        n: np.ndarray, excess: np.ndarray, fixed_profiles: np.ndarray
    ) -> list[np.ndarray]:
        return [n, excess - n * fixed_profiles[:, 0], *fixed_profiles[:, 1:].T.copy()]

    def sum_terms_by_key(
        keys: np.ndarray, n_keys: int, inputs: list[np.ndarray]
    ) -> np.ndarray:
        return np.array(
            [np.bincount(keys, term, n_keys) for term in equation_terms(*inputs)]
        ).T

    def solve_ridge(sums: np.ndarray) -> np.ndarray:
        gram = np.empty((len(sums), dim, dim))
        gram[:, triu_rows, triu_cols] = gram[:, triu_cols, triu_rows] = sums[:, :-dim]
        gram += fixed_reg + sums[:, :1, None] * per_rating_reg
        return np.linalg.solve(gram, sums[:, -dim:, None])[..., 0]

    def to_list_array(matrix: np.ndarray) -> pa.Array:
        offsets = np.arange(0, matrix.size + 1, matrix.shape[1])
        return pa.ListArray.from_arrays(offsets, matrix.ravel())

    def refit_block(rows: pa.Table, block_profiles: pa.Table, key: str) -> pa.Table:
        users, movies = (
            rows[name].combine_chunks().dictionary_encode("encode")
            for name in RATING_KEY_COLUMNS
        )
        user_idx = users.indices.to_numpy()
        movie_idx = movies.indices.to_numpy()
        n = rows["n"].to_numpy()
        excess = rows["excess"].to_numpy()
        movie_profiles = (
            pc.list_flatten(block_profiles["profile"]).to_numpy().reshape(-1, dim)
        )
        profile_idx = (
            pc.index_in(movies.dictionary, block_profiles["movie_id"])
            .fill_null(-1)
            .to_numpy()
        )

        n_users = len(users.dictionary)
        user_profiles = np.zeros((n_users, dim))
        counts = np.zeros(n_users, np.int64)
        for start, end in pairwise([*np.unique(user_idx[::ROWS_PER_STEP]), n_users]):
            row_idx = np.arange(
                *user_idx.searchsorted(np.array([start, end], user_idx.dtype))
            )
            row_idx = row_idx[profile_idx[movie_idx[row_idx]] >= 0]
            inputs = build_inputs(
                n[row_idx],
                excess[row_idx],
                movie_profiles[profile_idx[movie_idx[row_idx]]],
            )
            sums = sum_terms_by_key(user_idx[row_idx] - start, end - start, inputs)
            counts[start:end], is_fitted = sums[:, 0], sums[:, 0] > 0
            user_profiles[start:end][is_fitted] = solve_ridge(sums[is_fitted])
        if key == "user_id":
            fitted = pa.table(
                {
                    key: users.dictionary,
                    "n": counts,
                    "profile": to_list_array(user_profiles),
                }
            )
            return fitted.filter(counts > 0)

        # Skip pre-aggregation for movies with few pairs: the raw inputs are smaller than the sums.
        is_used = ((counts > 0) & np.asarray(users.dictionary.is_valid()))[user_idx]
        is_aggregated = (
            np.bincount(movie_idx[is_used], minlength=len(profile_idx)) * (dim + 1)
            > n_sums
        )
        agg_rows, raw_rows = (
            np.flatnonzero(is_used & mask[movie_idx])
            for mask in (is_aggregated, ~is_aggregated)
        )
        sums, sum_idx = (
            np.zeros((is_aggregated.sum(), n_sums), order="F"),
            is_aggregated.cumsum() - 1,
        )
        for row_idx in np.split(
            agg_rows, range(ROWS_PER_STEP, len(agg_rows), ROWS_PER_STEP)
        ):
            inputs = build_inputs(
                n[row_idx], excess[row_idx], user_profiles[user_idx[row_idx]]
            )
            sums += sum_terms_by_key(sum_idx[movie_idx[row_idx]], len(sums), inputs)
        raw_inputs = np.stack(
            build_inputs(
                n[raw_rows], excess[raw_rows], user_profiles[user_idx[raw_rows]]
            ),
            axis=1,
        )
        movie_ids = movies.dictionary.filter(is_aggregated), movies.dictionary.take(
            movie_idx[raw_rows]
        )
        parts = [
            pa.table({key: i, "part": to_list_array(m)})
            for i, m in zip(movie_ids, (sums, raw_inputs))
        ]
        return pa.Table.from_batches(
            pa.concat_tables(parts).to_batches(50_000), parts[0].schema
        )

    @F.arrow_udf("array<double>")
    def solve(sums: pa.Array) -> pa.Array:
        return to_list_array(solve_ridge(sums.flatten().to_numpy().reshape(-1, n_sums)))

    def refit(movies: DataFrame, key: str) -> DataFrame:
        columns = "n bigint, profile" if key == "user_id" else "part"
        schema = f"{key} {dict(blocks.rows.dtypes)[key]}, {columns} array<double>"
        block_results = blocks.per_block(
            movies, lambda rows, profiles: refit_block(rows, profiles, key), schema
        )
        if key == "user_id":
            return block_results
        part = F.col("part")
        sums = [
            F.sum(F.when(F.size(part) == n_sums, part[index]).otherwise(term))
            for index, term in enumerate(
                equation_terms(*[part[index] for index in range(dim + 1)])
            )
        ]
        # Repartition first: map-side aggregation would expand every raw input to all the sums.
        totals = (
            block_results.repartition(key)
            .groupBy(key)
            .agg(F.array(*sums).alias("sums"))
        )
        n = F.col("sums")[0].cast("bigint").alias("n")
        return totals.select(key, n, solve("sums").alias("profile"))

    return refit
