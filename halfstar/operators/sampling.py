"""Deterministic, exact-size sampling, stratified by rating.

Ratings are split into strata at their quartiles. Within a stratum, rows are ordered by the MD5 of
"<seed>:<user_id>:<movie_id>", then by rating and timestamp, and the first ceil(n * fraction) are
selected. The sample therefore depends only on the data, not on row order or partitioning.

Ranking each stratum would shuffle the whole table into four tasks. Instead, rows are counted per
rating and hash bucket (the leading hash digits), which gives the strata and the cutoff bucket in
which each stratum reaches its quota. Rows in earlier buckets are selected and those in later ones
are not. Only the cutoff buckets are ranked, and the rest of the table is never shuffled.
"""

from collections.abc import Mapping
from fractions import Fraction
from itertools import groupby
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numbers import double
from halfstar.operators.ranking import exact_quantiles, with_row_number_known_count
from halfstar.operators.sizing import fits_broadcast, repartition_if_small
from halfstar.sources.scratch import materialize, release
from halfstar.sources.tables import RATING_KEY_COLUMNS

# Stratum boundaries: the minimum, the three quartiles and the maximum.
CUT_POINTS = tuple(Fraction(quarter, 4) for quarter in range(5))

# Two hexadecimal digits give 256 buckets.
BUCKET_DIGITS = 2

# The leading buckets are stored in their own partition, so samples of up to 1/8 can prune the rest.
FRONT_BUCKETS = 32


class _StratumCutoffs(NamedTuple):
    """The point at which each stratum reaches its quota, keyed by the stratum's upper bound.

    The `n_rows` rows of all cutoff buckets are ranked together, lower strata first, and
    `last_place` is the row number of a stratum's last selected row in that ranking.
    """

    bucket: dict[float, int]
    last_place: dict[float, int]
    n_rows: int


def _digest(seed: int) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *RATING_KEY_COLUMNS))


def _bucket_column_name(seed: int) -> str:
    return f"hash_bucket_{seed}"


def _zone_column_name(seed: int) -> str:
    return f"hash_zone_{seed}"


def hash_buckets(*seeds: int) -> dict[str, Column]:
    """Return one bucket column per seed, derived from the leading digits of each row's hash.

    Hashing a row costs more than writing it, and sampling scans every row several times. A table
    stored with these columns is sampled directly; any other is first materialized with them.
    """
    return {
        _bucket_column_name(seed): F.conv(
            F.substring(_digest(seed), 1, BUCKET_DIGITS), 16, 10
        ).cast("int")
        for seed in seeds
    }


def materialize_by_bucket(df: DataFrame, *seeds: int) -> DataFrame:
    """Materialize `df` with each seed's `hash_buckets` column and zone partition column."""
    zone_cols = {
        _zone_column_name(seed): (
            F.col(_bucket_column_name(seed)) >= FRONT_BUCKETS
        ).cast("int")
        for seed in seeds
    }
    hashed_df = df.withColumns(hash_buckets(*seeds)).withColumns(zone_cols)
    return materialize(hashed_df, partition_by=list(zone_cols))


def with_hash_buckets(df: DataFrame, *seeds: int) -> DataFrame:
    """Return `df` if it has the seeds' `hash_buckets`, otherwise a materialized copy with them."""
    missing_seeds = [
        seed for seed in seeds if _bucket_column_name(seed) not in df.columns
    ]
    return (
        materialize_by_bucket(repartition_if_small(df), *missing_seeds)
        if missing_seeds
        else df
    )


def _filter_up_to_bucket(df: DataFrame, seed: int, max_bucket: int) -> DataFrame:
    """Filter to buckets 0 through `max_bucket`, using predicates that can be pushed down."""
    if max_bucket < FRONT_BUCKETS and _zone_column_name(seed) in df.columns:
        df = df.where(F.col(_zone_column_name(seed)) == 0)
    return df.where(F.col(_bucket_column_name(seed)) <= max_bucket)


def count_by_bucket(df: DataFrame, *seeds: int) -> DataFrame:
    """Count rows as `n` per `rating`, `hash` and `bucket`, for sampling with any of the seeds."""
    bucket_cols = [_bucket_column_name(seed) for seed in seeds]
    unpivoted_df = df.dropna(subset="rating").unpivot(
        "rating", bucket_cols, "hash", "bucket"
    )
    return unpivoted_df.groupBy("rating", "hash", "bucket").agg(F.count("*").alias("n"))


def _lookup_by_stratum(values: Mapping[float, float]) -> Column:
    """Look up each row's value by its stratum's upper bound; null if the rating is null."""
    return F.coalesce(
        *[F.when(F.col("rating") <= upper, values[upper]) for upper in sorted(values)]
    )


def _find_stratum_cutoffs(
    bucket_counts: DataFrame, fraction: Fraction
) -> _StratumCutoffs:
    """Find each stratum's cutoff on the driver, collecting at most 4 strata x 256 bucket counts."""
    counts_df = (
        bucket_counts.groupBy("stratum_max", "bucket")
        .agg(F.sum("n").alias("n"))
        .where("n > 0")
    )
    cutoff_buckets = {}
    last_row_numbers = {}
    n_rows = 0
    for upper, group in groupby(
        sorted(counts_df.collect()), key=lambda row: row.stratum_max
    ):
        bucket_sizes = {bucket: n for _, bucket, n in group}
        quota = ceil(sum(bucket_sizes.values()) * fraction)
        for bucket, n in bucket_sizes.items():
            if quota <= n:
                cutoff_buckets[upper], last_row_numbers[upper] = bucket, n_rows + quota
                n_rows += n
                break
            quota -= n
    return _StratumCutoffs(cutoff_buckets, last_row_numbers, n_rows)


def mark_sample(
    df: DataFrame, fraction: float, seed: int, bucket_counts: DataFrame | None = None
) -> DataFrame:
    """Add `stratum_max`, the stratum's upper bound, and the `picked` sample flag to every row.

    Rows with a null rating belong to no stratum and are never selected. Passing the result of
    `count_by_bucket` as `bucket_counts` saves a scan. The selected rows are materialized, so they
    can be read without scanning the rest.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"The fraction must be above 0 and at most 1, not {fraction}")
    hashed_df = with_hash_buckets(df, seed)
    if bucket_counts is None:
        bucket_counts = materialize(count_by_bucket(hashed_df, seed))
        marked_df = mark_sample(hashed_df, fraction, seed, bucket_counts)
        release(bucket_counts)
        return marked_df.select(*df.columns, "stratum_max", "picked")

    bucket_counts = bucket_counts.where(F.col("hash") == _bucket_column_name(seed))
    bounds = sorted(
        set(exact_quantiles(bucket_counts, "rating", CUT_POINTS, weight=F.col("n")))
    )
    if not bounds:
        return df.withColumns({"stratum_max": double(None), "picked": F.lit(False)})
    stratum_cols = {
        "stratum_max": _lookup_by_stratum(
            {upper: upper for upper in bounds[1:] or bounds}
        )
    }
    cutoffs = _find_stratum_cutoffs(
        bucket_counts.withColumns(stratum_cols), Fraction(str(fraction))
    )

    stratified_df = hashed_df.withColumns(stratum_cols)
    bucket = F.col(_bucket_column_name(seed))
    cutoff_offset = F.coalesce(bucket - _lookup_by_stratum(cutoffs.bucket), F.lit(1))
    pruned_df = _filter_up_to_bucket(stratified_df, seed, max(cutoffs.bucket.values()))
    candidates_df = materialize(pruned_df.where(cutoff_offset <= 0))
    cutoff_df = candidates_df.where(cutoff_offset == 0).withColumn(
        "_digest", _digest(seed)
    )
    order = ["stratum_max", "_digest", "rating", "rated_at", *df.columns]
    ranked_df = with_row_number_known_count(cutoff_df, order, cutoffs.n_rows)

    def with_picked_flag(subset_df: DataFrame, is_picked: Column) -> DataFrame:
        return subset_df.select(*df.columns, "stratum_max", is_picked.alias("picked"))

    return (
        with_picked_flag(stratified_df.where(cutoff_offset > 0), F.lit(False))
        .union(with_picked_flag(candidates_df.where(cutoff_offset < 0), F.lit(True)))
        .union(
            with_picked_flag(
                ranked_df, F.col("place") <= _lookup_by_stratum(cutoffs.last_place)
            )
        )
    )


def _sample_leading_buckets(
    df: DataFrame, fraction: float, seed: int
) -> DataFrame | None:
    """Sample from a copy in which rows outside the leading buckets keep only their rating.

    Returns None if a stratum's quota extends past the leading buckets, which can happen if the
    stratum is very small or has many duplicate keys.
    """
    bucket_col = _bucket_column_name(seed)
    zone_col = _zone_column_name(seed)
    is_leading = F.col(bucket_col) < FRONT_BUCKETS
    masked_cols = {
        name: F.when(is_leading, F.col(name)) for name in df.columns if name != "rating"
    }
    hashed_df = repartition_if_small(df).withColumns(hash_buckets(seed))
    masked_df = hashed_df.withColumns(
        {**masked_cols, zone_col: (~is_leading).cast("int")}
    )
    materialized_df = materialize(masked_df, partition_by=[zone_col])
    sample_df = mark_sample(materialized_df, fraction, seed).where("picked")
    if sample_df.where(~is_leading).isEmpty():
        return sample_df.select(*df.columns, "stratum_max")
    release(materialized_df)
    return None


def stratified_sample(
    df: DataFrame,
    fraction: float = 0.1,
    seed: int = 1,
    bucket_counts: DataFrame | None = None,
) -> DataFrame:
    """Return a sample stratified by rating, with each row's `stratum_max`."""
    is_small_fraction = 0 < fraction < FRONT_BUCKETS / 16**BUCKET_DIGITS
    needs_copy = bucket_counts is None and _bucket_column_name(seed) not in df.columns
    if is_small_fraction and needs_copy and not fits_broadcast(df):
        if (sample_df := _sample_leading_buckets(df, fraction, seed)) is not None:
            return sample_df
    return mark_sample(df, fraction, seed, bucket_counts).where("picked").drop("picked")


def sample_complement(df: DataFrame, fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """Return the rows that `stratified_sample` does not select."""
    return mark_sample(df, fraction, seed).where(~F.col("picked")).select(*df.columns)
