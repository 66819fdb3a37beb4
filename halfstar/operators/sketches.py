"""Low-cost approximate aggregates for dashboards, computed from fixed-size sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import review_year
from halfstar.operators.prepare import union_by_name, filter_rated
from halfstar.operators.totals import mean_rating, totals_by

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
REGISTER_BITS = 14

PERCENTILES = (5, 25, 50, 75, 95)

# The relative rank error of an approximate percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1_000

# A frequent-items sketch tracking m items has a count error of at most (this / m) * total rows.
FREQUENT_ITEMS_ERROR = 3.5

# Each scan task produces a sketch. These are merged into this many groups before the final merge.
MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def _estimate_distinct(sketch_col: str) -> Column:
    # The estimate of an unmerged sketch depends on insertion order. A self-union forces the
    # register-based estimate, which depends only on the set of values.
    return F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col))


def active_counts(ratings: DataFrame) -> DataFrame:
    """Count rows and approximate distinct users and movies, per review year and for period "all".

    The table is scanned once: the overall figures come from merging the yearly sketches.
    """
    yearly_df = ratings.groupBy(
        review_year(F.col("rated_at")).alias("year"), _merge_group()
    ).agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg("user_id", REGISTER_BITS).alias("users"),
        F.hll_sketch_agg("movie_id", REGISTER_BITS).alias("movies"),
    )
    zero_count_df = ratings.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("n")
    )
    periods = F.array_compact(F.array(F.col("year").cast("string"), F.lit("all")))
    merged_df = (
        union_by_name(yearly_df, zero_count_df)
        .withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n").alias("n_rows"),
            F.hll_union_agg("users").alias("users"),
            F.hll_union_agg("movies").alias("movies"),
        )
    )
    return merged_df.select(
        "period",
        "n_rows",
        _estimate_distinct("users").alias("approx_users"),
        _estimate_distinct("movies").alias("approx_movies"),
    )


def mean_percentiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate percentiles of the per-user and per-movie mean ratings."""
    fractions = [pct / 100 for pct in percentiles]
    estimates = F.percentile_approx(mean_rating(), fractions, RANK_ACCURACY)

    def estimate_percentiles(entity: str) -> DataFrame:
        return totals_by(ratings, f"{entity}_id").agg(
            F.lit(entity).alias("entity"),
            F.count("*").alias("n_entities"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )

    combined_df = estimate_percentiles("user").union(estimate_percentiles("movie"))
    exploded_df = combined_df.select(
        "*", F.explode("estimates").alias("pct", "estimate")
    )
    return exploded_df.select("entity", "pct", "n_entities", "estimate")


def popular_movies(
    ratings: DataFrame, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Return the movies with at least `min_share` of all ratings, with `approx_n` and `n_total`.

    Counts are accurate to within `error` times the total. There are no false negatives, and any
    false positive has a share of at least `min_share - 2 * error`. The table is scanned once and
    only sketches are shuffled.
    """
    max_items = ceil(FREQUENT_ITEMS_ERROR / error)
    sketches_df = (
        filter_rated(ratings)
        .groupBy(_merge_group())
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(movie_id, {max_items})").alias("sketch"),
        )
    )
    # Without a grouping key, approx_top_k_combine fails on a partition that has no sketch.
    merged_df = sketches_df.groupBy(F.lit(True)).agg(
        F.sum("n").alias("n_total"),
        F.expr(f"approx_top_k_combine(sketch, {max_items})").alias("sketch"),
    )
    counts_df = merged_df.select(
        "n_total", F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_items})"))
    )
    popular_df = counts_df.where(
        F.col("count") >= (min_share - error) * F.col("n_total")
    )
    return popular_df.select("item", "count", "n_total").toDF(
        "movie_id", "approx_n", "n_total"
    )
