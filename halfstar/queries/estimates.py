"""Approximate queries with bounded error, for when exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import sketches
from halfstar.sources.tables import Tables


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts, per review year and overall."""
    return sketches.active_counts(Tables(spark, data_dir).ratings)


def approx_mean_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles each of the per-user and per-movie mean ratings."""
    return sketches.mean_percentiles(Tables(spark, data_dir).ratings)


def approx_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies with at least 0.5% of all ratings, without computing a count for every movie."""
    return sketches.popular_movies(Tables(spark, data_dir).ratings)
