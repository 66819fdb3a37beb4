"""Test that approximate aggregates stay within their stated error bounds."""

import pandas as pd
import pytest

from halfstar.operators import sketches
from halfstar.queries.estimates import (
    approx_distinct_counts,
    approx_mean_quantiles,
    approx_popular_movies,
)
from halfstar.sources.tables import Tables
from tests.support import collect_sorted_rows, get_sample_data_dir


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir):
    return get_sample_data_dir("sf0.1") if request.param == "sample" else odd_dir


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    ratings = pd.read_parquet(f"{data_dir}/ratings.parquet")
    years = pd.to_datetime(ratings.rated_at, unit="s").dt.strftime("%Y")
    ratings_by_period = {**dict(list(ratings.groupby(years))), "all": ratings}
    estimates = approx_distinct_counts(spark, data_dir).collect()
    assert sorted(row.period for row in estimates) == sorted(ratings_by_period)
    for row in estimates:
        period_ratings = ratings_by_period[row.period]
        assert row.n_rows == len(period_ratings)
        assert row.approx_users == pytest.approx(
            period_ratings.user_id.nunique(), rel=0.05, abs=2
        )
        assert row.approx_movies == pytest.approx(
            period_ratings.movie_id.nunique(), rel=0.05, abs=2
        )


def test_distinct_counts_ignore_duplicates_and_row_order(spark):
    ratings = Tables(spark, get_sample_data_dir("sf0.01")).ratings
    duplicated_df = ratings.union(ratings).repartition(5)
    expected_df, actual_df = [
        sketches.active_counts(df).drop("n_rows") for df in (ratings, duplicated_df)
    ]
    assert collect_sorted_rows(expected_df) == collect_sorted_rows(actual_df)


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    ratings = pd.read_parquet(f"{data_dir}/ratings.parquet").dropna(subset="rating")
    estimates = collect_sorted_rows(approx_mean_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (entity, pct) for entity in ("movie", "user") for pct in (5, 25, 50, 75, 95)
    ]
    for entity, pct, n_entities, estimate in estimates:
        means = ratings.groupby(f"{entity}_id").rating.mean()
        assert n_entities == len(means)
        assert 100 * (means < estimate).mean() <= pct + 1
        assert 100 * (means <= estimate).mean() >= pct - 1


def assert_heavy_hitters(heavy_hitters: list[tuple], exact_counts: pd.Series) -> None:
    total = exact_counts.sum()
    assert set(exact_counts.index[exact_counts >= 0.005 * total]) <= {
        movie_id for movie_id, _, _ in heavy_hitters
    }
    for movie_id, approx_n, n_total in heavy_hitters:
        assert n_total == total
        assert exact_counts[movie_id] >= 0.004 * total
        assert abs(approx_n - exact_counts[movie_id]) <= 0.0005 * total


def test_popular_movies_finds_all_heavy_hitters_within_error_bounds(spark, data_dir):
    ratings = pd.read_parquet(f"{data_dir}/ratings.parquet").dropna(subset="rating")
    assert_heavy_hitters(
        collect_sorted_rows(approx_popular_movies(spark, data_dir)),
        ratings.movie_id.value_counts(),
    )


@pytest.mark.parametrize("partitions", [1, 9, 300])
def test_finds_heavy_hitter_at_threshold_in_long_tailed_data(
    large_scale_spark, partitions
):
    spark = large_scale_spark
    movie_id_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 251 = 1 THEN -2 ELSE id END AS movie_id"
    ratings = spark.range(400_000, numPartitions=partitions).selectExpr(
        movie_id_expr, "3D AS rating"
    )
    exact_counts = ratings.toArrow().to_pandas().movie_id.value_counts()
    heavy_hitters = collect_sorted_rows(sketches.popular_movies(ratings))
    assert [movie_id for movie_id, _, _ in heavy_hitters] == [-1]
    assert_heavy_hitters(heavy_hitters, exact_counts)


def test_empty_input_returns_zero_counts_and_empty_results(spark, empty_dir):
    assert collect_sorted_rows(approx_distinct_counts(spark, empty_dir)) == [
        ("all", 0, 0, 0)
    ]
    assert collect_sorted_rows(approx_mean_quantiles(spark, empty_dir)) == []
    assert collect_sorted_rows(approx_popular_movies(spark, empty_dir)) == []
