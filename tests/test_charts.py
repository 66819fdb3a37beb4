"""Tests for chart statistics against values computed by hand or with NumPy."""

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.operators import charts
from halfstar.operators.totals import totals_by
from tests.support import half_star_ratings, collect_sorted_rows, make_df


def test_histogram_bins_are_right_closed_and_include_empty_bins(spark):
    values_df = spark.tvf.explode(F.lit([1.0, 1.5, 1.51, 5.0, None]))
    histogram_df = charts.histograms(
        values_df, {"x": F.col("col"), "flat": F.lit(2.0)}, bins=5
    )
    assert collect_sorted_rows(histogram_df) == [
        ("flat", 20, 2.0, 0.1, 5),
        *[
            ("x", index, index, 1.0, count)
            for index, count in enumerate([2, 1, 0, 0, 1], start=1)
        ],
    ]


@given(st.lists(st.lists(half_star_ratings, min_size=1), min_size=1, max_size=6))
@example([[0.0, *[3.0, 3.5] * 5, 4.0, 5.0], [2.0]])
def test_box_plot_statistics_match_numpy(spark, groups):
    rows = [
        (user_id, 1, rating, 0)
        for user_id, ratings in enumerate(groups)
        for rating in ratings
    ]
    totals_df = totals_by(make_df(spark, "ratings", rows), "user_id", "rating")
    expected = []
    for user_id, ratings in enumerate(groups):
        q1, median, q3 = np.quantile(ratings, [0.25, 0.5, 0.75])
        inliers = [
            r for r in ratings if q1 - 1.5 * (q3 - q1) <= r <= q3 + 1.5 * (q3 - q1)
        ]
        n_outliers = len(ratings) - len(inliers)
        expected.append(
            (
                user_id,
                len(ratings),
                q1,
                median,
                q3,
                min(inliers),
                max(inliers),
                n_outliers,
            )
        )
    assert (
        collect_sorted_rows(charts.box_statistics(totals_df, ["user_id"])) == expected
    )


@pytest.mark.parametrize(
    "counts, n_points", [([1, 2], 0), ([2, 2, 2], 0), ([1, 2, 3], 80)]
)
def test_trend_line_requires_three_movies_and_two_distinct_counts(
    spark, counts, n_points
):
    rows = [
        (1, movie_id, float(count), 0)
        for movie_id, count in enumerate(counts)
        for _ in range(count)
    ]
    trend_df = charts.popularity_trend_line(
        totals_by(make_df(spark, "ratings", rows), "movie_id")
    )
    points = trend_df.collect()
    assert len(points) == n_points
    assert all(point.band_high == pytest.approx(point.n_ratings) for point in points)


def test_only_star_histogram_clips_to_rating_scale(spark):
    scored_df = spark.sql(
        "VALUES (3D, 3.25D), (10D, 3.75D), (0D, -0.6D) AS t(rating, prediction)"
    )
    assert collect_sorted_rows(charts.prediction_histogram(scored_df)) == [
        (-0.5, 1),
        (3.0, 1),
        (4.0, 1),
    ]
    non_empty_bins = {0.0: (1, 1), 3.0: (1, 1), 4.0: (0, 1), 5.0: (1, 0)}
    expected = [(step / 2, *non_empty_bins.get(step / 2, (0, 0))) for step in range(11)]
    assert collect_sorted_rows(charts.star_histogram(scored_df)) == expected
