"""Tests that global ranks match a Python sort, regardless of partitioning."""

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.operators import ranking
from halfstar.operators.ranking import (
    exact_quantiles,
    with_row_number,
    preview,
    top_with_ties,
)
from tests.support import (
    half_star_ratings,
    largest_partition_share,
    collect_sorted_rows,
    make_df,
)


def test_ranks_are_consecutive_across_partitions(large_scale_spark):
    df = large_scale_spark.range(5_000, numPartitions=7).withColumn(
        "n", F.col("id") % 3
    )
    ranked_df = ranking.rank_by_count(df, "id").select("place", "id")
    expected = sorted(range(5_000), key=lambda number: (-(number % 3), number))
    assert collect_sorted_rows(ranked_df) == list(enumerate(expected, start=1))


def test_duplicate_rows_are_numbered_across_multiple_tasks(large_scale_spark):
    duplicates_df = large_scale_spark.range(4_000, numPartitions=16).select(
        F.lit(1).alias("value")
    )
    numbered_df = with_row_number(duplicates_df, ["value"])
    assert collect_sorted_rows(numbered_df) == [
        (1, row_number) for row_number in range(1, 4_001)
    ]
    assert len(numbered_df.inputFiles()) >= 6


@pytest.mark.parametrize(
    "k, expected",
    [
        (1, [(9, 1)]),
        (2, [(7, 2), (7, 2), (7, 2), (9, 1)]),
        (4, [(7, 2), (7, 2), (7, 2), (9, 1)]),
        (5, [(3, 5), (7, 2), (7, 2), (7, 2), (9, 1)]),
        (99, [(1, 6), (3, 5), (7, 2), (7, 2), (7, 2), (9, 1)]),
    ],
)
def test_top_k_includes_ties(spark, k, expected):
    df = spark.tvf.explode(F.lit([7, 1, 9, 7, 3, 7])).toDF("n")
    assert collect_sorted_rows(top_with_ties(df, "n", k)) == expected


def test_top_k_avoids_skew_when_all_rows_tie(large_scale_spark):
    df = large_scale_spark.range(4_000, numPartitions=8).withColumn("n", F.lit(1))
    top_df = top_with_ties(df, "n", 10)
    assert top_df.count() == 4_000
    assert largest_partition_share(top_df) < 0.2


def test_preview_breaks_ties_by_remaining_columns(spark):
    rows = [(2, 1, 1.0, 0), (1, 9, 5.0, 0), (1, 9, None, 0), (3, 0, 1.0, 0)]
    preview_df = preview(make_df(spark, "ratings", rows), ["user_id"], 3)
    assert collect_sorted_rows(preview_df) == [
        (1, *rows[2]),
        (2, *rows[1]),
        (3, *rows[0]),
    ]


@pytest.mark.parametrize("collect_limit", [ranking.MAX_COLLECTED_VALUES, 0])
@given(
    values=st.lists(
        st.none() | half_star_ratings | st.floats(-10, 10), min_size=10, max_size=200
    ),
    points=st.lists(st.fractions(0, 1), min_size=1, max_size=4),
)
@example(values=[None], points=[0])
@example(values=[2.5], points=[0, 1])
def test_quantiles_match_numpy(large_scale_spark, collect_limit, values, points):
    df = make_df(large_scale_spark, "ratings", [(1, 1, value, 0) for value in values])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ranking, "MAX_COLLECTED_VALUES", collect_limit)
        quantiles = exact_quantiles(df, "rating", points)

    non_null_values = [value for value in values if value is not None]
    expected = [
        np.quantile(non_null_values, float(point))
        for point in points
        if non_null_values
    ]
    assert quantiles == pytest.approx(expected)
