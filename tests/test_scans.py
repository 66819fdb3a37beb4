"""Tests that queries prune unused columns and aggregate ratings before any shuffle."""

import re

import pytest

from halfstar.operators.sizing import repartition_if_small
from halfstar.queries import all_queries
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import Tables
from tests.support import (
    get_executed_plan,
    largest_partition_share,
    get_sample_data_dir,
)

RATINGS_SCAN_PATTERN = r"FileScan parquet \[([^\]]*)\].*/ratings\.parquet"


def get_executed_plan_lines(spark, name: str) -> list[str]:
    plan = get_executed_plan(all_queries()[name](spark, get_sample_data_dir("sf0.001")))
    return re.split(r"^\+- == Initial Plan ==", plan, flags=re.MULTILINE)[
        0
    ].splitlines()


@pytest.mark.parametrize(
    "name, columns",
    [
        ("genre_vocabulary", ["movie_id"]),
        ("genre_coverage", ["movie_id"]),
        ("user_stats", ["user_id", "rating"]),
        ("top_titles", ["movie_id", "rating"]),
        ("release_year_stats", ["movie_id", "rating"]),
        ("user_mean_histogram", ["user_id", "rating"]),
        ("review_age_stats", ["movie_id", "rating", "rated_at"]),
        ("movie_bias", ["movie_id", "rating", "rated_at"]),
        ("global_mean", ["movie_id", "rating", "rated_at"]),
    ],
)
def test_ratings_scans_use_column_pruning_and_partial_aggregation(
    large_scale_spark, name, columns
):
    plan_lines = get_executed_plan_lines(large_scale_spark, name)
    scans = {
        index: scan
        for index, line in enumerate(plan_lines)
        if (scan := re.search(RATINGS_SCAN_PATTERN, line))
    }
    assert scans
    for index, scan in scans.items():
        assert re.findall(r"(\w+)#", scan[1]) == columns
        operators_above = re.findall(
            r"HashAggregate|Exchange|Join", "".join(plan_lines[:index])
        )
        assert operators_above[-1] == "HashAggregate"


def test_null_filters_are_pushed_down_to_scan(spark):
    (scan,) = [
        s
        for s in get_executed_plan_lines(spark, "drop_incomplete")
        if re.search(RATINGS_SCAN_PATTERN, s)
    ]
    assert "IsNotNull(rating)" in scan and "IsNotNull(rated_at)" in scan


def test_bias_features_avoid_shuffle_for_small_model(spark):
    assert "hashpartitioning" not in "".join(
        get_executed_plan_lines(spark, "bias_features")
    )


def test_repartitions_only_small_inputs_with_few_files(spark):
    small_df = Tables(spark, get_sample_data_dir("sf0.1")).new_ratings
    tiny_df = Tables(spark, get_sample_data_dir("sf0.001")).new_ratings
    many_files_df = materialize(small_df.repartition(16))
    huge_df = small_df.join(small_df, "user_id")
    assert all(
        repartition_if_small(df) is df for df in (tiny_df, many_files_df, huge_df)
    )
    if spark.sparkContext.defaultParallelism > 1:
        assert largest_partition_share(repartition_if_small(small_df)) < 0.6
