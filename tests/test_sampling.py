"""Tests for samples and splits against a sort-based Python reference implementation."""

from collections import Counter
from fractions import Fraction
from hashlib import md5
from math import ceil

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from halfstar.operators import ranking, sampling
from halfstar.operators.sampling import mark_sample, stratified_sample
from halfstar.sources.tables import RATING_COLUMNS
from tests.support import (
    get_executed_plan,
    sort_rows,
    rating_rows,
    collect_sorted_rows,
    make_df,
)


def sample_by_sorting(rows: list[tuple], fraction: float, seed: int) -> list[tuple]:
    rated_rows = [row for row in rows if row[2] is not None]
    if not rated_rows:
        return []
    quantiles = sorted(
        set(np.quantile([row[2] for row in rated_rows], [0, 0.25, 0.5, 0.75, 1]))
    )
    upper_bounds = quantiles[1:] or quantiles

    def hash_row(row: tuple) -> str:
        return md5(f"{seed}:{row[0]}:{row[1]}".encode()).hexdigest()

    sampled_rows = []
    for lower, upper in zip([-np.inf, *upper_bounds], upper_bounds):
        stratum = sorted(
            sort_rows(row for row in rated_rows if lower < row[2] <= upper),
            key=hash_row,
        )
        sampled_rows += stratum[: ceil(len(stratum) * Fraction(str(fraction)))]
    return sampled_rows


def subtract_rows(rows: list[tuple], rows_to_remove: list[tuple]) -> list[tuple]:
    return list((Counter(rows) - Counter(rows_to_remove)).elements())


def label_rows(rows_by_label: dict) -> list[tuple]:
    return sort_rows(
        (*row, label) for label, rows in rows_by_label.items() for row in rows
    )


@given(rating_rows, st.sampled_from([0.002, 0.1, 0.35, 1]), st.integers(0, 9))
@example([(1, 1, 3.0, None)] * 25, 0.1, 1)
@example([(1, 1, 3.0, time) for time in (None, 3, 2, 1) * 5], 0.35, 1)
@example([(1, 1, rating, 0) for rating in (1.0, 2.0, 3.0, 4.0) * 7], 0.35, 1)
@example([(user, 1, 3.0, 0) for user in range(100)], 0.07, 1)
@example([(1, 1, 1.0, 0), (1, 2, 5.0, 0)], 0.1, 1)
@example([(1, 1, None, 0)], 0.1, 1)
def test_samples_first_rows_of_each_stratum_in_hash_order(spark, rows, fraction, seed):
    sampled_rows = sample_by_sorting(rows, fraction, seed)
    marked_df = mark_sample(make_df(spark, "ratings", rows), fraction, seed).drop(
        "stratum_max"
    )
    assert collect_sorted_rows(marked_df) == label_rows(
        {True: sampled_rows, False: subtract_rows(rows, sampled_rows)}
    )


def test_sample_matches_reference_when_data_exceeds_single_task_limits(
    large_scale_spark, monkeypatch
):
    monkeypatch.setattr(ranking, "MAX_COLLECTED_VALUES", 0)
    monkeypatch.setattr(ranking, "MAX_ROWS_FOR_ONE_TASK", 0)
    rows = [(n % 50, n % 7, n * 37 % 500 / 100, n % 3) for n in range(3_000)]
    rows += [(1, 1, 2.5, time) for time in range(1_500)]
    sample_df = stratified_sample(make_df(large_scale_spark, "ratings", rows), 0.5)
    assert collect_sorted_rows(sample_df.select(*RATING_COLUMNS)) == sort_rows(
        sample_by_sorting(rows, 0.5, 1)
    )


def test_sampling_does_not_shuffle_input(spark):
    rows = [(user, 1, user % 10 / 2, 0) for user in range(500)]
    assert "Exchange" not in get_executed_plan(
        stratified_sample(make_df(spark, "ratings", rows))
    )


@pytest.mark.parametrize("fraction", [0, -0.1, 1.5])
def test_rejects_out_of_range_fraction(spark, fraction):
    with pytest.raises(ValueError, match="fraction"):
        stratified_sample(make_df(spark, "ratings", []), fraction)


@pytest.mark.parametrize(("fraction", "skips_folders"), [(0.05, True), (0.5, False)])
def test_small_sample_uses_partition_pruning(
    spark, monkeypatch, fraction, skips_folders
):
    plans = []
    original_materialize = sampling.materialize

    def recording_materialize(df, **kwargs):
        if "stratum_max" in df.columns:
            plans.append(get_executed_plan(df))
        return original_materialize(df, **kwargs)

    monkeypatch.setattr(sampling, "materialize", recording_materialize)
    rows = [(user, user % 7, 3.0, user) for user in range(2000)]
    ratings_df = spark.createDataFrame(rows, list(RATING_COLUMNS))
    sample_df = stratified_sample(ratings_df, fraction, seed=1).drop("stratum_max")
    assert collect_sorted_rows(sample_df) == sort_rows(
        sample_by_sorting(rows, fraction, 1)
    )
    assert ("PartitionFilters: []" not in plans[0]) == skips_folders
