"""Tests that alternating least squares sweeps avoid shuffling ratings and are independent of block size."""

import re

import pytest

from halfstar.models import alternating
from halfstar.models.joint import fit_joint_biases
from halfstar.models.parcels import bias_sweep
from halfstar.models.taste import TasteModel, FactorizationSettings
from tests.support import get_executed_plan, collect_sorted_rows, make_df

RATINGS = [
    (user_id, movie_id, user_id * movie_id % 11 / 2, 0)
    for user_id in range(1, 30)
    for movie_id in range(1, 20)
    if user_id % movie_id < 2
] + [(3, 1, 1.0, 0)] * 200


def use_small_blocks(monkeypatch) -> None:
    monkeypatch.setattr(alternating, "MAX_BLOCK_ROWS", 100)
    monkeypatch.setattr(alternating, "ROWS_PER_STEP", 7)


def test_sweep_does_not_shuffle_ratings_or_user_aggregates(
    large_scale_spark, monkeypatch
):
    use_small_blocks(monkeypatch)
    movies_df = large_scale_spark.range(1, 20).selectExpr(
        "id AS movie_id", "array(0D, 1D) AS profile"
    )
    with alternating.rated_pairs(
        make_df(large_scale_spark, "ratings", RATINGS), 2
    ) as pairs:
        assert pairs.rows.count() == len(RATINGS) - 200
        plan = get_executed_plan(
            alternating.make_ridge_step(pairs, [1.0, 1.0], [0.0, 0.0])(
                movies_df, "movie_id"
            )
        )
    plan_above_cache_scan = plan.split("InMemoryTableScan")[0]
    assert re.findall(r"Exchange \w+\((\w+)", plan_above_cache_scan) == ["movie_id"]


def test_latent_factors_are_independent_of_block_size(spark, monkeypatch):
    def fit_factors() -> list[float]:
        model = TasteModel.fit(
            make_df(spark, "ratings", RATINGS), FactorizationSettings(sweeps=2)
        )
        factor_tables = sorted(model.users.collect()), sorted(model.movies.collect())
        return [
            value
            for rows in factor_tables
            for key, factors in rows
            for value in (key, *factors)
        ]

    single_block_factors = fit_factors()
    use_small_blocks(monkeypatch)
    assert fit_factors() == pytest.approx(single_block_factors, abs=1e-12)


def test_blocked_joint_biases_do_not_join_on_null_ids(spark, monkeypatch):
    monkeypatch.setattr(alternating, "MAX_BLOCK_ROWS", 2)
    values_sql = (
        "(1L, 1L, 4D), (1L, NULL, 5D), (NULL, 1L, 2D), (NULL, 2L, 3D), (2L, NULL, 1D)"
    )
    ratings_df = spark.sql(f"VALUES {values_sql} AS t(user_id, movie_id, rating)")
    assert collect_sorted_rows(fit_joint_biases(ratings_df, sweeps=2)) == [
        ("movie", None, 1, 1.0),
        ("movie", 1, 1, 0.0),
        ("user", None, 1, -1.0),
        ("user", 1, 1, 1.0),
    ]


def test_bias_sweep_matches_ridge_step_without_shuffling_ratings(
    large_scale_spark, monkeypatch
):
    def collect_biases(df) -> dict[int, float]:
        return {row.movie_id: row.profile[0] for row in df.dropna().collect()}

    use_small_blocks(monkeypatch)
    spark = large_scale_spark
    null_id_df = spark.sql(
        "VALUES (1L, NULL, 5D, 0L), (NULL, 1L, 2D, 0L), (NULL, 20L, 3D, 0L)"
    )
    ratings_df = make_df(spark, "ratings", RATINGS).union(null_id_df)
    movies_df = spark.range(1, 21).selectExpr(
        "id AS movie_id", "array(id / 9) AS profile"
    )
    with alternating.rated_pairs(ratings_df, 1) as pairs, bias_sweep(pairs) as sweep:
        expected = collect_biases(
            alternating.make_ridge_step(pairs, [0.0], [0.0])(movies_df, "movie_id")
        )
        assert collect_biases(sweep(movies_df)) == pytest.approx(expected, abs=1e-12)
        plan = get_executed_plan(sweep(movies_df)).split("\n+- == Initial Plan")[0]
    exchange_inputs = re.findall(
        r"Exchange .*\n(?:.*Project .*\n)*\W*(?:\d+\) )?(\w+)", plan
    )
    assert (
        exchange_inputs.count("FlatMapCoGroupsInArrow") == 2
        and "TableCacheQueryStage" not in exchange_inputs
    )
