"""Tests for the random forest, on synthetic features where only `signal` predicts the rating."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.metrics import mse
from halfstar.models.forest import (
    FINAL,
    PILOT,
    Forest,
    ForestSettings,
    TrainingRows,
    assemble_features,
)
from halfstar.sources.store import Store
from tests.support import (
    get_executed_plan,
    largest_partition_share,
    collect_sorted_rows,
    settings,
)

SMALL_FOREST_SETTINGS = ForestSettings(
    features=("signal", "noise", "constant"), n_trees=6, max_depth=4
)


def make_synthetic_features(spark, start: int, end: int) -> DataFrame:
    return spark.range(start, end).selectExpr(
        "id",
        "id % 9 / 2 + pmod(hash(id, 1), 3) / 2 AS rating",
        "id % 9 / 2 AS signal",
        "pmod(hash(id, 2), 100) / 100 AS noise",
        "0.25D AS constant",
        "2.5D AS mu",
    )


@pytest.fixture(scope="module")
def train(spark):
    return make_synthetic_features(spark, 0, 2_000)


@pytest.fixture(scope="module")
def held_out(spark):
    return make_synthetic_features(spark, 2_000, 2_300)


@pytest.fixture(scope="module")
def forest(train):
    return Forest.fit(train, SMALL_FOREST_SETTINGS)


@pytest.fixture(scope="module")
def reloaded(spark, forest, tmp_path_factory):
    store = Store(spark, tmp_path_factory.mktemp("forest"))
    store.publish(forest.save)
    return Forest.load(store.latest())


def collect_predictions(forest: Forest, df: DataFrame) -> list[tuple]:
    return collect_sorted_rows(forest.predict(df).select("id", "prediction"))


def test_pilot_and_final_forest_settings():
    assert (PILOT.n_trees, len(PILOT.features), PILOT.features_per_split) == (300, 9, 3)
    assert (FINAL.n_trees, len(FINAL.features), FINAL.features_per_split) == (50, 8, 2)


def test_training_rows_are_preserved_exactly_and_duplicates_cause_no_skew(
    spark, train, forest
):
    base_df = train.select("rating", *SMALL_FOREST_SETTINGS.features)
    df = base_df.union(
        spark.range(100_000).selectExpr("1D", "0.123456789D", "0.5D", "0.25D")
    )
    partitioned_df, n_rows, _ = TrainingRows.of(df)
    assert (
        partitioned_df.count() == n_rows == 102_000
        and df.exceptAll(partitioned_df).isEmpty()
    )
    assert largest_partition_share(partitioned_df) < 0.3
    assert forest.n_train == 2_000


def test_rows_with_few_duplicates_are_shuffled_once_without_aggregation(train):
    plan = get_executed_plan(TrainingRows.of(train).rows).split("Initial Plan")[0]
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan


def test_duplicate_rows_are_weighted_by_frequency(spark):
    df = spark.range(4_000).selectExpr(
        "id % 200 / 1 AS signal", "if(id < 200, 1D, 5D) AS rating"
    )
    root_only_forest = Forest.fit(
        df, ForestSettings(features=("signal",), n_trees=20, max_depth=0)
    )
    assert root_only_forest.predict(df).first().prediction == pytest.approx(
        4.8, abs=0.05
    )


def test_feature_importances_rank_signal_first(spark, forest):
    importances = forest.importance_table(spark).orderBy("place").collect()
    assert [row.feature for row in importances] == ["signal", "noise", "constant"]
    assert sum(row.importance for row in importances) == pytest.approx(1)
    assert importances[-1].importance == 0


def test_features_are_matched_by_name(forest, held_out):
    reordered_df = held_out.select(held_out.columns[::-1])
    assert collect_predictions(forest, reordered_df) == collect_predictions(
        forest, held_out
    )


def test_fit_is_independent_of_row_order(train, held_out, forest):
    refitted = Forest.fit(train.orderBy("noise").repartition(5), SMALL_FOREST_SETTINGS)
    assert collect_predictions(refitted, held_out) == collect_predictions(
        forest, held_out
    )


def test_fit_is_independent_of_shuffle_partitions(spark, held_out):
    def fit_and_predict(n_partitions: str) -> list[tuple]:
        with settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            return collect_predictions(
                Forest.fit(
                    make_synthetic_features(spark, 0, 150_000), SMALL_FOREST_SETTINGS
                ),
                held_out,
            )

    assert fit_and_predict("3") == fit_and_predict("8")


def test_reloaded_forest_gives_same_predictions(forest, reloaded, held_out):
    assert replace(reloaded, model=None) == replace(forest, model=None)
    assert collect_predictions(reloaded, held_out) == collect_predictions(
        forest, held_out
    )


@pytest.mark.parametrize("name", ["forest", "reloaded"])
def test_error_curve_matches_per_tree_scoring(request, held_out, name):
    forest = request.getfixturevalue(name)
    scored_df = assemble_features(held_out, SMALL_FOREST_SETTINGS.features)
    for index, tree in enumerate(forest.model.trees):
        scored_df = tree.transform(scored_df).withColumnRenamed(
            "prediction", f"tree_{index}"
        )
    running_means = [
        sum(F.col(f"tree_{index}") for index in range(n)) / n for n in range(1, 7)
    ]
    predictions = [F.col("mu"), *running_means]
    baseline, *errors = scored_df.agg(
        *[mse(F.col("rating"), prediction) for prediction in predictions]
    ).first()

    expected = [
        (n, 2_000, 300, baseline, error) for n, error in enumerate(errors, start=1)
    ]
    assert collect_sorted_rows(forest.error_curve(held_out)) == [
        pytest.approx(row) for row in expected
    ]
    assert errors[-1] < baseline / 2


def test_error_curve_has_null_errors_for_empty_input(forest, held_out):
    curve_df = forest.error_curve(held_out.where("id < 0"))
    assert collect_sorted_rows(curve_df) == [
        (n, 2_000, 0, None, None) for n in range(1, 7)
    ]


@pytest.mark.parametrize("ratings", [[4.0], [3.0, 4.0], [3.0] * 9 + [4.0] * 9])
def test_predictions_stay_within_rating_range_of_tiny_training_set(
    spark, held_out, ratings
):
    df = spark.tvf.explode(F.lit(ratings)).toDF("rating")
    tiny_forest = Forest.fit(
        df.withColumns(dict.fromkeys(SMALL_FOREST_SETTINGS.features, F.lit(0.5))),
        SMALL_FOREST_SETTINGS,
    )
    assert tiny_forest.model.getBootstrap()
    assert set(tiny_forest.importances().values()) == {0}
    assert all(
        min(ratings) <= value <= max(ratings)
        for _, value in collect_predictions(tiny_forest, held_out)
    )
    error = (
        tiny_forest.predict(held_out)
        .agg(mse(F.col("rating"), F.col("prediction")))
        .first()[0]
    )
    assert collect_sorted_rows(tiny_forest.error_curve(held_out))[-1][
        -1
    ] == pytest.approx(error)
