"""Tests for training sets too large for MLlib to cache, simulated with a cache limit of 0."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from halfstar.functions.metrics import mse
from halfstar.models import forest as forests
from halfstar.models import levelwise
from halfstar.models.binning import find_bin_thresholds, bin_features
from halfstar.models.forest import Forest, assemble_features
from halfstar.models.tree_export import as_mllib_model
from halfstar.queries import all_queries
from halfstar.sources.store import Store
from tests.support import (
    Stopped,
    get_executed_plan,
    collect_sorted_rows,
    get_sample_data_dir,
    settings,
)
from tests.test_forest import (
    SMALL_FOREST_SETTINGS,
    make_synthetic_features,
    collect_predictions,
)


@pytest.fixture(autouse=True)
def every_forest_is_large(monkeypatch):
    monkeypatch.setattr(forests, "MAX_CACHED_DRAWS", 0)
    monkeypatch.setattr(
        RandomForestRegressor, "fit", lambda *_: pytest.fail("Rows were cached")
    )


def test_tree_matches_mllib_without_random_sampling(spark, monkeypatch):
    monkeypatch.setattr(levelwise, "BOOTSTRAP_COUNTS", np.ones(2**16, np.uint8))
    monkeypatch.setattr(levelwise, "MAX_TALLIES", 2_000)
    features = ("a", "b", "c")
    df = spark.range(700).selectExpr(
        "id", *[f"hash(id, '{n}') % 8 / 4 AS {n}" for n in features]
    )
    df = df.withColumn("rating", F.expr("5 + a * b + sin(3 * c) + hash(id) / 4e9"))
    thresholds = find_bin_thresholds(df, features, 64)
    trees = levelwise.grow_trees(
        bin_features(df, features, thresholds),
        thresholds,
        0,
        n_trees=2,
        max_depth=6,
        n_draws=3,
        min_leaf=9,
        seed=1,
    )
    levelwise_model = as_mllib_model(
        spark, trees, thresholds, RandomForestRegressor(numTrees=2)
    )
    df = assemble_features(df, features)
    mllib_tree = DecisionTreeRegressor(
        labelCol="rating", maxDepth=6, minInstancesPerNode=9
    ).fit(df)
    actual, expected = (
        collect_sorted_rows(m.transform(df).select("id", "prediction"))
        for m in (levelwise_model, mllib_tree)
    )
    assert actual == [pytest.approx(row) for row in expected]
    assert [tree.numNodes for tree in levelwise_model.trees] == [
        mllib_tree.numNodes
    ] * 2
    assert levelwise_model.featureImportances.toArray() == pytest.approx(
        mllib_tree.featureImportances.toArray()
    )


def test_each_tree_uses_independent_bootstrap_sample_of_all_rows(spark):
    df = spark.range(90_000, numPartitions=2).selectExpr("1D AS a", "3D AS rating")
    thresholds = find_bin_thresholds(df, ["a"], 64)
    binned_df = bin_features(df, ["a"], thresholds)
    trees = levelwise.grow_trees(
        binned_df,
        thresholds,
        1,
        n_trees=200,
        max_depth=0,
        n_draws=1,
        min_leaf=5,
        seed=1,
    )
    sample_sizes = trees.tally[:, 1].real
    assert sample_sizes.mean() == pytest.approx(90_000, abs=100)
    assert sample_sizes.std() == pytest.approx(300, rel=0.2)
    assert (trees.tally[:, 1].imag == 2 * sample_sizes).all()


def test_large_forest_beats_baseline_and_is_deterministic(spark, tmp_path):
    train_df = make_synthetic_features(spark, 0, 40_000)
    held_out_df = make_synthetic_features(spark, 40_000, 40_300)
    forest_settings = replace(
        SMALL_FOREST_SETTINGS, features=("signal", "noise"), n_trees=20
    )
    forest = Forest.fit(train_df, forest_settings)
    *_, baseline, error = collect_sorted_rows(forest.error_curve(held_out_df))[-1]
    mse_df = forest.predict(held_out_df).agg(mse(F.col("rating"), F.col("prediction")))
    assert error == pytest.approx(mse_df.first()[0]) and error < baseline / 5
    assert forest.n_train == 40_000 and forest.importances()["signal"] > 0.8

    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "99"}
    with settings(spark, {"spark.sql.shuffle.partitions": "3", **arrow_conf}):
        refitted = Forest.fit(train_df.orderBy("noise").repartition(5), forest_settings)
    store = Store(spark, tmp_path)
    store.publish(refitted.save)
    assert collect_predictions(
        Forest.load(store.latest()), held_out_df
    ) == collect_predictions(forest, held_out_df)


def test_large_final_forest_mse_is_at_most_ten_percent_above_weighted_model(spark):
    summary = all_queries()["forest_summary"](
        spark, get_sample_data_dir("sf0.001")
    ).first()
    assert summary.n_trees == 50 and summary.mse <= 1.1 * summary.additive_mse


@pytest.mark.parametrize(
    "name", ["pilot_forest_error_curve", "pilot_forest_importance"]
)
def test_pilot_forest_training_does_not_recompute_joins(spark, monkeypatch, name):
    def check_plan_and_stop(sample_df, _):
        assert "Join" not in get_executed_plan(sample_df)
        raise Stopped

    monkeypatch.setattr(Forest, "fit", check_plan_and_stop)
    with pytest.raises(Stopped):
        all_queries()[name](spark, get_sample_data_dir("sf0.001"))


def compute_root_histograms(spark, rating_expr: str):
    """Return synthetic single-feature rows and the histograms for one tree's root node."""
    df = spark.range(5_000, numPartitions=1).selectExpr(
        "id % 50 AS a", f"{rating_expr} AS rating"
    )
    thresholds = find_bin_thresholds(df, ["a"], 64)
    chunks = levelwise._pack_row_chunks(bin_features(df, ["a"], thresholds), 0.0)
    node_splits = np.zeros((1, 1), int)
    sampled_features = np.zeros((1, 1, 1), int)
    return df, levelwise._tally_level(
        chunks, node_splits, sampled_features, np.ones(1, np.uint64), thresholds
    )


def test_shuffled_histograms_are_compressed_to_under_half_size(spark):
    _, histograms_df = compute_root_histograms(spark, "id % 11 / 2")
    assert len(histograms_df.first().tallies) < 50 * np.dtype(complex).itemsize / 2


def test_rows_with_few_duplicates_are_partitioned_without_counter_column(spark):
    partitioned_df = forests.TrainingRows.of(
        make_synthetic_features(spark, 0, 40_000)
    ).rows
    assert "turn#" not in get_executed_plan(partitioned_df)
    assert (
        partitioned_df.rdd.getNumPartitions() == 2 and partitioned_df.count() == 40_000
    )


def test_final_forest_shuffles_only_bins_and_ratings(spark, monkeypatch):
    def check_plan_and_stop(binned_df, *_, **__):
        assert "turn#" not in get_executed_plan(binned_df)
        raise Stopped

    monkeypatch.setattr(levelwise, "grow_trees", check_plan_and_stop)
    with pytest.raises(Stopped):
        all_queries()["forest_predictions"](spark, get_sample_data_dir("sf0.001"))


@pytest.mark.parametrize("odd_rating", ["2.5D", "0.3D", "-1D", "1e15"])
def test_histograms_are_exact_for_half_star_and_arbitrary_ratings(
    spark, monkeypatch, odd_rating
):
    monkeypatch.setattr(levelwise, "BOOTSTRAP_COUNTS", np.ones(2**16, np.uint8))
    # With these limits, a bin's 100 rows overflow the counters unless they are flushed in time.
    for name, value in dict(BLOCK_RUNS=2, COUNT_BITS=4, MAX_WHOLE_ROWS=600).items():
        monkeypatch.setattr(levelwise, name, value)
    df, histograms_df = compute_root_histograms(
        spark, f"if(id = 3000, {odd_rating}, id % 11 / 2)"
    )
    _, size, compressed = histograms_df.first()
    actual = np.frombuffer(
        pa.decompress(compressed, size, levelwise.TALLY_CODEC), complex
    )
    _, counts, totals = zip(
        *collect_sorted_rows(df.groupBy("a").agg(F.count("*"), F.sum("rating")))
    )
    assert tuple(actual.real) == counts and actual.imag == pytest.approx(
        totals, rel=1e-14
    )


def test_reloaded_forest_batch_scoring_matches_mllib(spark, tmp_path):
    forest = Forest.fit(
        make_synthetic_features(spark, 0, 500),
        replace(SMALL_FOREST_SETTINGS, max_depth=3),
    )
    reloaded = Forest.load(Store(spark, tmp_path).publish(forest.save))
    held_out_df = make_synthetic_features(spark, 500, 800)
    assert "ArrowEvalPython" in get_executed_plan(reloaded.predict(held_out_df))
    assert collect_sorted_rows(reloaded.predict(held_out_df)) == collect_sorted_rows(
        forest.predict(held_out_df)
    )
    with pytest.raises(PythonException, match="null or NaN"):
        reloaded.predict(held_out_df.withColumn("signal", F.lit(None))).collect()


def test_error_curve_avoids_per_row_vector_assembly(spark):
    forest = Forest.fit(
        make_synthetic_features(spark, 0, 500),
        replace(SMALL_FOREST_SETTINGS, max_depth=1),
    )
    plan = get_executed_plan(
        forest.error_curve(make_synthetic_features(spark, 500, 800))
    )
    assert "MapInArrow" in plan and "UDF(" not in plan
