"""Tests that training a large forest releases shuffle files once results are materialized."""

import time
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest

from halfstar.models import forest as forests
from halfstar.models import levelwise
from halfstar.plans import forest_run
from halfstar.queries import all_queries
from halfstar.sources.scratch import materialize, release_shuffles
from tests.support import Stopped, collect_sorted_rows
from tests.test_forest import SMALL_FOREST_SETTINGS, make_synthetic_features

FOREST_QUERIES = [
    "forest_prediction_histogram",
    "forest_feature_importance",
    "forest_actual_vs_predicted",
    "forest_leakage_check",
    "forest_predict_requests",
    "forest_summary",
    "forest_predictions",
]


def list_shuffle_files(spark) -> set[Path]:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty(60_000)
    local_dirs = context.env().blockManager().diskBlockManager().localDirsString()
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def are_removed(paths: set[Path]) -> bool:
    """Return whether all paths are deleted within 30 seconds, as Spark cleans up asynchronously."""
    deadline = time.monotonic() + 30
    while any(map(Path.exists, paths)) and time.monotonic() < deadline:
        time.sleep(0.1)
    return not any(map(Path.exists, paths))


def test_releases_only_unreferenced_shuffles(spark):
    initial_files = list_shuffle_files(spark)
    live_df = spark.range(100).repartition(3)
    expected = collect_sorted_rows(live_df)
    live_files = list_shuffle_files(spark) - initial_files
    materialized_df = materialize(spark.range(100).repartition(3))
    unreferenced_files = list_shuffle_files(spark) - initial_files - live_files
    release_shuffles(spark)
    assert unreferenced_files and are_removed(unreferenced_files)
    assert live_files and all(map(Path.exists, live_files))
    assert (
        collect_sorted_rows(materialized_df) == collect_sorted_rows(live_df) == expected
    )


@pytest.mark.parametrize("name", FOREST_QUERIES)
def test_input_shuffle_files_are_removed_before_tree_training(
    spark, odd_dir, monkeypatch, name
):
    written_files = set()

    def recording_materialize(df):
        initial_files = list_shuffle_files(spark)
        materialized_df = materialize(df)
        written_files.update(list_shuffle_files(spark) - initial_files)
        return materialized_df

    def check_cleanup_and_stop(*_):
        assert written_files and are_removed(written_files)
        raise Stopped

    monkeypatch.setattr(forests, "MAX_CACHED_DRAWS", 0)
    monkeypatch.setattr(forest_run, "materialize", recording_materialize)
    monkeypatch.setattr(levelwise, "materialize", recording_materialize)
    monkeypatch.setattr(levelwise, "_tally_level", check_cleanup_and_stop)
    with pytest.raises(Stopped):
        all_queries()[name](spark, odd_dir)


def test_histogram_shuffle_files_are_removed_before_model_export(spark, monkeypatch):
    initial_files = list_shuffle_files(spark)
    original_release = levelwise.release_shuffles
    files_per_release = []

    def recording_release(session):
        files_per_release.append(
            list_shuffle_files(spark).difference(initial_files, *files_per_release)
        )
        original_release(session)

    def check_cleanup_and_stop(*_):
        _, *histogram_files = files_per_release
        assert (
            histogram_files
            and all(histogram_files)
            and all(map(are_removed, histogram_files))
        )
        raise Stopped

    monkeypatch.setattr(forests, "MAX_CACHED_DRAWS", 0)
    monkeypatch.setattr(levelwise, "release_shuffles", recording_release)
    monkeypatch.setattr(forests, "as_mllib_model", check_cleanup_and_stop)
    with pytest.raises(Stopped):
        forests.Forest.fit(
            make_synthetic_features(spark, 0, 500),
            replace(SMALL_FOREST_SETTINGS, max_depth=2),
        )


def test_materialized_features_are_deleted_before_bins_are_shuffled(
    spark, odd_dir, monkeypatch
):
    feature_files, row_counts = [], []

    def recording_materialize(df):
        materialized_df = materialize(df)
        feature_files.extend(
            Path(urlparse(uri).path) for uri in materialized_df.inputFiles()
        )
        row_counts.append(materialized_df.count())
        assert feature_files and all(map(Path.exists, feature_files))
        return materialized_df

    def check_cleanup_and_stop(binned_df, *_, **__):
        assert not any(map(Path.exists, feature_files))
        assert [binned_df.count()] == row_counts
        raise Stopped

    monkeypatch.setattr(forests, "MAX_CACHED_DRAWS", 0)
    monkeypatch.setattr(forest_run, "materialize", recording_materialize)
    monkeypatch.setattr(levelwise, "grow_trees", check_cleanup_and_stop)
    with pytest.raises(Stopped):
        all_queries()["forest_predictions"](spark, odd_dir)
