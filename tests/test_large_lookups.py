"""Tests that results are unchanged when only the hot keys of a movie lookup can be broadcast."""

import pytest

from halfstar.operators import joins
from halfstar.queries import all_queries, get_reference_sql
from tests.support import assert_tables_equal, run_sql, get_sample_data_dir, settings

QUERIES_WITH_SQL = [
    "blend_genre_bias",
    "single_effect_predictions",
    "bias_features",
    "model_leaderboard",
    "weighted_prediction",
    "cumulative_prediction",
    "forest_training_sample",
    "yearly_backtest",
]


@pytest.fixture
def with_large_lookups(spark, monkeypatch):
    """Run a query with a tiny broadcast threshold and assert hot keys are joined separately."""
    find_hot_keys = joins._common_keys
    recorded_keys = []

    def record_hot_keys(*args):
        recorded_keys.append(keys := find_hot_keys(*args))
        return keys

    def run_query(name: str):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
            table = all_queries()[name](spark, get_sample_data_dir("sf0.001")).toArrow()
        assert any(keys is not None for keys in recorded_keys)
        return table

    monkeypatch.setattr(joins, "_common_keys", record_hot_keys)
    return run_query


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(with_large_lookups, name):
    expected = run_sql(
        get_sample_data_dir("sf0.001"), get_reference_sql(all_queries()[name])
    )
    assert_tables_equal(with_large_lookups(name), expected)


@pytest.mark.parametrize("name", ["fit_bias_weights", "choose_forest_settings"])
def test_query_without_reference_sql_matches_broadcast_join_result(
    spark, with_large_lookups, name
):
    expected = all_queries()[name](spark, get_sample_data_dir("sf0.001")).toArrow()
    assert_tables_equal(with_large_lookups(name), expected)
