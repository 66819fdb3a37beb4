"""Tests for queries that train forests. Exact values are unspecified, so accuracy bounds apply."""

import pandas as pd
import pytest

from halfstar.models.features import ALL_FEATURES, VARYING_FEATURES, bias_features
from halfstar.plans.forest_run import fit_models
from halfstar.queries import all_queries, get_reference_sql, forests
from halfstar.queries import sql_parts as sql
from halfstar.queries.predictions import (
    HELD_OUT_FEATURES,
    PREDICT_REQUESTS_SQL,
    TRAINING_FEATURES,
)
from halfstar.sources.tables import Tables
from tests.support import run_sql, get_sample_data_dir, make_df

QUERIES_WITHOUT_SQL = [
    query
    for query in all_queries().values()
    if query.__module__ == forests.__name__ and not get_reference_sql(query)
]

# A 0.2% sample of the smallest dataset is only a dozen rows, so tuning uses the next scale factor.
TUNING_QUERIES = [
    forests.pilot_forest_importance,
    forests.pilot_forest_error_curve,
    forests.choose_forest_settings,
]


@pytest.fixture(scope="module")
def held_out():
    statement = (
        f"SELECT *, {sql.WEIGHTED_PREDICTION} AS additive FROM ({HELD_OUT_FEATURES})"
    )
    return run_sql(get_sample_data_dir("sf0.001"), statement).to_pandas()


def test_heavily_duplicated_one_star_rating_is_predicted_as_one_star(spark):
    tables = Tables(spark, get_sample_data_dir("sf0.001"))
    five_star_sql = f"SELECT user_id, movie_id FROM ({TRAINING_FEATURES}) WHERE rating = 5 ORDER BY ALL"
    pair = run_sql(tables.folder, five_star_sql).to_pylist()[0]
    duplicates_df = make_df(
        spark, "ratings", [(*pair.values(), 1.0, 0)] * (tables.ratings.count() // 2)
    )
    bias_model, forest = fit_models(tables.ratings.union(duplicates_df), tables.movies)
    scored_df = forest.predict(bias_features(duplicates_df, bias_model))
    assert scored_df.first().prediction == pytest.approx(1, abs=0.1)
