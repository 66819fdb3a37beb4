"""Tests for the bias model and additive predictors, mostly against hand-computed values for twelve ratings."""

import pytest
from pyspark.sql import functions as F

from halfstar.models import additive
from halfstar.models.bias import BiasModel, GlobalStats
from halfstar.models.coverage import scoring_status
from halfstar.models.features import RequestFeatures, bias_features, leaked_features
from halfstar.operators.prepare import enrich
from halfstar.plans import bias_models
from halfstar.sources.store import PendingSnapshot
from halfstar.sources.tables import RATING_KEY_COLUMNS
from tests.made_up_tables import HANDCRAFTED_MOVIES, HANDCRAFTED_RATINGS
from tests.support import collect_sorted_rows, stopping_after, make_df


@pytest.fixture(scope="module")
def ratings(spark):
    return make_df(spark, "ratings", HANDCRAFTED_RATINGS)


@pytest.fixture(scope="module")
def movies(spark):
    return make_df(spark, "movies", HANDCRAFTED_MOVIES)


@pytest.fixture(scope="module")
def model(ratings, movies):
    return BiasModel.fit(ratings, movies)


def collect_by_rating_key(df, column) -> dict:
    return {
        (user, movie): value
        for user, movie, value in df.select(*RATING_KEY_COLUMNS, column).collect()
    }


def test_fit_computes_expected_stats_and_biases(model):
    assert model.scalars == pytest.approx(GlobalStats(9, 3.0, 4, 0.75, 1.25, -0.0625))
    movie_biases = dict(model.movies.select("movie_id", "movie_bias").collect())
    user_biases = dict(model.users.select("user_id", "user_bias").collect())
    year_biases = dict(model.years.select("movie_year", "movie_year_bias").collect())
    assert movie_biases == {1: 0.5, 2: 0.25, 3: 1, 4: -2}
    assert user_biases == {1: 1, 2: -1, 3: -0.75, 4: 1.5}
    assert year_biases == pytest.approx({1968: 1, 1995: 0.4, 1999: -2})


def test_genre_bias_is_null_for_users_with_an_unrated_genre(ratings, model):
    genre_biases = {
        (1, 1): 1,
        (1, 2): 0.5,
        (1, 3): 1,
        (2, 1): -1,
        (2, 2): -0.25,
        (2, 4): -1,
    }
    null_biases = dict.fromkeys([(3, 3), (3, 4), (4, 1)])
    assert (
        collect_by_rating_key(bias_features(ratings, model), "genre_bias")
        == genre_biases
    )
    assert (
        collect_by_rating_key(
            bias_features(ratings, model, complete=False), "genre_bias"
        )
        == genre_biases | null_biases
    )


def test_cumulative_predictions_are_clipped_to_rating_scale(ratings, model):
    clipped = collect_by_rating_key(
        bias_features(ratings, model), additive.all_predictions()["yhat_limits"]
    )
    at_bounds = {pair: value for pair, value in clipped.items() if value in (0, 5)}
    assert at_bounds == {(1, 1): 5, (1, 2): 5, (1, 3): 5, (2, 4): 0}


def test_leaderboard_reports_expected_rmse(ratings, model):
    leaderboard_rows = (
        additive.leaderboard(bias_features(ratings, model)).orderBy("place").collect()
    )
    expected_rmse = [
        1.443376,
        0.803638,
        1.040833,
        1.486046,
        0.789515,
        0.822851,
        1.051016,
        0.684653,
    ]
    assert [row.rmse for row in leaderboard_rows] == pytest.approx(
        expected_rmse, abs=1e-6
    )
    assert {row.n_rows for row in leaderboard_rows} == {6}


def test_popularity_regression_is_undefined_for_equal_rating_counts(spark, movies):
    ratings = make_df(spark, "ratings", [(1, 1, 2.0, 0), (1, 2, 4.0, 0)])
    model = BiasModel.fit(ratings, movies)
    assert model.scalars == GlobalStats(2, 3.0, 2, None, None, 0.0)
    leaderboard_df = additive.leaderboard(bias_features(ratings, model))
    assert [row.place for row in leaderboard_df.collect() if row.rmse is None] == [4]


def test_unseen_keys_default_to_zero_bias(spark, movies, model):
    expected = {
        (1, 2): 3 + 0.25 + 0.5 + 1 / 4,
        (4, 2): 3 + 0.25 + 1.5 / 4,
        (1, 6): 3 + 1 + 1 / 4,
        (1, 5): 3 + 1 / 4,
        (1, 99): 3 + 1 / 4,
        (None, 4): 3 - 2,
        (77, 99): 3,
    }
    pairs_df = make_df(spark, "ratings", [(*pair, None, None) for pair in expected])
    predictions_df = additive.predict_pairs(pairs_df, RequestFeatures.of(model, movies))
    assert collect_by_rating_key(predictions_df, "prediction") == expected


def test_request_features_match_training_features(ratings, movies, model):
    training_rows = collect_sorted_rows(bias_features(ratings, model))
    request_rows = collect_sorted_rows(
        RequestFeatures.of(model, movies).attach(ratings)
    )
    assert len(request_rows) == len(HANDCRAFTED_RATINGS)
    assert set(training_rows) < set(request_rows)
    assert not any(None in row for row in request_rows)


def test_scoring_status_gives_reason_for_each_unscored_row(ratings, movies, model):
    statuses = collect_by_rating_key(scoring_status(ratings, movies, model), "status")
    assert {
        pair: status for pair, status in statuses.items() if status != "scored"
    } == {
        (1, 6): "no_release_year",
        (2, 99): "uncatalogued_movie",
        (3, 5): "no_main_genre",
        **dict.fromkeys([(3, 3), (3, 4), (4, 1)], "user_lacks_a_genre"),
    }


def test_only_leaked_features_depend_on_holdout_labels(ratings, movies, model):
    def collect_leak_free(df):
        return collect_sorted_rows(bias_features(df, model).drop("rating"))

    def collect_leaked(df):
        return collect_sorted_rows(
            leaked_features(df, movies, model.scalars.mu).drop("rating")
        )

    inverted_df = ratings.withColumn("rating", 5 - F.col("rating"))
    assert (
        collect_leak_free(ratings)
        == collect_leak_free(inverted_df)
        == collect_leaked(ratings)
        != collect_leaked(inverted_df)
    )


def test_bias_features_preserve_enriched_columns(ratings, movies, model):
    enriched_df = enrich(ratings, movies)
    features_df = bias_features(enriched_df, BiasModel.fit(enriched_df, movies))
    expected_df = bias_features(ratings, model)
    assert features_df.columns[: len(enriched_df.columns)] == enriched_df.columns
    assert collect_sorted_rows(
        features_df.select(expected_df.columns)
    ) == collect_sorted_rows(expected_df)


def test_fit_supports_custom_genres(ratings, movies):
    features_df = bias_features(
        ratings, BiasModel.fit(ratings, movies, ["Romance", "Documentary"])
    )
    mu = 7 / 3
    assert collect_by_rating_key(features_df, "documentary_bias") == pytest.approx(
        {(3, 4): 0, (3, 5): 5 - mu}
    )
    assert collect_by_rating_key(features_df, "genre_bias") == pytest.approx(
        {(3, 4): 1.5 - mu, (3, 5): 5 - mu}
    )


def test_incremental_refresh_is_atomic_idempotent_and_matches_full_refit(
    spark, movies, model, tmp_path
):
    history_df, first_batch, second_batch = [
        make_df(spark, "ratings", HANDCRAFTED_RATINGS[i::3]) for i in range(3)
    ]

    def load_effects() -> list[tuple]:
        return collect_sorted_rows(
            bias_models.load_bias_model(spark, tmp_path).all_effects()
        )

    bias_models.store_bias_model(history_df, movies, tmp_path)
    initial_effects = load_effects()
    with stopping_after(PendingSnapshot, "write"):
        bias_models.refresh_bias_model(first_batch, movies, tmp_path)
    assert load_effects() == initial_effects

    for batch in (first_batch, second_batch, first_batch):
        bias_models.refresh_bias_model(batch, movies, tmp_path)
    assert load_effects() == [
        pytest.approx(row) for row in collect_sorted_rows(model.all_effects())
    ]
