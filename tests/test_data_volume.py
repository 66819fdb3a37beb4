"""Tests that rows and columns are not shuffled or materialized unnecessarily."""

import pytest
from pyspark.sql import functions as F

from halfstar.models.bias import BiasModel
from halfstar.models.features import ALL_FEATURES, bias_features
from halfstar.models.validation import Blocks
from halfstar.operators import joins, sampling
from halfstar.plans.exploration import Tallies
from halfstar.queries import all_queries, get_reference_sql, forests
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import Tables
from tests.made_up_tables import write_tables
from tests.support import (
    Stopped,
    assert_tables_equal,
    get_executed_plan,
    run_sql,
    settings,
)

N_POPULAR = 400
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "8k"}

TRAINING_QUERIES = [
    "model_leaderboard",
    "fit_bias_weights",
    "weighted_prediction",
    "cumulative_prediction",
]


@pytest.fixture(scope="module")
def long_tail(tmp_path_factory) -> str:
    """Write synthetic tables whose popular movies (negative IDs) are too rare to detect by sampling."""
    movie_ids = [*range(-N_POPULAR, 0), *(pow(7, i, 2**61 - 1) for i in range(3_000))]
    movies = [
        (movie_id, f"Film {movie_id} (1999)", "Drama|Comedy|Action|Thriller")
        for movie_id in movie_ids
    ]
    indexed_movie_ids = enumerate(movie_ids + 5 * movie_ids[:N_POPULAR])
    ratings = [(i % 97, movie_id, i % 11 / 2, i) for i, movie_id in indexed_movie_ids]
    return write_tables(
        tmp_path_factory.mktemp("tail"), {"movies": movies, "ratings": ratings}
    )


@pytest.fixture
def popular_rows_shuffled(monkeypatch) -> list[int]:
    """Record the number of popular-movie rows in each shuffle on `movie_id`."""
    counts = []

    class HotKeysSpy(joins.HotKeys):
        def __init__(self, df, key):
            super().__init__(df, key)
            self.key = key

        def spread(self, df):
            if self.key == "movie_id":
                counts.append(df.where(F.col("movie_id") < 0).count())
            return super().spread(df)

    monkeypatch.setattr(joins, "HotKeys", HotKeysSpy)
    return counts


def test_popular_movie_features_are_joined_without_shuffle(
    spark, long_tail, popular_rows_shuffled
):
    tables = Tables(spark, long_tail)
    model = BiasModel.fit(tables.ratings, tables.movies)
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        actual = bias_features(tables.ratings, model).toArrow()
    assert popular_rows_shuffled == [0]
    assert_tables_equal(actual, bias_features(tables.ratings, model).toArrow())


@pytest.mark.parametrize("name", TRAINING_QUERIES)
def test_training_queries_do_not_shuffle_on_popular_movie_keys(
    spark, long_tail, popular_rows_shuffled, name
):
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        actual = all_queries()[name](spark, long_tail).toArrow()
    assert popular_rows_shuffled == [0, 0]
    assert_tables_equal(actual, all_queries()[name](spark, long_tail).toArrow())


def test_tuning_materializes_only_required_holdout_columns(
    spark, long_tail, monkeypatch
):
    def assert_columns_and_stop(_, holdout_df):
        materialized_df = spark.read.parquet(*holdout_df.inputFiles())
        assert materialized_df.columns == ["rating", "mu", *ALL_FEATURES]
        raise Stopped

    monkeypatch.setattr(forests, "choose_settings", assert_columns_and_stop)
    with pytest.raises(Stopped):
        forests.choose_forest_settings(spark, long_tail)


@pytest.mark.parametrize("n_repeats, n_whole_copies", [(0, 0), (20_000, 1)])
def test_small_sample_materializes_full_input_only_when_required(
    large_scale_spark, long_tail, monkeypatch, n_repeats, n_whole_copies
):
    spark, materialized_counts = large_scale_spark, []
    duplicates_df = spark.range(n_repeats).selectExpr("1L", "2L", "4D", "5L")
    ratings_df = Tables(spark, long_tail).ratings.union(duplicates_df)
    expected_df = (
        sampling.mark_sample(ratings_df, 0.1, 3).where("picked").drop("picked")
    )

    def materialize_spy(df, *args, **kwargs):
        materialized_df = materialize(df, *args, **kwargs)
        if "user_id" in materialized_df.columns:
            materialized_counts.append(materialized_df.dropna(subset="user_id").count())
        return materialized_df

    monkeypatch.setattr(sampling, "materialize", materialize_spy)
    assert_tables_equal(
        sampling.stratified_sample(ratings_df, 0.1, 3).toArrow(), expected_df.toArrow()
    )
    assert (
        sum(n_rows == 5_400 + n_repeats for n_rows in materialized_counts)
        == n_whole_copies
    )


def test_count_tables_do_not_join_ratings_to_movies(
    spark, large_scale_spark, odd_dir, popular_rows_shuffled
):
    def compute_profile(session, **kwargs):
        tables = Tables(session, odd_dir)
        count_tables = Tallies.of(
            tables.ratings, tables.movies, **kwargs
        ).count_tables()
        return count_tables["dataset_profile"]().toArrow()

    assert_tables_equal(
        compute_profile(large_scale_spark, per_genre=False), compute_profile(spark)
    )
    assert not popular_rows_shuffled


def test_backtest_avoids_struct_join_keys_and_keeps_null_users_separate(
    large_scale_spark,
):
    spark = large_scale_spark
    values_sql = (
        "(NULL, 1L, 4D, 1), (0L, 1L, 1D, 1), (NULL, 1L, 2D, 2), (0L, 1L, 3D, 2)"
    )
    ratings_df = spark.sql(
        f"VALUES {values_sql} AS t(user_id, movie_id, rating, rated_at)"
    )
    movies_df = spark.sql(
        "VALUES (1L, 'Film (1999)', 'Drama') AS t(movie_id, title, genres)"
    )
    prior_totals_df = Blocks.of(
        ratings_df, movies_df, F.col("rated_at"), ["Drama"]
    ).seen_from_before()
    assert "struct(" not in get_executed_plan(prior_totals_df)
    assert dict(
        prior_totals_df.where("block = 2").select("user_id", "total").collect()
    ) == {None: 4, 0: 1}


@pytest.fixture(scope="module")
def two_tails(tmp_path_factory) -> str:
    """Write synthetic tables in which active users and popular movies have negative IDs.

    Movies with positive even IDs have no main genre, and users with such IDs rate only one drama.
    """
    odd_ids = [pow(7, i, 2**61 - 1) | 1 for i in range(1, 1_501)]
    ids = [*range(-40, 0)] * 50 + odd_ids
    even_ids = [key + 1 for key in odd_ids]
    genres_by_id = dict.fromkeys(ids, "Drama|Comedy|Action|Thriller") | dict.fromkeys(
        even_ids, "Western"
    )
    movies = [
        (key, f"Film {key} (1999)", genres)
        for key, genres in {**genres_by_id, 0: "Drama"}.items()
    ]
    pairs = [(user_id, ids[i * 1_009 % len(ids)]) for i, user_id in enumerate(ids)]
    pairs += [*zip(odd_ids, even_ids), *((user_id, 0) for user_id in even_ids)]
    ratings = [(*pair, i % 11 / 2, i) for i, pair in enumerate(pairs)]
    return write_tables(
        tmp_path_factory.mktemp("tails"), {"movies": movies, "ratings": ratings}
    )


@pytest.fixture
def shuffled_for_features(spark, two_tails, monkeypatch):
    """Provide a runner that checks a query against its reference SQL and returns (key, df) per feature shuffle."""
    shuffles = []

    class HotKeysSpy(joins.HotKeys):
        def __init__(self, df, key):
            super().__init__(df, key)
            self.key = key

        def spread(self, df):
            if "rated_at" in df.columns:
                shuffles.append((self.key, df))
            return super().spread(df)

    def run_query(name: str):
        query = all_queries()[name]
        with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
            actual = query(spark, two_tails).toArrow()
        assert_tables_equal(actual, run_sql(two_tails, get_reference_sql(query)))
        assert {key for key, _ in shuffles} == {"user_id", "movie_id"}
        return shuffles

    monkeypatch.setattr(joins, "HotKeys", HotKeysSpy)
    return run_query


def test_ratings_are_not_shuffled_on_hot_user_or_movie_keys(shuffled_for_features):
    for key, df in shuffled_for_features("weighted_prediction"):
        assert df.agg(F.min(key)).first()[0] > 0


def test_most_ratings_without_features_are_filtered_before_shuffle(
    shuffled_for_features,
):
    has_even_id = "user_id > 0 AND user_id % 2 = 0 OR movie_id > 0 AND movie_id % 2 = 0"
    shuffles = shuffled_for_features("cumulative_prediction")
    assert sum(df.where(has_even_id).count() for _, df in shuffles) < 3_000 / 10


def test_join_lookups_keeps_rows_with_narrower_join_key_type(spark):
    ids_df = spark.range(20_000).select(F.hash("id").alias("key_id"))
    df = materialize(ids_df)
    lookups = {
        "key_id": materialize(
            ids_df.distinct().selectExpr("bigint(key_id) key_id", "1L n")
        )
    }
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert (
            joins.join_lookups(df, lookups, "inner", totals=lookups).count() == 20_000
        )
