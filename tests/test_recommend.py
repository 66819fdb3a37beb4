"""Edge cases for recommendations. The reference SQL test compares them with all-pairs scoring."""

from halfstar.models import recommend as recommending
from halfstar.models.bias import BiasModel
from halfstar.models.recommend import recommend
from halfstar.queries.predictions import RECOMMEND_MOVIES_SQL, recommend_movies
from tests.support import (
    assert_tables_equal,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
    get_sample_data_dir,
    make_df,
)

DRAMAS = [(movie_id, "Made up (2000)", "Drama") for movie_id in range(1, 7)]


def collect_recommendations(spark, ratings: list[tuple], k: int) -> list[tuple]:
    ratings_df = make_df(spark, "ratings", ratings)
    model = BiasModel.fit(ratings_df, make_df(spark, "movies", DRAMAS))
    return collect_sorted_rows(
        recommend(model, ratings_df, k, min_ratings=1).drop("prediction")
    )


def test_ties_after_rounding_are_broken_by_lowest_movie_id(spark):
    ratings = [
        (1, 1, 4.0, 0),
        (1, 2, 4 + 1e-11, 0),
        (1, 3, 4 + 2e-11, 0),
        (2, 4, 1.0, 0),
    ]
    assert collect_recommendations(spark, ratings, k=1) == [(1, 1, 4), (2, 1, 1)]


def test_excludes_all_movies_in_user_history_including_incomplete_rows(spark):
    ratings = [(1, movie_id, 5 - movie_id / 2, 0) for movie_id in range(1, 7)]
    second_user_rows = [
        (2, 1, None, 0),
        (2, 2, 3.0, None),
        (2, 2, None, None),
        (2, 4, 3.0, 0),
    ]
    assert collect_recommendations(spark, ratings + second_user_rows, k=2) == [
        (2, 1, 3),
        (2, 2, 5),
    ]


def test_candidates_are_not_exploded_when_shortlists_suffice(spark):
    ratings_df = make_df(spark, "ratings", [(1, 1, 4.0, 0), (2, 2, 3.0, 0)])
    model = BiasModel.fit(ratings_df, make_df(spark, "movies", DRAMAS))
    recommendations_df = recommend(model, ratings_df, min_ratings=1)
    assert "Generate" not in get_executed_plan(recommendations_df)
    assert collect_sorted_rows(recommendations_df.drop("prediction")) == [
        (1, 1, 2),
        (2, 1, 1),
    ]


def test_recommendations_are_exact_when_shortlist_is_exhausted(spark, monkeypatch):
    monkeypatch.setattr(recommending, "SPARE_MOVIES", 1)
    monkeypatch.setattr(recommending, "SCORES_PER_STEP", 1_000)
    data_dir = get_sample_data_dir("sf0.001")
    expected = run_sql(data_dir, RECOMMEND_MOVIES_SQL)
    assert_tables_equal(recommend_movies(spark, data_dir).toArrow(), expected)


def test_tie_breaking_considers_movies_beyond_shortlist(spark, monkeypatch):
    monkeypatch.setattr(recommending, "SPARE_MOVIES", 1)
    ratings = [
        (1, 1, 4.0, 0),
        (1, 2, 4 + 1e-11, 0),
        (1, 3, 4 + 2e-11, 0),
        (2, 4, 1.0, 0),
    ]
    assert collect_recommendations(spark, ratings, k=1) == [(1, 1, 4), (2, 1, 1)]
