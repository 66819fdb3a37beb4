"""Prediction and evaluation queries for the additive and collaborative filtering models."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import additive, coverage, validation, weights
from halfstar.models.bias import BiasModel
from halfstar.models.features import RequestFeatures, bias_features, leaked_features
from halfstar.models.recommend import recommend
from halfstar.models.taste import TasteModel
from halfstar.operators import charts
from halfstar.operators.prepare import filter_rated
from halfstar.queries import sql_parts as sql
from halfstar.queries.biases import HOLDOUT_COLUMNS
from halfstar.sources.scratch import output_folder
from halfstar.sources.store import PendingSnapshot, Store
from halfstar.sources.tables import RATING_KEY_COLUMNS, RATING_COLUMNS, Tables

TRAINING_FEATURES = sql.complete_features()
HELD_OUT_FEATURES = sql.complete_features("new_ratings")
LEAKED_FEATURES = sql.complete_features("new_ratings", means_from="new_ratings")


def _training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return bias_features(tables.ratings, BiasModel.fit(tables.ratings, tables.movies))


def _held_out_features(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return bias_features(
        tables.new_ratings, BiasModel.fit(tables.ratings, tables.movies)
    )


def _held_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    prediction_col = additive.weighted_prediction().alias("prediction")
    return _held_out_features(spark, data_dir).select(*HOLDOUT_COLUMNS, prediction_col)


def single_effect_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict training ratings with the global mean baseline and each single-effect model."""
    prediction_cols = additive.single_effect_predictions()
    scored_df = _training_features(spark, data_dir).withColumns(prediction_cols)
    return scored_df.select(*RATING_COLUMNS, *prediction_cols)


SINGLE_EFFECT_PREDICTIONS_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, mu AS yhat_mu, mu + movie_bias AS yhat_movie,
       mu + user_bias AS yhat_user, mu + movie_year_bias AS yhat_movie_year,
       mu + genre_bias AS yhat_genre, y_hat_nratings
FROM ({TRAINING_FEATURES})"""


def cumulative_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict training ratings by summing all biases, both raw and clipped to the rating scale."""
    prediction_cols = additive.cumulative_predictions()
    scored_df = _training_features(spark, data_dir).withColumns(prediction_cols)
    return scored_df.select(*RATING_COLUMNS, *prediction_cols)


CUMULATIVE_PREDICTION_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, {sql.CUMULATIVE_PREDICTION} AS yhat,
       least(5, greatest(0, yhat)) AS yhat_limits
FROM ({TRAINING_FEATURES})"""


def weighted_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict training ratings from movie bias, genre bias and user bias weighted by 0.25."""
    prediction_col = additive.weighted_prediction().alias("prediction")
    return _training_features(spark, data_dir).select(*RATING_COLUMNS, prediction_col)


WEIGHTED_PREDICTION_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, {sql.WEIGHTED_PREDICTION} AS prediction
FROM ({TRAINING_FEATURES})"""


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the eight additive models on the same complete training rows."""
    return additive.leaderboard(_training_features(spark, data_dir))


MODEL_LEADERBOARD_SQL = sql.leaderboard(TRAINING_FEATURES)


def holdout_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the eight additive models on the holdout set (`new_ratings`)."""
    return additive.leaderboard(_held_out_features(spark, data_dir))


HOLDOUT_LEADERBOARD_SQL = sql.leaderboard(HELD_OUT_FEATURES)


def scoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the holdout rows that are scored, and the excluded rows by exclusion reason."""
    tables = Tables(spark, data_dir)
    model = BiasModel.fit(tables.ratings, tables.movies)
    return coverage.scoring_coverage(tables.new_ratings, tables.movies, model)


SCORING_COVERAGE_SQL = f"""
WITH training AS ({sql.usable_ratings()})
SELECT CASE WHEN delivery_id IN (SELECT delivery_id FROM ({HELD_OUT_FEATURES})) THEN 'scored'
            WHEN rating IS NULL THEN 'no_rating'
            WHEN rated_at IS NULL THEN 'no_time'
            WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'uncatalogued_movie'
            WHEN movie_year IS NULL THEN 'no_release_year'
            WHEN n_main_genres = 0 THEN 'no_main_genre'
            WHEN movie_id NOT IN (SELECT movie_id FROM training) THEN 'unseen_movie'
            WHEN user_id NOT IN (SELECT user_id FROM training) THEN 'unseen_user'
            ELSE 'user_lacks_a_genre' END AS status,
       count(*) AS n, avg(rating) AS avg_rating, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT *, {sql.GENRE_FLAGS} FROM ({sql.enriched_ratings("new_ratings")})) GROUP BY status"""


def fit_bias_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares weight for each bias. The cumulative model overshoots without them."""
    return weights.fit_bias_weights(_training_features(spark, data_dir))


def prediction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weighted model's holdout predictions in half-star bins."""
    return charts.prediction_histogram(_held_out_predictions(spark, data_dir))


PREDICTION_HISTOGRAM_SQL = f"""
SELECT round_even(2 * ({sql.WEIGHTED_PREDICTION}), 0) / 2 AS predicted_rating, count(*) AS n
FROM ({HELD_OUT_FEATURES}) GROUP BY predicted_rating"""


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ratings with weighted predictions for the first 200 holdout rows, ordered by user."""
    return charts.actual_vs_predicted(_held_out_predictions(spark, data_dir))


ACTUAL_VS_PREDICTED_SQL = f"""
SELECT (row_number() OVER (ORDER BY user_id, movie_id, delivery_id))::INT AS place,
       delivery_id, user_id, movie_id, rating, {sql.WEIGHTED_PREDICTION} AS prediction
FROM ({HELD_OUT_FEATURES}) QUALIFY place <= 200"""


def holdout_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much features leaked from the holdout set lower the additive models' RMSE."""
    tables = Tables(spark, data_dir)
    model = BiasModel.fit(tables.ratings, tables.movies)
    leaked_df = leaked_features(tables.new_ratings, tables.movies, model.scalars.mu)
    return additive.leakage_check(
        bias_features(tables.new_ratings, model), leaked_df, "delivery_id"
    )


METHOD_ERRORS = f"""
delivery_id,
unnest(['Movie Bias Model', 'User Bias Model', 'Movie Year Bias', 'User Genre Bias',
        'Movie, User, and Genre Bias Model']) AS method,
rating - unnest([mu + movie_bias, mu + user_bias, mu + movie_year_bias, mu + genre_bias,
                 {sql.WEIGHTED_PREDICTION}]) AS miss"""
HOLDOUT_LEAKAGE_CHECK_SQL = f"""
WITH honest AS (SELECT {METHOD_ERRORS} FROM ({HELD_OUT_FEATURES})),
leaked AS (SELECT {METHOD_ERRORS} FROM ({LEAKED_FEATURES}))
SELECT method, count(delivery_id) AS n_rows, sqrt(avg(honest.miss ** 2)) AS rmse_train_stats,
       sqrt(avg(leaked.miss ** 2)) AS rmse_self_stats
FROM honest JOIN leaked USING (delivery_id, method)
RIGHT JOIN unnest(['Movie Bias Model', 'User Bias Model', 'Movie Year Bias', 'User Genre Bias',
                   'Movie, User, and Genre Bias Model']) AS methods(method) USING (method)
GROUP BY method"""


def predict_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a prediction for every request, using zero bias for keys not seen in training."""
    tables = Tables(spark, data_dir)
    features = RequestFeatures.of(
        BiasModel.fit(tables.ratings, tables.movies), tables.movies
    )
    scored_df = additive.predict_pairs(tables.score_requests, features).select(
        "request_id",
        *RATING_KEY_COLUMNS,
        "movie_bias",
        "user_bias",
        "genre_bias",
        "prediction",
    )
    store = Store(spark, output_folder(spark, out_dir))
    return store.publish_table("predictions", scored_df).read("predictions")


PREDICT_REQUESTS_SQL = f"""
SELECT request_id, user_id, movie_id, movie_bias, user_bias, genre_bias, prediction
FROM ({sql.pair_predictions("score_requests")})"""


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted model's RMSE for each review year, training on all earlier years."""
    tables = Tables(spark, data_dir)
    return validation.yearly_backtest(tables.ratings, tables.movies)


YEARLY_BACKTEST_SQL = f"""
WITH training AS MATERIALIZED ({sql.usable_ratings()}),
asked AS (SELECT *, review_year AS fit, 0 AS shrinkage FROM training),
fitted AS (SELECT * FROM training, (SELECT DISTINCT fit FROM asked) WHERE review_year < fit)
SELECT review_year, n_train, count(*) AS n_rows,
       count(*) - count(user_n) AS n_unseen_user_rows,
       count(*) - count(movie_n) AS n_unseen_movie_rows,
       avg(rating) AS avg_rating, avg(prediction) AS avg_prediction,
       sqrt(avg((rating - mu) ** 2)) AS baseline_rmse, sqrt(avg((rating - prediction) ** 2)) AS rmse
FROM ({sql.refitted_predictions("asked", "fitted")}) WHERE n_train > 0 GROUP BY ALL"""


def recommend_movies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the top 10 unrated movies by predicted rating for each user seen in training."""
    tables = Tables(spark, data_dir)

    def write_recommendations(snapshot: PendingSnapshot) -> None:
        model = BiasModel.fit(tables.ratings, tables.movies)
        snapshot.write("recommendations", recommend(model, tables.ratings))

    return (
        Store(spark, output_folder(spark, out_dir))
        .publish(write_recommendations)
        .read("recommendations")
    )


RECOMMEND_MOVIES_SQL = f"""
WITH training AS MATERIALIZED ({sql.usable_ratings()}),
unrated AS (
    SELECT user_id, movie_id
    FROM (SELECT DISTINCT user_id FROM training),
         (SELECT movie_id FROM training GROUP BY movie_id HAVING count(*) >= 10)
    EXCEPT SELECT user_id, movie_id FROM ratings)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, movie_id))::INT
           AS place,
       movie_id, prediction
FROM ({sql.pair_predictions("unrated")}) QUALIFY place <= 10"""


def similar_taste_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout ratings for known users and movies using collaborative filtering."""
    tables = Tables(spark, data_dir)
    holdout_df = filter_rated(tables.new_ratings).select(*HOLDOUT_COLUMNS)
    return TasteModel.fit(tables.ratings).predict(holdout_df)
