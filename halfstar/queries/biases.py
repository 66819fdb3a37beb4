"""Queries for the global mean `mu`, the biases relative to it, and the derived features.

Unless noted otherwise, these are fitted on the usable history: rows with a non-null rating and
timestamp whose movie has a release year and at least one main genre.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.genres import MAIN_GENRES
from halfstar.models import bias, features
from halfstar.models.bias import BiasModel
from halfstar.models.joint import NUM_ITERATIONS, fit_joint_biases
from halfstar.operators.profile import table_shape
from halfstar.operators.totals import roll_up_totals
from halfstar.plans import bias_models
from halfstar.queries import sql_parts as sql
from halfstar.sources.files import file_fingerprint
from halfstar.sources.scratch import output_folder
from halfstar.sources.tables import RATING_KEY_COLUMNS, RATING_COLUMNS, Tables

HOLDOUT_COLUMNS = ("delivery_id", *RATING_KEY_COLUMNS, "rating")

TRAINING = f"""
WITH training AS (SELECT *, avg(rating) OVER () AS mu FROM ({sql.usable_ratings()})),
points AS (
    SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating, mu FROM training GROUP BY ALL),
line AS (
    SELECT count(*) AS n_movies,
           if(count(DISTINCT n) > 1, regr_slope(avg_rating, n), NULL) AS slope,
           if(count(DISTINCT n) > 1, regr_intercept(avg_rating, n), NULL) AS intercept
    FROM points)"""


def _movie_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return bias.usable_movie_totals(tables.ratings, tables.movies)


def _user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return bias.usable_user_totals(tables.ratings, tables.movies)


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global mean `mu` and the counts of all, complete and usable ratings."""
    tables = Tables(spark, data_dir)
    return bias.global_mean(tables.ratings, tables.movies)


GLOBAL_MEAN_SQL = f"""
SELECT (SELECT count(*) FROM ratings) AS n_ratings,
       (SELECT count(*) FROM ({sql.enriched_ratings()}) WHERE COLUMNS(*) IS NOT NULL) AS n_complete,
       count(*) AS n_rows, avg(rating) AS mu
FROM ({sql.usable_ratings()})"""


def movie_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean rating minus `mu`."""
    return bias.bias_table(_movie_totals(spark, data_dir), "movie_id", "movie_bias")


MOVIE_BIAS_SQL = f"""{TRAINING}
SELECT movie_id, count(*) AS n, avg(rating) - mu AS movie_bias
FROM training GROUP BY movie_id, mu"""


def user_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean rating minus `mu`."""
    return bias.bias_table(_user_totals(spark, data_dir), "user_id", "user_bias")


USER_BIAS_SQL = f"""{TRAINING}
SELECT user_id, count(*) AS n, avg(rating) - mu AS user_bias FROM training GROUP BY user_id, mu"""


def movie_year_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release year's mean rating minus `mu`."""
    year_totals = roll_up_totals(_movie_totals(spark, data_dir), "movie_year")
    return bias.bias_table(year_totals, "movie_year", "movie_year_bias")


MOVIE_YEAR_BIAS_SQL = f"""{TRAINING}
SELECT movie_year, count(*) AS n, avg(rating) - mu AS movie_year_bias
FROM training GROUP BY movie_year, mu"""


def popularity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of each movie's mean rating on its rating count."""
    global_stats = bias.global_stats_table(_movie_totals(spark, data_dir))
    return global_stats.select("n_movies", "slope", "intercept")


POPULARITY_REGRESSION_SQL = f"{TRAINING} SELECT * FROM line"


def popularity_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating predicted from its rating count, and the popularity bias."""
    return bias.popularity_bias(_movie_totals(spark, data_dir))


POPULARITY_BIAS_SQL = f"""{TRAINING}
SELECT movie_id, n, avg_rating,
       (SELECT intercept FROM line) + n * (SELECT slope FROM line) AS y_hat_nratings,
       avg(avg_rating) OVER () - mu AS n_ratings_bias
FROM points"""


def user_genre_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean rating per main genre minus `mu`, or null for unrated genres."""
    return bias.genre_bias_table(
        _user_totals(spark, data_dir), _movie_totals(spark, data_dir)
    )


USER_GENRE_BIAS_SQL = f"""{TRAINING}
SELECT user_id, drama_mean - mu AS drama_bias, comedy_mean - mu AS comedy_bias,
       action_mean - mu AS action_bias, thriller_mean - mu AS thriller_bias
FROM (SELECT user_id, mu, {sql.USER_MEANS} FROM training GROUP BY user_id, mu)"""


def blend_genre_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rating, combine the user's genre biases according to the movie's genres."""
    tables = Tables(spark, data_dir)
    model = BiasModel.fit(tables.ratings, tables.movies)
    features_df = features.bias_features(tables.ratings, model, complete=False)
    return features_df.select(
        *RATING_COLUMNS, *map(bias.genre_bias_name, MAIN_GENRES), "genre_bias"
    )


BLEND_GENRE_BIAS_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, {sql.GENRE_BIASES} FROM ({sql.features()})"""


def bias_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table of ratings and their nine bias features, dropping incomplete rows."""
    tables = Tables(spark, data_dir)
    features_df = features.bias_features(
        tables.ratings, BiasModel.fit(tables.ratings, tables.movies)
    )
    return features_df.select(*RATING_COLUMNS, *features.ALL_FEATURES)


BIAS_FEATURES_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, movie_bias, user_bias, n_ratings_bias, movie_year_bias,
       {sql.GENRE_BIASES}
FROM ({sql.complete_features()})"""


def feature_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the forest's training data (label and features)."""
    return table_shape(
        bias_features(spark, data_dir).select("rating", *features.ALL_FEATURES)
    )


FEATURE_TABLE_SHAPE_SQL = (
    f"SELECT count(*) AS n_rows, 10 AS n_columns FROM ({BIAS_FEATURES_SQL})"
)


def holdout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new ratings with the forest's eight features, computed from the history only."""
    tables = Tables(spark, data_dir)
    features_df = features.bias_features(
        tables.new_ratings, BiasModel.fit(tables.ratings, tables.movies)
    )
    return features_df.select(*HOLDOUT_COLUMNS, *features.VARYING_FEATURES)


HOLDOUT_FEATURES_SQL = f"""
SELECT delivery_id, user_id, movie_id, rating, {sql.BIAS_FEATURE_COLUMNS}
FROM ({sql.complete_features("new_ratings")})"""


def holdout_features_self(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight holdout features from the new ratings themselves. This leaks the label."""
    tables = Tables(spark, data_dir)
    mu = global_mean(spark, data_dir).first().mu
    features_df = features.leaked_features(tables.new_ratings, tables.movies, mu)
    return features_df.select(*HOLDOUT_COLUMNS, *features.VARYING_FEATURES)


HOLDOUT_FEATURES_SELF_SQL = f"""
SELECT delivery_id, user_id, movie_id, rating, {sql.BIAS_FEATURE_COLUMNS}
FROM ({sql.complete_features("new_ratings", means_from="new_ratings")})"""


def store_bias_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the full bias model for scoring jobs, then reload it and return its effects."""
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, out_dir)
    snapshot = bias_models.store_bias_model(tables.ratings, tables.movies, folder)
    return BiasModel.load(snapshot).all_effects()


STORE_BIAS_MODEL_SQL = f"""{TRAINING},
keyed AS (
    SELECT rating, mu,
           unnest(['movie', 'user', 'movie_year',
                   'drama', 'comedy', 'action', 'thriller']) AS effect,
           unnest([movie_id, user_id, movie_year,
                   if(is_drama = 1, user_id, NULL), if(is_comedy = 1, user_id, NULL),
                   if(is_action = 1, user_id, NULL), if(is_thriller = 1, user_id, NULL)]) AS key_id
    FROM training)
SELECT effect, key_id, count(*) AS n, avg(rating) - mu AS estimate
FROM keyed WHERE key_id IS NOT NULL GROUP BY effect, key_id, mu
UNION ALL SELECT 'mu', 0, count(*), avg(rating) FROM training
UNION ALL SELECT 'slope', 0, n_movies, slope FROM line
UNION ALL SELECT 'intercept', 0, n_movies, intercept FROM line"""


def refresh_bias_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the biases fitted on the history, then update them incrementally from the new ratings."""
    tables = Tables(spark, data_dir)
    folder = output_folder(spark, out_dir)
    fingerprint = file_fingerprint(spark, tables.path("ratings"), tables.path("movies"))
    bias_models.store_bias_model(tables.ratings, tables.movies, folder, fingerprint)
    snapshot = bias_models.refresh_bias_model(tables.new_ratings, tables.movies, folder)
    model = BiasModel.load(snapshot)
    return (
        model.main_effects()
        .withColumnRenamed("estimate", "bias")
        .withColumn("mu", model.mu)
    )


HISTORY_AND_LOAD = "(SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM new_ratings)"
REFRESH_BIAS_TABLES_SQL = f"""
WITH training AS (SELECT *, avg(rating) OVER () AS mu FROM ({sql.usable_ratings(HISTORY_AND_LOAD)}))
SELECT effect, key_id, count(*) AS n, avg(rating) - mu AS bias, mu
FROM (SELECT rating, mu, unnest(['movie', 'user', 'movie_year']) AS effect,
             unnest([movie_id, user_id, movie_year]) AS key_id
      FROM training)
GROUP BY effect, key_id, mu"""


def joint_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit movie and user biases on all ratings, alternating updates to avoid double counting."""
    return fit_joint_biases(Tables(spark, data_dir).ratings)


JOINT_SWEEPS = "".join(
    f""",
movies_{iteration} AS MATERIALIZED (
    SELECT movie_id, count(*) AS n, avg(excess - bias) AS bias
    FROM centred JOIN users_{iteration - 1} USING (user_id) GROUP BY movie_id),
users_{iteration} AS MATERIALIZED (
    SELECT user_id, count(*) AS n, avg(excess - bias) AS bias
    FROM centred JOIN movies_{iteration} USING (movie_id) GROUP BY user_id)"""
    for iteration in range(1, NUM_ITERATIONS + 1)
)
JOINT_BIAS_FIT_SQL = f"""
WITH centred AS MATERIALIZED (
    SELECT *, rating - avg(rating) OVER () AS excess FROM ratings WHERE rating IS NOT NULL),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM centred){JOINT_SWEEPS}
SELECT effect, key_id, n, if(abs(bias) <= 1e-9, 0, bias) AS bias
FROM (SELECT 'movie' AS effect, movie_id AS key_id, n, bias FROM movies_{NUM_ITERATIONS}
      UNION ALL SELECT 'user', user_id, n, bias FROM users_{NUM_ITERATIONS})"""
