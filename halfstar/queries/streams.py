"""Streaming queries that replay an archived table and stop once all input is processed.

For live input, start the same jobs from `halfstar.streaming` on a monitored directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.bias import BiasModel
from halfstar.queries import sql_parts as sql
from halfstar.queries.loading import APPEND_NEW_RATINGS_SQL, READ_RATINGS_FILE_SQL
from halfstar.sources.files import file_fingerprint
from halfstar.sources.replay import replay_stream
from halfstar.sources.scratch import output_folder
from halfstar.sources.tables import Tables
from halfstar.streaming.ratings import (
    GenreTrend,
    LatestRatings,
    MovieStats,
    RatingDistribution,
    RatingIngest,
)
from halfstar.streaming.scoring import ErrorMonitor, RequestScorer

ENRICHED_DELIVERIES = sql.enriched_ratings("new_ratings")


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich incoming ratings, write the complete rows and quarantine the rest."""
    tables = Tables(spark, data_dir)
    output_path = output_folder(spark, out_dir)
    job = RatingIngest(spark, output_path, tables.movies)
    return job.drain(replay_stream(tables, "new_ratings", output_path))


STREAM_INGEST_RATINGS_SQL = f"""
SELECT * EXCLUDE (received_at) FROM ({ENRICHED_DELIVERIES}) WHERE COLUMNS(*) IS NOT NULL"""


def stream_rating_distribution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a running count per rating value as ratings files arrive."""
    tables = Tables(spark, data_dir)
    output_path = output_folder(spark, out_dir)
    return RatingDistribution(spark, output_path).drain(
        replay_stream(tables, "rating_lines", output_path)
    )


STREAM_RATING_DISTRIBUTION_SQL = f"""
SELECT rating, count(*) AS n FROM ({READ_RATINGS_FILE_SQL})
WHERE rating IS NOT NULL GROUP BY rating"""


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest rating per user and movie, handling late and duplicate events."""
    tables = Tables(spark, data_dir)
    output_path = output_folder(spark, out_dir)
    return LatestRatings(spark, output_path).drain(
        replay_stream(tables, "new_ratings", output_path)
    )


STREAM_LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at, delivery_id, count(*) OVER pair AS n_deliveries
FROM new_ratings WHERE rating IS NOT NULL
WINDOW pair AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (pair ORDER BY rated_at DESC NULLS LAST, delivery_id DESC) = 1"""


def stream_movie_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a running rating count and mean per movie, initialized from the rating history."""
    tables = Tables(spark, data_dir)
    output_path = output_folder(spark, out_dir)
    job = MovieStats(
        spark,
        output_path,
        tables.ratings,
        file_fingerprint(spark, tables.path("ratings")),
    )
    return job.drain(replay_stream(tables, "new_ratings", output_path))


STREAM_MOVIE_STATS_SQL = f"""
SELECT movie_id, count(*) AS n, count(delivery_id) AS n_new, avg(rating) AS avg_rating
FROM ({APPEND_NEW_RATINGS_SQL}) WHERE rating IS NOT NULL GROUP BY movie_id"""


def stream_genre_trend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a running rating count and mean per genre and review date."""
    tables = Tables(spark, data_dir)
    output_path = output_folder(spark, out_dir)
    job = GenreTrend(spark, output_path, tables.movies)
    return job.drain(replay_stream(tables, "new_ratings", output_path))


STREAM_GENRE_TREND_SQL = f"""
SELECT genre, review_date, count(*) AS n, avg(rating) AS avg_rating
FROM (SELECT *, {sql.SINGLE_GENRES} AS genre FROM ({ENRICHED_DELIVERIES}))
WHERE rating IS NOT NULL AND review_date IS NOT NULL GROUP BY genre, review_date"""


def stream_predict_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score a stream of prediction requests with the saved weighted additive model."""
    tables = Tables(spark, data_dir)
    output_path = output_folder(spark, out_dir)
    fit_model = partial(BiasModel.fit, tables.ratings, tables.movies)
    job = RequestScorer(spark, output_path, fit_model, tables.movies)
    return job.drain(replay_stream(tables, "score_requests", output_path))


STREAM_PREDICT_REQUESTS_SQL = f"""
SELECT request_id, user_id, movie_id, prediction FROM ({sql.pair_predictions("score_requests")})"""


def stream_error_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track the daily RMSE of the saved model and the global mean baseline on incoming ratings."""
    tables = Tables(spark, data_dir)
    output_path = output_folder(spark, out_dir)
    fit_model = partial(BiasModel.fit, tables.ratings, tables.movies)
    job = ErrorMonitor(spark, output_path, fit_model, tables.movies)
    return job.drain(replay_stream(tables, "new_ratings", output_path))


STREAM_ERROR_MONITOR_SQL = f"""
SELECT received_at::DATE AS received_date, count(*) AS n,
       sqrt(avg((rating - prediction) ** 2)) AS rmse, sqrt(avg((rating - mu) ** 2)) AS baseline_rmse
FROM ({sql.pair_predictions("new_ratings")}) WHERE rating IS NOT NULL GROUP BY received_date"""
