"""Queries for rating ingestion, incremental loads and exports."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import joins
from halfstar.operators.totals import movie_totals, with_means
from halfstar.plans.export import export_table, read_export
from halfstar.plans.history import CurrentRatings, RatingLog
from halfstar.plans.ingest import load_ratings
from halfstar.queries import sql_parts as sql
from halfstar.sources import text
from halfstar.sources.files import file_fingerprint
from halfstar.sources.replay import restore_files
from halfstar.sources.scratch import output_folder
from halfstar.sources.tables import RATING_KEY_COLUMNS, RATING_COLUMNS, Tables

DELIVERY_COLUMNS = ("delivery_id", *RATING_COLUMNS)

PARSED_RATING_LINES = f"""
SELECT *, string_split(line, '::') AS fields,
       {sql.parse_integer("fields[1]")} AS user_id,
       {sql.parse_integer("fields[2]")} AS movie_id,
       try_cast(regexp_extract(fields[3], '^ *(-?[0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE) AS rating,
       {sql.parse_integer("fields[4]")} AS rated_at
FROM rating_lines"""


def read_ratings_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the ratings file into typed columns.

    Lines are quarantined unless they have exactly four fields and valid user and movie IDs.
    """
    output_path = output_folder(spark, out_dir)
    input_path = restore_files(Tables(spark, data_dir), "rating_lines", output_path)
    return load_ratings(spark, input_path, f"{output_path}/quarantine")


READ_RATINGS_FILE_SQL = f"""
SELECT user_id, movie_id, rating, rated_at FROM ({PARSED_RATING_LINES})
WHERE len(fields) = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL"""


def read_movies_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each line of the movies file into ID, title and genres, treating quotes as literals."""
    path = restore_files(
        Tables(spark, data_dir), "movie_lines", output_folder(spark, out_dir)
    )
    return text.read_movies(spark, path)


READ_MOVIES_FILE_SQL = f"""
SELECT {sql.parse_integer("fields[1]")} AS movie_id, coalesce(fields[2], '') AS title,
       coalesce(array_to_string(fields[3:], '::'), '') AS genres
FROM (SELECT string_split(line, '::') AS fields FROM movie_lines)"""


def audit_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ratings file before loading, returning each invalid line and its first error."""
    return text.find_malformed_lines(Tables(spark, data_dir).read("rating_lines"))


AUDIT_RATING_LINES_SQL = f"""
SELECT line_no, line,
       CASE WHEN len(fields) <> 4 THEN 'field_count'
            WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
            WHEN rating IS NULL THEN 'bad_rating'
            WHEN rated_at IS NULL THEN 'bad_time'
            WHEN rating < 0 OR rating > 5 THEN 'off_scale'
            WHEN rating = 0 THEN 'zero_rating' END AS problem
FROM ({PARSED_RATING_LINES}) WHERE problem IS NOT NULL"""


def export_movie_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each movie's rating count and mean to CSV and Parquet, then read both back."""
    tables = Tables(spark, data_dir)
    stats_df = with_means(
        movie_totals(tables.ratings, tables.movies), "movie_id", "title"
    )
    return read_export(export_table(stats_df, output_folder(spark, out_dir)))


EXPORT_MOVIE_TABLE_SQL = f"""
SELECT unnest(['csv', 'parquet']) AS file_format, movie_id, title, count(*) AS n,
       avg(rating) AS avg_rating
FROM ({sql.RATED_ROWS}) GROUP BY movie_id, title"""


def append_new_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the rating history, append new ratings by column name, and return all stored rows."""
    tables = Tables(spark, data_dir)
    rating_log = RatingLog(spark, output_folder(spark, out_dir))
    rating_log.create(tables.ratings, file_fingerprint(spark, tables.path("ratings")))
    rating_log.append(tables.new_ratings)
    return rating_log.read().select(*RATING_COLUMNS, "delivery_id")


APPEND_NEW_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at, delivery_id
FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM new_ratings)"""


def merge_new_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the history by user and movie, upsert new ratings, and return the stored table."""
    tables = Tables(spark, data_dir)
    current_ratings = CurrentRatings(spark, output_folder(spark, out_dir))
    current_ratings.create(
        tables.ratings, file_fingerprint(spark, tables.path("ratings"))
    )
    current_ratings.merge(tables.new_ratings)
    return current_ratings.read()


MERGE_NEW_RATINGS_SQL = f"""
SELECT *,
       CASE WHEN bool_and(delivery_id IS NOT NULL) OVER pair THEN 'inserted'
            WHEN delivery_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS outcome
FROM ({APPEND_NEW_RATINGS_SQL}) WHERE rating IS NOT NULL
WINDOW pair AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (
    pair ORDER BY rated_at DESC NULLS LAST, delivery_id DESC NULLS LAST, rating DESC) = 1"""


def keep_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new ratings whose user and movie both occur in the history, excluding cold starts."""
    tables = Tables(spark, data_dir)
    return joins.keep_known_keys(
        tables.new_ratings.select(*DELIVERY_COLUMNS), tables.ratings, RATING_KEY_COLUMNS
    )


KEEP_KNOWN_KEYS_SQL = """
SELECT delivery_id, user_id, movie_id, rating, rated_at FROM new_ratings
WHERE user_id IN (SELECT user_id FROM ratings) AND movie_id IN (SELECT movie_id FROM ratings)"""


def rows_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anti-join new ratings against the history on user, movie, rating and timestamp."""
    tables = Tables(spark, data_dir)
    return joins.rows_not_in(
        tables.new_ratings.select(*DELIVERY_COLUMNS), tables.ratings
    )


ROWS_NOT_IN_SQL = """
SELECT delivery_id, user_id, movie_id, rating, rated_at FROM new_ratings d
WHERE NOT EXISTS (
    SELECT 1 FROM ratings r
    WHERE r.user_id = d.user_id AND r.movie_id = d.movie_id
      AND r.rating IS NOT DISTINCT FROM d.rating AND r.rated_at IS NOT DISTINCT FROM d.rated_at)"""
