"""Data profiling queries for the rating history: row counts, nulls, duplicates and genres."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import profile
from halfstar.queries import sql_parts as sql
from halfstar.sources.tables import Tables


def _movie_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return profile.rows_per_movie(tables.ratings, tables.movies)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of rows, zero ratings, users, movies and genre combinations."""
    return profile.dataset_profile(
        Tables(spark, data_dir).ratings, _movie_rows(spark, data_dir)
    )


DATASET_PROFILE_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (rating = 0) AS n_zero_ratings,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT [genres]) AS n_genre_combinations
FROM ratings LEFT JOIN movies USING (movie_id)"""


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of the enriched ratings to show what cleaning will drop."""
    tables = Tables(spark, data_dir)
    return profile.missing_value_counts(tables.ratings, tables.movies)


MISSING_VALUE_COUNTS_SQL = f"""
WITH gaps AS (SELECT COLUMNS(*) IS NULL AS "\\0" FROM ({sql.enriched_ratings()})),
with_any AS (SELECT *, greatest(*COLUMNS(*)) AS "any" FROM gaps),
counts AS (SELECT count(nullif(COLUMNS(*), false)) AS "\\0" FROM with_any)
SELECT *, (SELECT count(*) FROM ratings) AS n_rows
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME column_name VALUE n_missing)"""


def repeated_pair_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (user, movie) keys, which the models assume to be unique."""
    return profile.repeated_pairs(Tables(spark, data_dir).ratings)


REPEATED_PAIR_CHECK_SQL = """
SELECT user_id, movie_id, count(*) AS n_rows, count(DISTINCT (rating, rated_at)) AS n_versions,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings GROUP BY user_id, movie_id HAVING count(*) > 1"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per rating value, ranked by descending frequency."""
    return profile.rating_distribution(Tables(spark, data_dir).ratings)


RATING_DISTRIBUTION_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, rating NULLS LAST))::INT AS place, rating,
       count(*) AS n
FROM ratings GROUP BY rating"""


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct individual genres of the movies in the rating history."""
    tables = Tables(spark, data_dir)
    return profile.genre_vocabulary(tables.ratings, tables.movies)


GENRE_VOCABULARY_SQL = f"""
SELECT DISTINCT {sql.SINGLE_GENRES} AS genre
FROM movies WHERE movie_id IN (SELECT movie_id FROM ratings)"""


def genre_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of Drama, Comedy, Thriller and Romance across all ratings."""
    return profile.genre_mentions(_movie_rows(spark, data_dir))


GENRE_MENTIONS_SQL = f"""
SELECT genre,
       (SELECT coalesce(sum({sql.count_in_genres("genre")}), 0)::BIGINT
        FROM ratings JOIN movies USING (movie_id)) AS mentions
FROM unnest(['Drama', 'Comedy', 'Thriller', 'Romance']) AS counted(genre)"""


def genre_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of ratings with a main genre, an upper bound on model coverage."""
    return profile.genre_coverage(_movie_rows(spark, data_dir))


GENRE_COVERAGE_SQL = f"""
SELECT count(*) AS n_rows, count(*) FILTER (n_main_genres > 0) AS n_covered,
       n_covered / nullif(n_rows, 0) AS coverage
FROM (SELECT {sql.GENRE_FLAGS} FROM ratings LEFT JOIN movies USING (movie_id))"""
