"""Queries that enrich ratings with movie metadata, clean them and reshape them by genre."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import prepare
from halfstar.queries import sql_parts as sql
from halfstar.sources.tables import RATING_KEY_COLUMNS, Tables


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add title, genres, review date and year, release year and years since release to ratings."""
    tables = Tables(spark, data_dir)
    return prepare.enrich(tables.ratings, tables.movies)


ENRICH_RATINGS_SQL = sql.enriched_ratings()


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched ratings, dropping rows with a null in any column."""
    return prepare.drop_incomplete(enrich_ratings(spark, data_dir))


DROP_INCOMPLETE_SQL = (
    f"SELECT * FROM ({ENRICH_RATINGS_SQL}) WHERE COLUMNS(*) IS NOT NULL"
)


def movie_genre_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's release year and a 0/1 flag for each main genre."""
    return prepare.genre_flags(Tables(spark, data_dir).movies)


MOVIE_GENRE_FLAGS_SQL = f"""
SELECT movie_id, {sql.RELEASE_YEAR} AS movie_year, {sql.GENRE_FLAGS} FROM movies"""


def main_genre_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings of main-genre movies, copying each rating into its movie's genre columns."""
    tables = Tables(spark, data_dir)
    return prepare.genre_rating_columns(tables.ratings, tables.movies)


MAIN_GENRE_COLUMNS_SQL = f"""
SELECT ratings.*, is_drama * rating AS drama, is_comedy * rating AS comedy,
       is_action * rating AS action, is_thriller * rating AS thriller
FROM ratings JOIN ({MOVIE_GENRE_FLAGS_SQL}) USING (movie_id)
WHERE rating IS NOT NULL AND n_main_genres > 0"""


def unpivot_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot ratings to long format, with one row per rating and main genre of its movie."""
    tables = Tables(spark, data_dir)
    genre_ratings_df = prepare.ratings_by_genre(tables.ratings, tables.movies)
    renamed_df = genre_ratings_df.withColumnsRenamed(
        {"genre": "top_genre", "rating": "genre_rating"}
    )
    return renamed_df.select(
        *RATING_KEY_COLUMNS, "rated_at", "top_genre", "genre_rating"
    )


UNPIVOT_GENRE_RATINGS_SQL = f"""
SELECT user_id, movie_id, rated_at, genre AS top_genre, rating AS genre_rating
FROM ({sql.RATED_BY_MAIN_GENRE})"""
