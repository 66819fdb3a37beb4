"""Enrich, clean and reshape rating rows.

Columns derived from the title or genres string are computed once per movie, before the join.
"""

import operator
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import epoch_to_date, title_year, years_since_release
from halfstar.functions.genres import (
    MAIN_GENRES,
    flag_name,
    matching_genres,
    has_genre,
    slug,
)
from halfstar.operators.joins import join_lookups

DERIVED_COLUMNS = (
    "title",
    "genres",
    "review_date",
    "review_year",
    "movie_year",
    "n_years_release_review",
)


def filter_rated(ratings: DataFrame) -> DataFrame:
    """Keep rows with a non-null rating."""
    return ratings.where(F.col("rating").isNotNull())


def filter_rated_and_dated(ratings: DataFrame) -> DataFrame:
    """Keep rows with a non-null rating and timestamp."""
    return filter_rated(ratings).where(F.col("rated_at").isNotNull())


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def deduplicate_movies(movies: DataFrame) -> DataFrame:
    """Keep the row with the smallest (title, genres) per non-null ID, so joins cannot fan out ratings."""
    min_entry = F.min(F.struct("title", "genres")).alias("entry")
    deduplicated_df = (
        movies.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(min_entry)
    )
    return deduplicated_df.select("movie_id", "entry.*")


def with_release_year(movies: DataFrame) -> DataFrame:
    """Return the movie catalog with `movie_year` parsed from the title."""
    year = title_year(F.col("title")).alias("movie_year")
    return movies.select("movie_id", "title", "genres", year)


def with_review_columns(df: DataFrame) -> DataFrame:
    """Add the review date, review year and years since release from `rated_at` and `movie_year`."""
    dated_df = df.withColumn("review_date", epoch_to_date(F.col("rated_at")))
    year = F.year("review_date")
    movie_age = years_since_release(year, F.col("movie_year"))
    return dated_df.withColumns(
        {"review_year": year, "n_years_release_review": movie_age}
    )


def join_movies(ratings: DataFrame, movies: DataFrame, how: str = "left") -> DataFrame:
    """Join movie columns onto the ratings. By default, ratings of unknown movies are kept."""
    return join_lookups(ratings, {"movie_id": movies}, how, skewed="movie_id")


def enrich(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the `DERIVED_COLUMNS` to every rating. Each is null where its input is null."""
    joined_df = join_movies(ratings, with_release_year(movies))
    return with_review_columns(joined_df).select(*ratings.columns, *DERIVED_COLUMNS)


def is_present(df: DataFrame, name: str) -> Column:
    """Return a predicate that is true where the column is neither null nor NaN."""
    is_not_null = F.col(name).isNotNull()
    return (
        is_not_null & ~F.isnan(name)
        if dict(df.dtypes)[name] in ("float", "double")
        else is_not_null
    )


def is_complete(df: DataFrame) -> Column:
    """Return a predicate that is true where no column is null or NaN. Empty strings count as present."""
    return reduce(operator.and_, [is_present(df, name) for name in df.columns])


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with any missing value. Unlike `dropna`, this supports predicate pushdown."""
    return df.where(is_complete(df))


def genre_flags(movies: DataFrame, genres: Sequence[str] = MAIN_GENRES) -> DataFrame:
    """Return each movie's `movie_year`, a 0/1 flag per genre, and the flags' sum `n_main_genres`."""
    flags = [
        has_genre(F.col("genres"), g).cast("int").alias(flag_name(g)) for g in genres
    ]
    flagged_df = with_release_year(movies).select("movie_id", "movie_year", *flags)
    return flagged_df.withColumn("n_main_genres", flag_count(genres))


def flag_count(genres: Sequence[str]) -> Column:
    """Count how many of the genres' flag columns are set."""
    return sum((F.col(flag_name(genre)) for genre in genres), F.lit(0))


def is_flagged(genre: str) -> Column:
    """Return a predicate that is true where the genre's flag column is set."""
    return F.col(flag_name(genre)) == 1


def filter_any_genre(
    ratings: DataFrame, movies: DataFrame, genres: Sequence[str] = MAIN_GENRES
) -> DataFrame:
    """Keep ratings whose movie has at least one of the genres, and add the flag columns."""
    flagged_df = genre_flags(movies, genres).where(F.col("n_main_genres") > 0)
    return join_movies(ratings, flagged_df.drop("movie_year", "n_main_genres"), "inner")


def genre_rating_columns(
    ratings: DataFrame, movies: DataFrame, genres: Sequence[str] = MAIN_GENRES
) -> DataFrame:
    """Keep ratings in `genres` and add a column per genre: the rating if the movie has it, else 0."""
    genre_columns = [
        F.when(is_flagged(g), F.col("rating")).otherwise(0.0).alias(slug(g))
        for g in genres
    ]
    return filter_any_genre(filter_rated(ratings), movies, genres).select(
        *ratings.columns, *genre_columns
    )


def ratings_by_genre(
    ratings: DataFrame, movies: DataFrame, genres: Sequence[str] = MAIN_GENRES
) -> DataFrame:
    """Explode each rating into one row per `genre` in `genres` that its movie has.

    Genre membership comes from the catalog, not from a non-zero rating, so ratings of 0 are kept.
    """
    movie_genres = movies.select(
        "movie_id", matching_genres(F.col("genres"), genres).alias("listed")
    )
    joined_df = join_movies(filter_rated(ratings), movie_genres, "inner")
    return joined_df.select(*ratings.columns, F.explode("listed").alias("genre"))
