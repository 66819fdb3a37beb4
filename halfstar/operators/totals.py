"""Rating counts and sums per key, from which all means and biases are derived.

A totals table contains its grouping keys, `n` and `total`. Unlike means, totals can be rolled up
and updated incrementally, and sums of half-star ratings are exact in any order. Ratings are
aggregated before the catalogue join, so even the most-rated movie is one row and causes no skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import review_year
from halfstar.functions.genres import MAIN_GENRES, slug
from halfstar.operators.prepare import (
    filter_any_genre,
    is_flagged,
    filter_rated,
    with_release_year,
)


def _count_and_sum(rating: Column, prefix: str = "") -> list[Column]:
    return [F.count(rating).alias(f"{prefix}n"), F.sum(rating).alias(f"{prefix}total")]


def totals_by(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Count and sum the ratings per key, ignoring rows without a rating."""
    return filter_rated(ratings).groupBy(*keys).agg(*_count_and_sum(F.col("rating")))


def roll_up_totals(
    totals: DataFrame, *keys: Column | str, columns: Sequence[str] = ("n", "total")
) -> DataFrame:
    """Re-aggregate totals by coarser keys."""
    return totals.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in columns])


def mean_rating(genre: str | None = None) -> Column:
    """Return the mean of a totals row, overall or for one genre; null if it has no ratings."""
    prefix = f"{slug(genre)}_" if genre else ""
    return F.try_divide(f"{prefix}total", f"{prefix}n")


def overall_mean(totals: DataFrame) -> Column:
    """Return the global mean rating of a totals table as a scalar subquery."""
    return totals.agg(F.try_divide(F.sum("total"), F.sum("n"))).scalar()


def with_means(totals: DataFrame, *keys: str) -> DataFrame:
    """Select the keys, `n` and the mean rating as `avg_rating`."""
    return totals.select(*keys, "n", mean_rating().alias("avg_rating"))


def movie_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return totals per rated movie with `title`, `genres` and `movie_year` (null if unmatched)."""
    return totals_by(ratings, "movie_id").join(
        with_release_year(movies), "movie_id", "left"
    )


def yearly_totals(ratings: DataFrame, key: str) -> DataFrame:
    """Return totals per `key` and `review_year`, excluding ratings without a date."""
    totals = totals_by(
        ratings, key, review_year(F.col("rated_at")).alias("review_year")
    )
    return totals.where(F.col("review_year").isNotNull())


def yearly_movie_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return totals per catalogued movie and `review_year`, with `title` and `movie_year`."""
    catalogue = with_release_year(movies).drop("genres")
    return yearly_totals(ratings, "movie_id").join(catalogue, "movie_id")


def genre_sums(genres: Sequence[str] = MAIN_GENRES) -> list[Column]:
    """Build the `n`, `total`, `<genre>_n` and `<genre>_total` aggregate expressions.

    The input must have the genre flag columns. Conditional aggregation covers all genres in one
    pass, without exploding each rating by genre.
    """
    rating = F.col("rating")
    agg_exprs = _count_and_sum(rating)
    for genre in genres:
        agg_exprs += _count_and_sum(
            F.when(is_flagged(genre), rating), f"{slug(genre)}_"
        )
    return agg_exprs


def user_genre_totals(
    ratings: DataFrame, movies: DataFrame, genres: Sequence[str] = MAIN_GENRES
) -> DataFrame:
    """Aggregate `genre_sums` per user, over movies in any of the given genres."""
    rated_df = filter_rated(ratings).select("user_id", "movie_id", "rating")
    return (
        filter_any_genre(rated_df, movies, genres)
        .groupBy("user_id")
        .agg(*genre_sums(genres))
    )
