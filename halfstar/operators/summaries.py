"""Rating counts, means and top-k lists by movie, user, genre and year.

Most functions take a pre-aggregated table from `halfstar.operators.totals` instead of raw ratings,
so a job that needs several summaries scans and shuffles the ratings only once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import epoch_to_date, years_since_release
from halfstar.functions.genres import MAIN_GENRES, single_genres, slug
from halfstar.operators.joins import semi_join
from halfstar.operators.ranking import rank_by_count, top_with_ties
from halfstar.operators.totals import (
    roll_up_totals,
    mean_rating,
    overall_mean,
    totals_by,
    with_means,
    yearly_totals,
)

# Default sizes of the top-k lists, and the default release year for the single-year breakdown.
TOP_USERS = 12
TOP_TITLES = 10
TOP_TREND_SERIES = 10
FEATURED_YEAR = 1995


def movie_stats(movie_totals: DataFrame) -> DataFrame:
    """Return each rated movie's title, rating count and mean, ranked by count descending."""
    return rank_by_count(with_means(movie_totals, "movie_id", "title"), "movie_id")


def user_stats(user_totals: DataFrame) -> DataFrame:
    """Return the rating count and mean per user."""
    return with_means(user_totals, "user_id")


def genre_summary(movie_totals: DataFrame) -> DataFrame:
    """Return the rating count and mean per genre, ranked by count descending.

    A rating counts towards each of its movie's genres.
    """
    exploded_df = movie_totals.withColumn(
        "genre", F.explode(single_genres(F.col("genres")))
    )
    return rank_by_count(
        with_means(roll_up_totals(exploded_df, "genre"), "genre"), "genre", "int"
    )


def user_genre_means(
    user_genre_totals: DataFrame, genres: Sequence[str] = MAIN_GENRES
) -> DataFrame:
    """Return the rating count and mean per user and genre, omitting pairs with no ratings."""
    genre_structs = [
        F.struct(
            F.lit(genre).alias("genre"),
            F.col(f"{slug(genre)}_n").alias("n"),
            mean_rating(genre).alias("avg_rating"),
        )
        for genre in genres
    ]
    return user_genre_totals.select("user_id", F.inline(F.array(*genre_structs))).where(
        F.col("n") > 0
    )


def _release_year_totals(movie_totals: DataFrame) -> DataFrame:
    return roll_up_totals(
        movie_totals.where(F.col("movie_year").isNotNull()), "movie_year"
    )


def release_year_stats(movie_totals: DataFrame) -> DataFrame:
    """Return the rating count and mean per release year, plus the mean over all known years."""
    year_totals = _release_year_totals(movie_totals)
    return with_means(year_totals, "movie_year").withColumn(
        "overall_mean", overall_mean(year_totals)
    )


def peak_release_year(movie_totals: DataFrame) -> DataFrame:
    """Return the release year with the most ratings, including ties."""
    return top_by_count(_release_year_totals(movie_totals), "movie_year", 1).drop(
        "place"
    )


def review_age_stats(yearly_movie_totals: DataFrame) -> DataFrame:
    """Return the rating count and mean by number of years between release and review."""
    age = years_since_release(F.col("review_year"), F.col("movie_year"))
    age_totals = roll_up_totals(
        yearly_movie_totals.where(age.isNotNull()), age.alias("n_years_release_review")
    )
    return with_means(age_totals, "n_years_release_review")


def top_by_count(totals: DataFrame, key: str, k: int) -> DataFrame:
    """Return `key`, `n` and `place` for the `k` keys with the most ratings, including ties."""
    return top_with_ties(totals.select(key, "n"), "n", k)


def top_users(user_totals: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """Return the users with the most ratings."""
    return top_by_count(user_totals, "user_id", k)


def top_titles(movie_totals: DataFrame, k: int = TOP_TITLES) -> DataFrame:
    """Return the most-rated titles. Movies with the same title are aggregated together."""
    title_totals = roll_up_totals(
        movie_totals.where(F.col("title").isNotNull()), "title", columns=["n"]
    )
    return top_by_count(title_totals, "title", k)


def top_titles_of_year(
    movie_totals: DataFrame, year: int | None = FEATURED_YEAR, k: int = TOP_TITLES
) -> DataFrame:
    """Return the most-rated titles released in the given year."""
    return top_titles(movie_totals.where(F.col("movie_year") == year), k)


def top_title_trend(
    yearly_movie_totals: DataFrame, k: int = TOP_TREND_SERIES
) -> DataFrame:
    """Return the count and mean per review year for the titles with the most dated ratings.

    The totals are scanned twice, so pass a materialized DataFrame.
    """
    top_title_totals = semi_join(
        yearly_movie_totals, top_titles(yearly_movie_totals, k), "title"
    )
    return with_means(
        roll_up_totals(top_title_totals, "title", "review_year"), "title", "review_year"
    )


def top_user_trend(ratings: DataFrame, k: int = TOP_TREND_SERIES) -> DataFrame:
    """Return the count and mean per review year for the users with the most dated ratings."""
    dated_ratings = ratings.where(epoch_to_date(F.col("rated_at")).isNotNull())
    top_user_ratings = semi_join(
        dated_ratings, top_users(totals_by(dated_ratings, "user_id"), k), "user_id"
    )
    return with_means(
        yearly_totals(top_user_ratings, "user_id"), "user_id", "review_year"
    )
