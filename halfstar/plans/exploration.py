"""Exploratory analysis: build the count, summary and chart tables for the training ratings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import review_year
from halfstar.operators import charts, profile, summaries, totals
from halfstar.operators.joins import semi_join
from halfstar.operators.prepare import (
    union_by_name,
    join_movies,
    drop_incomplete,
    enrich,
    genre_flags,
    filter_rated,
    with_release_year,
)
from halfstar.operators.splits import TRAIN, SplitSettings, three_way_split
from halfstar.plans.focus import Focus
from halfstar.session import run_in_parallel
from halfstar.sources.scratch import materialize, materialize_all
from halfstar.sources.store import PendingSnapshot, Store, TableBuilders, Snapshot
from halfstar.sources.tables import RATING_COLUMNS

# Maps each summary dimension to its table name and key column.
DIMENSIONS = {
    "genre": ("genre_summary", "genre"),
    "movie": ("movie_stats", "movie_id"),
    "user": ("user_stats", "user_id"),
    "release_year": ("release_year_stats", "movie_year"),
    "review_age": ("review_age_stats", "n_years_release_review"),
}


@dataclass(frozen=True)
class Tallies:
    """Two materialized rating aggregates from which most exploration tables are derived.

    `by_movie` holds the row count `n` (including null ratings) and rating sum `total` per movie,
    `review_year` and `rating`. `by_user` holds each user's totals, overall and per genre, and
    `n_dated`, the number of ratings with a timestamp.
    """

    ratings: DataFrame
    movies: DataFrame
    focus: Focus
    by_movie: DataFrame
    by_user: DataFrame

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        movies: DataFrame,
        focus: Focus = Focus(),
        per_genre: bool = True,
    ) -> "Tallies":
        """Aggregate the ratings by movie and by user, and materialize both results.

        The `per_genre` user totals require a large join and are only used by `summary_tables`.
        """
        with_year = ratings.withColumn("review_year", review_year(F.col("rated_at")))
        by_movie = with_year.groupBy("movie_id", "review_year", "rating").agg(
            F.count("*").alias("n"), F.sum("rating").alias("total")
        )
        n_dated = F.count_if(F.isnotnull("rating") & F.isnotnull("review_year")).alias(
            "n_dated"
        )
        genres = focus.genres if per_genre else ()
        with_flags = (
            join_movies(with_year, genre_flags(movies, genres))
            if per_genre
            else with_year
        )
        by_user = with_flags.groupBy("user_id").agg(*totals.genre_sums(genres), n_dated)
        return cls(ratings, movies, focus, *materialize_all(by_movie, by_user))

    def count_tables(self) -> TableBuilders:
        """Return builders for the dataset profile, rating distribution and genre tables."""
        n = F.col("n")
        movie_counts = materialize(
            profile.rows_per_movie(self.by_movie, self.movies, weight=n)
        )
        return {
            "dataset_profile": lambda: profile.dataset_profile(
                self.by_user, movie_counts
            ),
            "rating_distribution": lambda: profile.rating_distribution(
                self.by_movie, weight=n
            ),
            "genre_mentions": lambda: profile.genre_mentions(movie_counts),
            "genre_coverage": lambda: profile.genre_coverage(
                movie_counts, self.focus.genres
            ),
            "genre_vocabulary": lambda: profile.genre_vocabulary(
                movie_counts, self.movies
            ),
        }

    def summary_tables(self) -> TableBuilders:
        """Return builders for the summary, top-N and chart tables.

        Scans the ratings once more to fetch the rows of the most active users.
        """
        movies = self.movies
        genres = self.focus.genres
        year = self.focus.year
        rating_counts = filter_rated(self.by_movie)
        catalogue = with_release_year(movies)
        by_user = self.by_user.where("n > 0")
        dated_by_user = by_user.withColumn("n", F.col("n_dated")).where("n > 0")
        top_users = materialize(summaries.top_users(by_user))
        active_users = top_users.union(
            summaries.top_users(dated_by_user, summaries.TOP_TREND_SERIES)
        )
        yearly_totals = totals.roll_up_totals(
            rating_counts.dropna(subset="review_year"), "movie_id", "review_year"
        )
        by_movie, by_year, top_user_ratings = materialize_all(
            totals.roll_up_totals(rating_counts, "movie_id").join(
                catalogue, "movie_id", "left"
            ),
            yearly_totals.join(catalogue.drop("genres"), "movie_id"),
            semi_join(self.ratings, active_users, "user_id"),
        )
        return {
            "title_boxes": lambda: charts.title_box_stats(
                rating_counts, movies, year, weight=F.col("n")
            ),
            "user_genre_boxes": lambda: charts.user_genre_box_stats(
                top_user_ratings, movies, top_users, genres
            ),
            "genre_summary": lambda: summaries.genre_summary(by_movie),
            "movie_stats": lambda: summaries.movie_stats(by_movie),
            "user_stats": lambda: summaries.user_stats(by_user),
            "release_year_stats": lambda: summaries.release_year_stats(by_movie),
            "review_age_stats": lambda: summaries.review_age_stats(by_year),
            "peak_release_year": lambda: summaries.peak_release_year(by_movie),
            "top_users": lambda: top_users,
            "top_titles": lambda: summaries.top_titles(by_movie),
            "top_titles_of_year": lambda: summaries.top_titles_of_year(by_movie, year),
            "top_title_yearly_trend": lambda: summaries.top_title_trend(by_year),
            "top_user_yearly_trend": lambda: summaries.top_user_trend(top_user_ratings),
            "user_mean_histogram": lambda: charts.mean_histogram(by_user, "n_users"),
            "movie_mean_histogram": lambda: charts.mean_histogram(by_movie, "n_movies"),
            "user_genre_histograms": lambda: charts.user_genre_histograms(
                by_user, genres
            ),
            "popularity_trend_line": lambda: charts.popularity_trend_line(by_movie),
        }


def complete_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Materialize the ratings with no nulls after enrichment, keeping only the rating columns."""
    return materialize(drop_incomplete(enrich(ratings, movies)).select(*RATING_COLUMNS))


def explore_training_split(
    ratings: DataFrame,
    movies: DataFrame,
    out_dir: str,
    settings: SplitSettings = SplitSettings(),
) -> Snapshot:
    """Publish exploration tables for the training split only, to avoid leaking held-out data.

    The count tables cover the whole split; the summary tables cover only its complete rows.
    """

    def write(draft: PendingSnapshot) -> None:
        with_split = three_way_split(ratings.select(*RATING_COLUMNS), settings)
        train = materialize(with_split.where(F.col("split") == TRAIN).drop("split"))
        complete_train = complete_ratings(train, movies)
        count_builders, summary_builders = run_in_parallel(
            draft.spark,
            lambda: Tallies.of(train, movies, per_genre=False).count_tables(),
            lambda: Tallies.of(complete_train, movies).summary_tables(),
        )
        draft.write_all({**summary_builders, **count_builders})

    return Store(ratings.sparkSession, out_dir).publish(write)


def read_summaries(snapshot: Snapshot) -> DataFrame:
    """Union the five stored summaries into `dimension`, `member`, `n` and `avg_rating` columns."""
    summary_dfs = [
        snapshot.read(table).select(
            F.lit(dimension).alias("dimension"),
            F.col(key).cast("string").alias("member"),
            "n",
            "avg_rating",
        )
        for dimension, (table, key) in DIMENSIONS.items()
    ]
    return union_by_name(*summary_dfs)
