"""Bias model: offsets of the mean rating per movie, user, year and user-genre pair from `mu`.

`mu` is the global mean of the usable ratings: rows with a rating and a timestamp whose movie has a
release year and at least one of the model's genres. Each bias is a plain offset from `mu`, not
adjusted for the other effects, and is shrunk towards 0 only if `shrinkage` is set.

The model stores totals rather than means, so it can be updated without rereading earlier ratings.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import title_year
from halfstar.functions.genres import MAIN_GENRES, flag_name, matching_genres, slug
from halfstar.functions.metrics import least_squares_line
from halfstar.functions.numbers import double
from halfstar.operators.joins import join_lookups
from halfstar.operators.prepare import (
    union_by_name,
    genre_flags,
    filter_rated_and_dated,
    with_release_year,
)
from halfstar.operators.sizing import fits_broadcast
from halfstar.operators.totals import (
    roll_up_totals,
    genre_sums,
    mean_rating,
    overall_mean,
    totals_by,
    user_genre_totals,
)
from halfstar.session import run_in_parallel
from halfstar.sources.scratch import materialize, release
from halfstar.sources.store import PendingSnapshot, Snapshot


def genre_bias_name(genre: str) -> str:
    """Return the column name for a user's bias in the given genre."""
    return f"{slug(genre)}_bias"


def shrunk_bias(prefix: str, mu: Column, shrinkage: float) -> Column:
    """Compute a bias from `<prefix>n` and `<prefix>total`, regularized by `shrinkage`.

    Equivalent to adding `shrinkage` pseudo-ratings equal to `mu`.
    """
    n = F.col(f"{prefix}n")
    return F.try_divide(F.col(f"{prefix}total") - n * mu, n + shrinkage)


def usable_movies(movies: DataFrame, genres: Sequence[str] = MAIN_GENRES) -> DataFrame:
    """Add `movie_year` and genre flags, keeping movies with a year and at least one of `genres`."""
    is_usable = F.col("movie_year").isNotNull() & (F.col("n_main_genres") > 0)
    return genre_flags(movies, genres).where(is_usable).drop("n_main_genres")


def usable_movie_totals(
    ratings: DataFrame, movies: DataFrame, genres: Sequence[str] = MAIN_GENRES
) -> DataFrame:
    """Aggregate the usable ratings per movie and add its `movie_year` and genre flags."""
    catalogue = usable_movies(movies, genres)
    return totals_by(filter_rated_and_dated(ratings), "movie_id").join(
        catalogue, "movie_id"
    )


def usable_user_totals(
    ratings: DataFrame, movies: DataFrame, genres: Sequence[str] = MAIN_GENRES
) -> DataFrame:
    """Aggregate the usable ratings per user, both overall and by genre."""
    dated_movies = movies.where(title_year(F.col("title")).isNotNull())
    return user_genre_totals(filter_rated_and_dated(ratings), dated_movies, genres)


def _user_totals_from_movie_totals(
    ratings: DataFrame, movie_totals: DataFrame, genres: Sequence[str]
) -> DataFrame:
    """Compute `usable_user_totals` using genre flags from the materialized `usable_movie_totals`.

    That table is far smaller than the catalogue and shows exactly which movies are worth
    broadcasting.
    """
    rows = filter_rated_and_dated(ratings).select("user_id", "movie_id", "rating")
    lookups = {"movie_id": movie_totals.select("movie_id", *map(flag_name, genres))}
    joined = join_lookups(rows, lookups, "inner", totals={"movie_id": movie_totals})
    return joined.groupBy("user_id").agg(*genre_sums(genres))


def bias_table(totals: DataFrame, key: str, name: str) -> DataFrame:
    """Return `key`, `n` and the bias for a single effect, without fitting a full model."""
    return totals.select(key, "n", (mean_rating() - overall_mean(totals)).alias(name))


def genre_bias_table(
    user_totals: DataFrame, movie_totals: DataFrame, genres: Sequence[str] = MAIN_GENRES
) -> DataFrame:
    """Return `user_id` and one bias per genre. `mu` comes from the smaller `movie_totals` table."""
    biases = [
        (mean_rating(genre) - F.col("mu")).alias(genre_bias_name(genre))
        for genre in genres
    ]
    return user_totals.withColumn("mu", overall_mean(movie_totals)).select(
        "user_id", *biases
    )


def global_mean(
    ratings: DataFrame, movies: DataFrame, genres: Sequence[str] = MAIN_GENRES
) -> DataFrame:
    """Return a single row with the total, complete and usable rating counts, and `mu`."""
    rating = F.when(F.col("rated_at").isNotNull(), F.col("rating"))
    per_movie = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        F.count(rating).alias("n"),
        F.sum(rating).alias("total"),
    )
    is_complete = F.col("movie_year").isNotNull() & F.col("genres").isNotNull()
    is_usable = is_complete & (F.size(matching_genres(F.col("genres"), genres)) > 0)
    n_usable = F.sum(F.when(is_usable, F.col("n")))
    counts = per_movie.join(with_release_year(movies), "movie_id", "left").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.sum(F.when(is_complete, F.col("n"))).alias("n_complete"),
        n_usable.alias("n_rows"),
        F.try_divide(F.sum(F.when(is_usable, F.col("total"))), n_usable).alias("mu"),
    )
    return counts.fillna(0, ["n_ratings", "n_complete", "n_rows"])


class GlobalStats(NamedTuple):
    """Statistics over all of a model's ratings. Undefined values are None.

    `slope` and `intercept` define the popularity regression: a least-squares fit of each movie's
    mean rating on its rating count, with one point per movie. `n_ratings_bias` is the average
    offset of the fitted values from `mu`, which equals the mean of all movie biases.
    """

    n_rows: int
    mu: float | None
    n_movies: int
    slope: float | None
    intercept: float | None
    n_ratings_bias: float | None

    def popularity_prediction(self) -> Column:
        """Predict a movie's mean rating from its rating count `n`."""
        return double(self.intercept) + F.col("n") * double(self.slope)


def global_stats_table(movie_totals: DataFrame) -> DataFrame:
    """Aggregate the movie totals into a single row with the fields of `GlobalStats`."""
    mu = F.try_divide(F.sum("total"), F.sum("n"))
    return movie_totals.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        mu.alias("mu"),
        F.count("*").alias("n_movies"),
        *least_squares_line(mean_rating(), F.col("n")),
        (F.avg(mean_rating()) - mu).alias("n_ratings_bias"),
    )


def _collect_global_stats(stats_df: DataFrame) -> GlobalStats:
    return GlobalStats(**stats_df.first().asDict())


def popularity_bias(movie_totals: DataFrame) -> DataFrame:
    """Return each movie's count, mean, popularity prediction and the constant popularity bias."""
    stats = global_stats_table(movie_totals).select(F.struct("*")).scalar()
    return movie_totals.withColumn("line", stats).select(
        "movie_id",
        "n",
        mean_rating().alias("avg_rating"),
        (F.col("line.intercept") + F.col("n") * F.col("line.slope")).alias(
            "y_hat_nratings"
        ),
        "line.n_ratings_bias",
    )


@dataclass(frozen=True)
class BiasModel:
    """Materialized totals per movie, release year and user, and the biases derived from them."""

    genres: tuple[str, ...]
    scalars: GlobalStats
    movie_totals: DataFrame
    year_totals: DataFrame
    user_totals: DataFrame
    shrinkage: float = 0

    @classmethod
    def fit(
        cls, ratings: DataFrame, movies: DataFrame, genres: Sequence[str] = MAIN_GENRES
    ) -> "BiasModel":
        """Fit on the usable rows of `ratings`, aggregating once by movie and once by user."""
        movie_totals = usable_movie_totals(ratings, movies, genres)
        if fits_broadcast(movies) or fits_broadcast(ratings):
            user_totals = usable_user_totals(ratings, movies, genres)
            return cls.from_totals(genres, movie_totals, user_totals)
        materialized = materialize(movie_totals)
        model = cls.from_totals(
            genres,
            materialized,
            _user_totals_from_movie_totals(ratings, materialized, genres),
        )
        release(materialized)
        return model

    @classmethod
    def from_totals(
        cls,
        genres: Sequence[str],
        movie_totals: DataFrame,
        user_totals: DataFrame,
        shrinkage: float = 0,
    ) -> "BiasModel":
        """Build a model from totals in the `usable_movie_totals` and `usable_user_totals` schemas."""

        def compute_movie_stats() -> tuple[GlobalStats, DataFrame, DataFrame]:
            totals = materialize(movie_totals)
            return (
                _collect_global_stats(global_stats_table(totals)),
                totals,
                materialize(roll_up_totals(totals, "movie_year")),
            )

        spark = movie_totals.sparkSession
        movie_stats, users = run_in_parallel(
            spark, compute_movie_stats, lambda: materialize(user_totals)
        )
        return cls(tuple(genres), *movie_stats, users, shrinkage)

    def add(self, ratings: DataFrame, movies: DataFrame) -> "BiasModel":
        """Return a model updated incrementally with new ratings, equivalent to a full refit.

        Earlier ratings keep the movie metadata they were aggregated with, so refit after
        correcting the catalogue.
        """
        flag_cols = [flag_name(genre) for genre in self.genres]
        new_movie_totals = usable_movie_totals(ratings, movies, self.genres)
        movie_totals = (
            self.movie_totals.unionByName(new_movie_totals)
            .groupBy("movie_id")
            .agg(
                *[F.sum(name).alias(name) for name in ("n", "total")],
                *[F.max(name).alias(name) for name in ("movie_year", *flag_cols)],
            )
        )
        users = self.user_totals.unionByName(
            usable_user_totals(ratings, movies, self.genres)
        )
        user_totals = roll_up_totals(
            users, "user_id", columns=users.drop("user_id").columns
        )
        return self.from_totals(self.genres, movie_totals, user_totals, self.shrinkage)

    def measured_from(self, mu: float | None) -> "BiasModel":
        """Return a copy with the same group means and biases relative to the given `mu`."""
        return replace(self, scalars=self.scalars._replace(mu=mu))

    @property
    def mu(self) -> Column:
        return double(self.scalars.mu)

    def _bias(self, genre: str | None = None) -> Column:
        if self.shrinkage:
            return shrunk_bias(
                f"{slug(genre)}_" if genre else "", self.mu, self.shrinkage
            )
        return mean_rating(genre) - self.mu

    @property
    def movies(self) -> DataFrame:
        """The movie totals with `movie_bias` and the popularity prediction `y_hat_nratings`."""
        return self.movie_totals.withColumns(
            {
                "movie_bias": self._bias(),
                "y_hat_nratings": self.scalars.popularity_prediction(),
            }
        )

    @property
    def users(self) -> DataFrame:
        """The user totals with `user_bias` and one bias per genre (null for unrated genres)."""
        genre_biases = {
            genre_bias_name(genre): self._bias(genre) for genre in self.genres
        }
        return self.user_totals.withColumns({"user_bias": self._bias(), **genre_biases})

    @property
    def rated_every_genre(self) -> Column:
        """Whether a row of `users` has a bias for every genre, as complete features require."""
        return (
            F.array_min(F.array("n", *[f"{slug(genre)}_n" for genre in self.genres]))
            > 0
        )

    @property
    def years(self) -> DataFrame:
        """The release-year totals with `movie_year_bias`."""
        return self.year_totals.withColumn("movie_year_bias", self._bias())

    def save(self, snapshot: PendingSnapshot) -> None:
        """Write the four tables that `load` and other scoring jobs read."""
        snapshot.notes["bias_model"] = {
            "genres": self.genres,
            "shrinkage": self.shrinkage,
            "movie_totals": self.movie_totals.columns,
            "user_totals": self.user_totals.columns,
        }
        snapshot.write_all(
            {
                "scalars": self._scalar_row,
                "movie_biases": lambda: self.movies,
                "user_biases": lambda: self.users,
                "movie_year_biases": lambda: self.years,
            }
        )

    @classmethod
    def load(cls, snapshot: Snapshot) -> "BiasModel":
        """Load a model written by `save`."""
        metadata = snapshot.notes["bias_model"]
        return cls(
            tuple(metadata["genres"]),
            _collect_global_stats(snapshot.read("scalars")),
            snapshot.read("movie_biases").select(metadata["movie_totals"]),
            snapshot.read("movie_year_biases").drop("movie_year_bias"),
            snapshot.read("user_biases").select(metadata["user_totals"]),
            metadata.get("shrinkage", 0),
        )

    def _scalar_row(self) -> DataFrame:
        values = [
            F.lit(value)
            .cast("bigint" if isinstance(value, int) else "double")
            .alias(name)
            for name, value in self.scalars._asdict().items()
        ]
        return self.movie_totals.sparkSession.range(1, numPartitions=1).select(values)

    def main_effects(self) -> DataFrame:
        """Return movie, user and year biases as rows of `effect`, `key_id`, `n` and `estimate`."""
        return union_by_name(
            _to_effect_rows(self.movies, "movie", "movie_id", "n", "movie_bias"),
            _to_effect_rows(self.users, "user", "user_id", "n", "user_bias"),
            _to_effect_rows(
                self.years, "movie_year", "movie_year", "n", "movie_year_bias"
            ),
        )

    def all_effects(self) -> DataFrame:
        """Return `main_effects`, the per-user genre biases, and the global stats (`key_id` 0)."""
        users = self.users
        stats_df = self._scalar_row()
        global_key = F.lit(0)
        genre_effects = [
            _to_effect_rows(
                users,
                slug(genre),
                "user_id",
                f"{slug(genre)}_n",
                genre_bias_name(genre),
            )
            for genre in self.genres
        ]
        return union_by_name(
            self.main_effects(),
            union_by_name(*genre_effects).where(F.col("n") > 0),
            _to_effect_rows(stats_df, "mu", global_key, "n_rows", "mu"),
            _to_effect_rows(stats_df, "slope", global_key, "n_movies", "slope"),
            _to_effect_rows(stats_df, "intercept", global_key, "n_movies", "intercept"),
        )


def _to_effect_rows(
    df: DataFrame, effect: str, key: Column | str, count_col: str, estimate_col: str
) -> DataFrame:
    rows = df.select(F.lit(effect), key, count_col, estimate_col).toDF(
        "effect", "key_id", "n", "estimate"
    )
    return rows.withColumn("key_id", F.col("key_id").cast("bigint"))
