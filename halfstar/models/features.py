"""Join a fitted model's bias features onto ratings and prediction requests.

Training and held-out rows go through the same function, which keeps their features consistent.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import MAIN_GENRES
from halfstar.functions.numbers import double
from halfstar.models.bias import BiasModel, genre_bias_name
from halfstar.operators.joins import join_lookups
from halfstar.operators.prepare import (
    flag_count,
    genre_flags,
    is_flagged,
    filter_rated_and_dated,
)
from halfstar.sources.scratch import materialize

POPULARITY_FEATURE = "n_ratings_bias"


def feature_names(genres: Sequence[str] = MAIN_GENRES) -> tuple[str, ...]:
    """Return the names of all bias features for a model with the given genres."""
    genre_features = [genre_bias_name(genre) for genre in genres]
    base_features = ("movie_bias", "user_bias", POPULARITY_FEATURE, "movie_year_bias")
    return (*base_features, *genre_features, "genre_bias")


def prune_features(
    features: Sequence[str], exclude: Sequence[str] = (POPULARITY_FEATURE,)
) -> tuple[str, ...]:
    """Drop the feature names in `exclude`, by default the popularity bias, which is constant."""
    return tuple(name for name in features if name not in exclude)


ALL_FEATURES = feature_names()
VARYING_FEATURES = prune_features(ALL_FEATURES)


def _user_lookup(users: DataFrame, genres: Sequence[str]) -> DataFrame:
    return users.select("user_id", "user_bias", *map(genre_bias_name, genres))


def _year_lookup(model: BiasModel) -> DataFrame:
    # Safe to broadcast: release years have four digits, so there are at most 10,000 rows.
    return F.broadcast(model.years.select("movie_year", "movie_year_bias"))


def _mean_genre_bias(genres: Sequence[str]) -> Column:
    """Average a row's genre biases over its movie's genres."""
    bias_sum = sum((F.col(genre_bias_name(genre)) for genre in genres), F.lit(0.0))
    return F.try_divide(bias_sum, flag_count(genres))


def bias_features(
    ratings: DataFrame, model: BiasModel, complete: bool = True
) -> DataFrame:
    """Return the usable ratings with all bias features, `y_hat_nratings` and `mu`.

    Rows with an unseen user or movie are dropped. Each genre feature is the user's bias for that
    genre if the movie has it, and 0 otherwise. `genre_bias` is their mean over the movie's genres.

    Users with no ratings in one of the genres have incomplete features and are dropped. If
    `complete` is false they are kept, with that genre and `genre_bias` null on all their rows.
    """
    users = model.users.where(model.rated_every_genre) if complete else model.users
    # Join movies first: their columns add fewer bytes to the rows in the next shuffle.
    lookups = {
        "movie_id": model.movies.drop("n", "total"),
        "user_id": _user_lookup(users, model.genres),
    }
    totals = {"movie_id": model.movie_totals, "user_id": users}
    input_cols = [name for name in ratings.columns if name != "movie_year"]
    rows = filter_rated_and_dated(ratings).select(input_cols)
    joined = join_lookups(rows, lookups, "inner", totals=totals)

    def mask_genre_bias(genre: str) -> Column:
        bias = F.col(genre_bias_name(genre))
        return F.when(is_flagged(genre) | bias.isNull(), bias).otherwise(0.0)

    return (
        joined.join(_year_lookup(model), "movie_year")
        .withColumns(
            {genre_bias_name(genre): mask_genre_bias(genre) for genre in model.genres}
        )
        .withColumn("genre_bias", _mean_genre_bias(model.genres))
        .withColumns(
            {POPULARITY_FEATURE: double(model.scalars.n_ratings_bias), "mu": model.mu}
        )
        .select(*ratings.columns, *feature_names(model.genres), "y_hat_nratings", "mu")
    )


def leaked_features(
    held_out: DataFrame,
    movies: DataFrame,
    mu: float | None,
    genres: Sequence[str] = MAIN_GENRES,
) -> DataFrame:
    """Compute `bias_features` from the held-out ratings themselves, with only `mu` from training.

    Each label leaks into its own features, so the measured error is too low. Use this to quantify
    target leakage, not for model selection.
    """
    return bias_features(
        held_out, BiasModel.fit(held_out, movies, genres).measured_from(mu)
    )


@dataclass(frozen=True)
class RequestFeatures:
    """Features for arbitrary user-movie pairs. Biases the model has no data for default to 0.

    Build it once with `of`, then reuse it across batches.
    """

    model: BiasModel
    movie_lookup: DataFrame

    @classmethod
    def of(cls, model: BiasModel, movies: DataFrame) -> "RequestFeatures":
        """Build the movie lookup. Genres and years come from the catalogue to cover unrated movies."""
        flags = genre_flags(movies, model.genres).drop("n_main_genres")
        catalogue = flags.join(_year_lookup(model), "movie_year", "left").drop(
            "movie_year"
        )
        movie_biases = model.movies.select("movie_id", "movie_bias", "y_hat_nratings")
        return cls(model, materialize(catalogue.join(movie_biases, "movie_id", "full")))

    def attach(self, pairs: DataFrame) -> DataFrame:
        """Add the `bias_features` columns to every row so that any predictor can score it."""
        model, genres = self.model, self.model.genres
        lookups = {
            "movie_id": self.movie_lookup,
            "user_id": _user_lookup(model.users, genres),
        }
        masked_biases = {
            genre_bias_name(genre): F.when(
                is_flagged(genre), F.col(genre_bias_name(genre))
            )
            for genre in genres
        }
        derived_cols = {
            "genre_bias": F.coalesce(_mean_genre_bias(genres), F.lit(0.0)),
            POPULARITY_FEATURE: double(model.scalars.n_ratings_bias),
            "y_hat_nratings": F.coalesce("y_hat_nratings", model.mu),
            "mu": model.mu,
        }
        return (
            join_lookups(pairs, lookups)
            .withColumns(masked_biases)
            .fillna(0.0, ["movie_bias", "user_bias", "movie_year_bias", *masked_biases])
            .withColumns(derived_cols)
            .select(*pairs.columns, *feature_names(genres), "y_hat_nratings", "mu")
        )
