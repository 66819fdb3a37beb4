"""Collaborative filtering by matrix factorization.

    prediction = mu + user bias + movie bias + dot(user factors, movie factors)

Users with similar ratings get similar latent factors, and a movie's factors describe which
preferences it matches. The model is fitted by alternating least squares (Koren, Bell and Volinsky,
"Matrix Factorization Techniques for Recommender Systems", 2009).

MLlib's ALS is not used because it supports only 32-bit ids, has no bias terms, and gathers all
ratings of a movie in one task. Here the normal equations are plain sums that are aggregated
map-side, leaving one small linear system to solve per user or movie.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numbers import clamp, double
from halfstar.models.alternating import rated_pairs, make_ridge_step
from halfstar.operators.joins import join_lookups
from halfstar.sources.scratch import materialize, release


@dataclass(frozen=True)
class FactorizationSettings:
    """ALS hyperparameters. The fixed penalties shrink profiles with few ratings toward 0.

    The per-rating penalty keeps a movie that nearly everyone rated from dominating the factors.
    """

    n_factors: int = 4
    sweeps: int = 5
    bias_penalty: float = 3.0
    factor_penalty: float = 5.0
    factor_penalty_per_rating: float = 0.05
    start_spread: float = 0.3
    seed: int = 1


@dataclass(frozen=True)
class TasteModel:
    """A factorization model with a `profile` array per user and movie: the bias, then the factors."""

    mu: float | None
    n_factors: int
    users: DataFrame
    movies: DataFrame

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        settings: FactorizationSettings = FactorizationSettings(),
    ) -> "TasteModel":
        """Fit on all rows with a non-null rating, materializing the result of each iteration."""
        if settings.sweeps < 1:
            raise ValueError("At least one sweep is needed")
        fixed_penalties = [settings.bias_penalty] + [
            settings.factor_penalty
        ] * settings.n_factors
        per_rating_penalties = [0.0] + [
            settings.factor_penalty_per_rating
        ] * settings.n_factors
        with rated_pairs(ratings, numbers_per_key=1 + settings.n_factors) as pairs:
            refit = make_ridge_step(pairs, fixed_penalties, per_rating_penalties)
            movies = _initial_factors(pairs.rows, settings)
            for iteration in range(1, settings.sweeps + 1):
                if iteration == settings.sweeps:
                    users = materialize(refit(movies, "user_id").drop("n"))
                refitted = materialize(refit(movies, "movie_id").drop("n"))
                release(movies)
                movies = refitted
        return cls(pairs.mu, settings.n_factors, users, movies)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a `prediction` clamped to the rating scale, dropping unknown users and movies."""
        lookups = {
            "user_id": self.users.withColumnRenamed("profile", "user"),
            "movie_id": self.movies.withColumnRenamed("profile", "movie"),
        }
        user, movie = F.col("user"), F.col("movie")
        dot_product = sum(user[i] * movie[i] for i in range(1, self.n_factors + 1))
        prediction = clamp(double(self.mu) + user[0] + movie[0] + dot_product)
        joined = join_lookups(pairs, lookups, "inner")
        return joined.select(*pairs.columns, prediction.alias("prediction"))


def _initial_factors(pairs: DataFrame, settings: FactorizationSettings) -> DataFrame:
    """Initialize movies with zero bias and small factors, hashed so that task retries agree."""
    factors = [
        F.hash("movie_id", F.lit(index), F.lit(settings.seed))
        / 2**31
        * settings.start_spread
        for index in range(settings.n_factors)
    ]
    return (
        pairs.select("movie_id")
        .distinct()
        .withColumn("profile", F.array(F.lit(0.0), *factors))
    )
