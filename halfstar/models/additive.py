"""Additive models that predict the global mean plus bias terms, and their evaluation.

All models use the feature columns provided by `halfstar.models.features`.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.metrics import rmse
from halfstar.functions.numbers import clamp
from halfstar.models.features import RequestFeatures

# The genre bias already captures most of the user effect, so the user bias is down-weighted.
USER_WEIGHT = 0.25

# Maps each method's published name to its prediction column, in leaderboard order.
METHODS = {
    "Average Rating": "yhat_mu",
    "Movie Bias Model": "yhat_movie",
    "User Bias Model": "yhat_user",
    "Number of Ratings Bias Model": "y_hat_nratings",
    "Movie Year Bias": "yhat_movie_year",
    "User Genre Bias": "yhat_genre",
    "Cumulative Bias Model": "yhat_limits",
    "Movie, User, and Genre Bias Model": "yhat_weighted",
}

# Predictions that depend only on group means.
GROUP_MEAN_PREDICTIONS = (
    "yhat_movie",
    "yhat_user",
    "yhat_movie_year",
    "yhat_genre",
    "yhat_weighted",
)


def single_effect_predictions() -> dict[str, Column]:
    """Return the global mean baseline and one prediction per individual effect."""
    mu = F.col("mu")
    effects = ("movie", "user", "movie_year", "genre")
    return {
        "yhat_mu": mu,
        **{f"yhat_{effect}": mu + F.col(f"{effect}_bias") for effect in effects},
        "y_hat_nratings": F.col("y_hat_nratings"),
    }


def cumulative_predictions() -> dict[str, Column]:
    """Return the global mean plus all five biases, both raw and clamped to the rating scale.

    The biases overlap, so the sum double-counts some effects and overshoots.
    """
    effects = ("movie", "user", "n_ratings", "movie_year", "genre")
    raw = sum((F.col(f"{effect}_bias") for effect in effects), start=F.col("mu"))
    return {"yhat": raw, "yhat_limits": clamp(raw)}


def weighted_prediction(user_weight: float = USER_WEIGHT) -> Column:
    """Return the global mean plus the movie, genre and weighted user biases, without clamping."""
    unweighted = F.col("mu") + F.col("movie_bias") + F.col("genre_bias")
    return unweighted + user_weight * F.col("user_bias")


def all_predictions() -> dict[str, Column]:
    """Return all additive predictions, keyed by column name."""
    weighted = {"yhat_weighted": weighted_prediction()}
    return {**single_effect_predictions(), **cumulative_predictions(), **weighted}


def predict_pairs(pairs: DataFrame, features: RequestFeatures) -> DataFrame:
    """Add the bias features and the weighted model's `prediction` to every row of `pairs`."""
    return features.attach(pairs).withColumn("prediction", weighted_prediction())


def _score_methods(
    df: DataFrame, methods: Mapping[str, str], metrics_fn: Callable[[str], list[Column]]
) -> DataFrame:
    """Evaluate all methods in one pass. Return one row per method, even for empty input."""
    results = [
        F.struct(
            F.lit(method).alias("method"),
            F.lit(position).alias("place"),
            F.count("*").alias("n_rows"),
            *metrics_fn(column),
        )
        for position, (method, column) in enumerate(methods.items(), start=1)
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def leaderboard(features: DataFrame) -> DataFrame:
    """Evaluate all `METHODS` on the same rows, returning `method`, `place`, `n_rows` and `rmse`."""
    predictions = all_predictions()
    return _score_methods(
        features,
        METHODS,
        lambda name: [rmse(F.col("rating"), predictions[name]).alias("rmse")],
    )


def leakage_check(
    leak_free_df: DataFrame, leaked_df: DataFrame, id_col: str
) -> DataFrame:
    """Compare each method's RMSE on training-set features and on features with target leakage.

    Only rows present in both DataFrames are scored. The join key `id_col` must be unique in each.
    """
    predictions = all_predictions()
    pred_struct = F.struct(
        *[predictions[name].alias(name) for name in GROUP_MEAN_PREDICTIONS]
    )
    joined = leak_free_df.select(id_col, "rating", pred_struct.alias("train")).join(
        leaked_df.select(id_col, pred_struct.alias("self")), id_col
    )

    def rmse_columns(name: str) -> list[Column]:
        return [
            rmse(F.col("rating"), F.col(source)[name]).alias(f"rmse_{source}_stats")
            for source in ("train", "self")
        ]

    methods = {
        method: name
        for method, name in METHODS.items()
        if name in GROUP_MEAN_PREDICTIONS
    }
    return _score_methods(joined, methods, rmse_columns).drop("place")
