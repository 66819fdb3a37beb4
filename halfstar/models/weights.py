"""Fit a least-squares weight for each bias term instead of summing them all with weight 1."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.numbers import double

WEIGHTED_EFFECTS = ("movie", "user", "movie_year", "genre")

# Floating-point tolerances for the standard deviation of a constant bias, in stars, and for the
# smallest eigenvalue of the correlation matrix when the biases are collinear.
MIN_SPREAD = 1e-12
MIN_EIGENVALUE = 1e-10


def fit_bias_weights(
    features: DataFrame, effects: Sequence[str] = WEIGHTED_EFFECTS
) -> DataFrame:
    """Fit least squares and return one row: `n_rows`, `intercept`, a weight per effect, and `rmse`.

    A single aggregation computes the means and covariances, which determine the weights and error.
    If the solution is not unique, all columns except `n_rows` are null, whereas MLlib would pick one.
    """
    n_rows, means, covariance = _compute_moments(
        features, [*[f"{e}_bias" for e in effects], "rating"]
    )
    output_columns = ["intercept", *[f"{effect}_weight" for effect in effects], "rmse"]
    values = [None] * len(output_columns)
    feature_cov = covariance[:-1, :-1]
    target_cov = covariance[:-1, -1]
    if n_rows and _is_full_rank(feature_cov):
        weights = np.linalg.solve(feature_cov, target_cov)
        residual_variance = max(covariance[-1, -1] - weights @ target_cov, 0.0)
        values = map(
            float,
            [means[-1] - weights @ means[:-1], *weights, np.sqrt(residual_variance)],
        )
    return features.sparkSession.range(1, numPartitions=1).select(
        F.lit(n_rows).cast("bigint").alias("n_rows"),
        *[double(value).alias(name) for name, value in zip(output_columns, values)],
    )


def _is_full_rank(covariance: np.ndarray) -> bool:
    """Return whether no variable is constant or a linear combination of the others."""
    stddev = np.sqrt(covariance.diagonal())
    if not stddev.min() > MIN_SPREAD:
        return False
    return (
        np.linalg.eigvalsh(covariance / np.outer(stddev, stddev)).min() > MIN_EIGENVALUE
    )


def _compute_moments(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, column means and population covariance matrix."""
    pairs = combinations_with_replacement(columns, 2)
    n_rows, means, upper_triangle = df.agg(
        F.count("*"),
        F.array(*[F.avg(name) for name in columns]),
        F.array(*[F.covar_pop(*pair) for pair in pairs]),
    ).first()
    covariance = np.zeros((len(columns), len(columns)))
    row_idx, col_idx = np.triu_indices(len(columns))
    covariance[row_idx, col_idx] = covariance[col_idx, row_idx] = np.array(
        upper_triangle, dtype=float
    )
    return n_rows, np.array(means, dtype=float), covariance
