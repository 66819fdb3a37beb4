"""Aggregate expressions for prediction error metrics and simple linear regression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_error(actual: Column, predicted: Column) -> Column:
    """Return the per-row squared error."""
    return F.pow(actual - predicted, 2)


def mse(actual: Column, predicted: Column) -> Column:
    """Return the mean squared error, or null for empty input."""
    return F.avg(squared_error(actual, predicted))


def rmse(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared error, or null for empty input."""
    return F.sqrt(mse(actual, predicted))


def least_squares_line(y: Column, x: Column) -> list[Column]:
    """Return the OLS `slope` and `intercept` of y on x; null if x has under two distinct values."""
    has_variance = F.min(x) < F.max(x)
    return [
        F.when(has_variance, F.regr_slope(y, x)).alias("slope"),
        F.when(has_variance, F.regr_intercept(y, x)).alias("intercept"),
    ]
