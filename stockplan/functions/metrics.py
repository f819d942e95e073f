"""Forecast error metrics as aggregate expressions for use in ``agg``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def error_weight(actual: Column) -> Column:
    """Return the weight that converts squared error to squared relative error: 1 / actual^2, or 0 if actual is 0."""
    return F.when(actual == 0, 0.0).otherwise(F.pow(actual, -2))


def rmspe(actual: Column, predicted: Column) -> Column:
    """Compute the root mean squared percentage error. Zero actuals add no error but count toward the mean."""
    return F.sqrt(F.avg(error_weight(actual) * F.pow(actual - predicted, 2)))


def rmspe_log(actual: Column, predicted: Column) -> Column:
    """Compute ``rmspe`` on the original scale from log1p-transformed values."""
    return rmspe(F.expm1(actual), F.expm1(predicted))


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the root mean squared error."""
    return F.sqrt(F.avg(F.pow(actual - predicted, 2)))


def mae(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute error."""
    return F.avg(F.abs(actual - predicted))


def r_squared(actual: Column, predicted: Column) -> Column:
    """Compute the coefficient of determination. Return null if the actual values are constant."""
    return F.when(
        F.min(actual) < F.max(actual),
        1 - F.avg(F.pow(actual - predicted, 2)) / F.var_pop(actual),
    )


def regression_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return aggregate columns named ``mae``, ``rmse``, ``r2`` and ``rmspe``."""
    metrics = {"mae": mae, "rmse": rmse, "r2": r_squared, "rmspe": rmspe}
    return [metric(actual, predicted).alias(name) for name, metric in metrics.items()]
