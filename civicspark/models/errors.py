"""Regression metrics as aggregate expressions, so they can be computed in a single pass."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt, try_divide, var_pop


def mean_absolute_error(label: Column, prediction: Column) -> Column:
    """Return the mean absolute difference between label and prediction."""
    return avg(F.abs(label - prediction))


def regression_errors(label: Column, prediction: Column) -> list[Column]:
    """Return the ``mae``, ``rmse`` and ``r2`` aggregates.

    All are null for empty input, and ``r2`` is also null when the label is constant.
    """
    mse = avg((label - prediction) ** 2)
    return [
        mean_absolute_error(label, prediction).alias("mae"),
        sqrt(mse).alias("rmse"),
        (1 - try_divide(mse, var_pop(label))).alias("r2"),
    ]
