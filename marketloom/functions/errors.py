"""Forecast error metrics as aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_error(
    actual: str = "actual_return", predicted: str = "prediction"
) -> Column:
    """Compute the squared error for each row."""
    error = F.col(predicted) - F.col(actual)
    return error * error


def rmse(actual: str = "actual_return", predicted: str = "prediction") -> Column:
    """Compute the root mean squared error."""
    return F.sqrt(F.avg(squared_error(actual, predicted))).alias("rmse")


def mae(actual: str = "actual_return", predicted: str = "prediction") -> Column:
    """Compute the mean absolute error."""
    return F.avg(F.abs(F.col(predicted) - F.col(actual))).alias("mae")


def r2(actual: str = "actual_return", predicted: str = "prediction") -> Column:
    """Compute out-of-sample R-squared, negative if the model is worse than the mean of the actuals.

    Returns null for a single row. For constant actuals, returns 1 for a perfect fit, otherwise 0.
    """
    mse = F.avg(squared_error(actual, predicted))
    return (
        F.when(F.count(actual) < 2, None)
        .when(F.min(actual) == F.max(actual), (mse == 0).cast("double"))
        .otherwise(1 - F.try_divide(mse, F.var_pop(actual)))
        .alias("r2")
    )
