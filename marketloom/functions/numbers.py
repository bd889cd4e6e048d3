"""Expressions for returns, growth rates and correlation. Undefined results are null, never NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Spark sorts NaN above infinity."""
    return F.abs(column) < float("inf")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid the precision loss of decimal division."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def simple_return(price: Column, previous: Column) -> Column:
    """Compute the relative change from `previous` to `price`."""
    return ratio(price, previous) - 1


def log_growth(level: Column, previous: Column) -> Column:
    """Compute the natural log difference, or null unless both levels are positive."""
    return F.log(level) - F.log(previous)


def correlation(left: Column | str, right: Column | str, min_stddev: float) -> Column:
    """Compute the Pearson correlation aggregate, or null if either stddev is below `min_stddev`."""
    left_stddev = F.stddev_samp(left)
    right_stddev = F.stddev_samp(right)
    return F.when(
        F.least(left_stddev, right_stddev) >= min_stddev,
        F.covar_samp(left, right) / (left_stddev * right_stddev),
    )
