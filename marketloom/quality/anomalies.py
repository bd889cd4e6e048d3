"""Detect price anomalies: invalid bars, stale prices, return outliers and adjustment jumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.analytics.market import symbol_date_window
from marketloom.analytics.risk import FLAT_RETURNS_TOLERANCE
from marketloom.functions.numbers import ratio
from marketloom.schemas import BAR_COLUMNS, PRICE_COLUMNS

BAR_RULES = {
    "missing_field": " OR ".join(f"{name} IS NULL" for name in BAR_COLUMNS),
    "not_positive": f"least({', '.join(PRICE_COLUMNS)}) <= 0",
    "high_below_low": "high < low",
    "outside_range": "greatest(open, close) > high OR least(open, close) < low",
    "negative_volume": "volume < 0",
}


def find_invalid_bars(bars: DataFrame) -> DataFrame:
    """Return one row per current bar and violated rule. Null comparisons are not violations."""
    rule_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in BAR_RULES.items()
    )
    return (
        bars.filter(" OR ".join(BAR_RULES.values()))
        .selectExpr(
            "symbol", "price_date", f"explode(array({rule_exprs})) AS rule_name"
        )
        .filter("rule_name IS NOT NULL")
    )


def find_stale_prices(prices: DataFrame, min_length: int = 5) -> DataFrame:
    """Find runs of at least `min_length` consecutive identical prices."""
    running_window = symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        prices.withColumns(
            {
                "before": F.lag("price").over(symbol_date_window()),
                "after": F.lead("price").over(symbol_date_window()),
            }
        )
        .filter("price IN (before, after)" if min_length > 1 else "true")
        .withColumn(
            "run", F.expr("count_if(NOT price <=> before)").over(running_window)
        )
        .groupBy("symbol", "run", "price")
        .agg(
            F.expr("min(price_date) AS first_date"),
            F.expr("max(price_date) AS last_date"),
            F.expr("count(*) AS run_length"),
        )
        .filter(F.col("run_length") >= min_length)
        .select("symbol", "first_date", "last_date", "price", "run_length")
    )


def find_return_outliers(
    returns: DataFrame, threshold: float = 10.0, min_days: int = 20
) -> DataFrame:
    """Find returns more than `threshold` median absolute deviations from their symbol's median.

    Medians are used because the outliers themselves would inflate the mean and standard deviation.
    """
    symbol_window = Window.partitionBy("symbol")
    return (
        returns.filter("daily_return IS NOT NULL")
        .withColumns(
            {
                "n": F.count("*").over(symbol_window),
                "median_return": F.median("daily_return").over(symbol_window),
            }
        )
        .withColumn("excess", F.expr("daily_return - median_return"))
        .withColumn("spread", F.median(F.abs("excess")).over(symbol_window))
        .filter((F.col("n") >= min_days) & (F.col("spread") >= FLAT_RETURNS_TOLERANCE))
        .withColumn("score", F.try_divide("excess", "spread"))
        .filter(F.abs("score") > threshold)
        .select("symbol", "price_date", "daily_return", "median_return", "score")
    )


def find_adjustment_jumps(bars: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Find dates on which the adjustment factor (adjusted close / close) jumps.

    A two-for-one split gives a `factor_ratio` near 2, and a dividend gives one just above 1.
    Boundaries between loads that were adjusted at different times are also flagged.
    """
    return (
        bars.filter("close > 0 AND adjusted_close > 0")
        .withColumn("factor", ratio(F.col("adjusted_close"), F.col("close")))
        .select(
            "symbol",
            "price_date",
            F.lag("price_date").over(symbol_date_window()).alias("previous_date"),
            "factor",
            ratio(F.col("factor"), F.lag("factor").over(symbol_date_window())).alias(
                "factor_ratio"
            ),
        )
        .filter(F.abs(F.col("factor_ratio") - 1) > tolerance)
    )
