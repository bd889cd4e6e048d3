"""Detect gaps in price and macro time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.analytics.market import symbol_date_window
from marketloom.functions.dates import month_number
from marketloom.sources.inputs import deduplicate_listings
from marketloom.universe import VOLATILITY_INDEX


def find_missing_trading_days(
    prices: DataFrame, index_symbol: str = VOLATILITY_INDEX
) -> DataFrame:
    """Find each run of missing trading days between a symbol's consecutive prices.

    A trading day is a date on which any symbol other than the volatility index has a price. The
    trading calendar is broadcast as one small array per month, and each gap joins only to the
    months it spans.
    """
    trading_calendar = (
        # Filtering after the aggregate lets both uses of `prices` share one shuffle.
        prices.groupBy("price_date")
        .agg(F.bool_or(F.col("symbol") != index_symbol).alias("is_trading_day"))
        .filter("is_trading_day")
        .groupBy(month_number("price_date").alias("month"))
        .agg(F.collect_list("price_date").alias("trading_days"))
    )
    gaps = (
        prices.withColumn("previous", F.lag("price_date").over(symbol_date_window()))
        .filter("datediff(price_date, previous) > 1")
        .withColumn(
            "month",
            F.explode(F.sequence(month_number("previous"), month_number("price_date"))),
        )
    )
    missing_days_expr = (
        "filter(trading_days, day -> day > previous AND day < price_date) AS missed"
    )
    return (
        gaps.join(F.broadcast(trading_calendar), "month")
        .selectExpr("symbol", "previous", missing_days_expr)
        .filter("size(missed) > 0")
        .groupBy("symbol", "previous")
        .agg(
            F.expr("min(array_min(missed)) AS gap_start"),
            F.expr("max(array_max(missed)) AS gap_end"),
            F.expr("sum(size(missed)) AS missing_days"),
        )
        .drop("previous")
    )


def series_coverage(observations: DataFrame, listings: DataFrame) -> DataFrame:
    """Report whether each listed series has a value in every period from its first to its last.

    Annual and quarterly series are checked at their own frequency; all others are checked monthly.
    """
    series = deduplicate_listings(
        listings.select("listing_id", "series_id", "frequency"), "series_id"
    )
    months = observations.select(
        "series_id", month_number("observation_date").alias("month")
    )
    period_expr = "month DIV CASE frequency WHEN 'Annual' THEN 12 WHEN 'Quarterly' THEN 3 ELSE 1 END"
    previous_period = F.lag("period").over(
        Window.partitionBy("series_id").orderBy("period")
    )
    return (
        series.join(months.distinct(), "series_id", "left")
        .withColumn("period", F.expr(period_expr))
        .withColumn("skipped", F.col("period") - previous_period - 1)
        .groupBy("series_id", "frequency")
        .agg(
            F.expr("coalesce(max(period) - min(period) + 1, 0) AS expected_periods"),
            F.expr("count(DISTINCT period) AS covered_periods"),
            F.expr("greatest(max(skipped), 0) AS longest_gap"),
        )
        .selectExpr("*", "covered_periods > 0 AND longest_gap = 0 AS complete")
    )
