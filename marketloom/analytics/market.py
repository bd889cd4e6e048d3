"""Daily and monthly returns, and market features for the modelling dataset.

The `prices` input must have one non-null `price` per `symbol` and `price_date`. A symbol then
has at most one row per calendar day, so partitioning by symbol avoids skew, and anything derived
from a single symbol is small enough to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketloom.functions.numbers import simple_return
from marketloom.functions.text import slug
from marketloom.operators.as_of import join_as_of
from marketloom.operators.timeseries import forward_fill_months
from marketloom.sources.feeds import YAHOO
from marketloom.universe import TRADING_DAYS_PER_MONTH, VOLATILITY_INDEX


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return Window.partitionBy("symbol").orderBy("price_date")


def to_monthly_scale(daily_stddev: Column) -> Column:
    """Scale a daily standard deviation to monthly, assuming a fixed number of trading days."""
    return daily_stddev * math.sqrt(TRADING_DAYS_PER_MONTH)


def closing_prices(raw: DataFrame) -> DataFrame:
    """Build `prices` from either vendor's raw table, using the latest load's adjusted close.

    A later load with a null price invalidates the earlier price.
    """
    return YAHOO.current_measures(raw).withColumnRenamed("adjusted_close", "price")


def with_daily_returns(prices: DataFrame, index: str = VOLATILITY_INDEX) -> DataFrame:
    """Add `daily_return`, using the volatility index's trading calendar to detect gaps.

    If the symbol has no price on a day the index traded, its next return is null because it
    would span multiple sessions.
    """
    sessions = prices.filter(F.col("symbol") == index).selectExpr(
        "symbol AS timeline", "date_add(price_date, 1) AS since", "price_date AS value"
    )
    joined = join_as_of(prices, "price_date", sessions, [index])
    has_session_gap = F.col(slug(index)) > F.lag("price_date").over(
        symbol_date_window()
    )
    prev_price = F.when(has_session_gap, None).otherwise(
        F.lag("price").over(symbol_date_window())
    )
    daily_return = simple_return(F.col("price"), prev_price).alias("daily_return")
    return joined.select("symbol", "price_date", "price", daily_return)


def month_end_returns(prices: DataFrame) -> DataFrame:
    """Compute each symbol's last price and return per calendar month, including missing months.

    A missing month has a null price, so its return and the next month's are both null.
    """
    return _resample(
        prices.repartition("symbol"), {"price_date": F.max("price_date")}
    ).select("symbol", "month_end", "price_date", "price", "monthly_return")


def market_predictors(prices: DataFrame, index: str = VOLATILITY_INDEX) -> DataFrame:
    """Compute the return, volatility of daily returns and index level per asset and month."""
    is_index = F.col("symbol") == index
    index_levels = (
        prices.filter(is_index)
        .groupBy(F.last_day("price_date").alias("month_end"))
        .agg(F.max_by("price", "price_date").cast("double").alias("vix"))
    )
    monthly = _resample(
        with_daily_returns(prices, index).filter(~is_index),
        {"asset_volatility": to_monthly_scale(F.stddev_samp("daily_return"))},
    )
    return monthly.join(F.broadcast(index_levels), "month_end", "left").selectExpr(
        "symbol",
        "month_end",
        "monthly_return AS asset_return",
        "asset_volatility",
        "vix",
    )


def filter_listed_assets(
    df: DataFrame, listings: DataFrame, index: str = VOLATILITY_INDEX
) -> DataFrame:
    """Filter to listed symbols, excluding the volatility index because it is not investable."""
    assets = df.filter(F.col("symbol") != index)
    return assets.join(listings.select("symbol").distinct(), "symbol", "left_semi")


def top_movers(monthly: DataFrame, count: int = 10) -> DataFrame:
    """Select each month's `count` best and worst returns, breaking ties by ascending symbol.

    Spark applies the rank limit in every task before the shuffle, so no single task has to
    process a whole month, even with millions of symbols.
    """
    stacked = monthly.filter("monthly_return IS NOT NULL").selectExpr(
        "*",
        "stack(2, 'best', -monthly_return, 'worst', monthly_return) AS (side, standing)",
    )
    rank_window = Window.partitionBy("month_end", "side").orderBy("standing", "symbol")
    return (
        stacked.withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= count)
        .select("month_end", "side", "rank_no", "symbol", "monthly_return")
    )


def return_quantiles(
    returns: DataFrame,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate daily return percentiles per month, with relative rank error at most 1/`accuracy`.

    The estimates use fixed-size mergeable sketches, which avoids shuffling the returns again.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        returns.filter("daily_return IS NOT NULL")
        .groupBy(F.last_day("price_date").alias("month_end"))
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("daily_return", quantiles, accuracy).alias("estimate"),
        )
        .withColumn("percentile", F.lit(list(percentiles)))
        .selectExpr("month_end", "n", "inline(arrays_zip(percentile, estimate))")
        .select("month_end", "percentile", "n", "estimate")
    )


def _resample(daily: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Compute last `price`, `monthly_return` and `measures` per symbol and month, null in gaps."""
    measures = {"price": F.max_by("price", "price_date"), **measures}
    traded_months = daily.groupBy(
        "symbol", F.last_day("price_date").alias("month_end")
    ).agg(*[measure.alias(name) for name, measure in measures.items()])
    all_months = forward_fill_months(traded_months, "symbol").selectExpr(
        "symbol",
        "month_end",
        *[f"IF(filled, NULL, {name}) AS {name}" for name in measures],
    )
    prev_price = F.lag("price").over(Window.partitionBy("symbol").orderBy("month_end"))
    return all_months.withColumn(
        "monthly_return", simple_return(F.col("price"), prev_price)
    )
