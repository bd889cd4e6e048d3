"""Risk measures per symbol, from daily prices and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.analytics.market import symbol_date_window, to_monthly_scale
from marketloom.functions.numbers import correlation, simple_return
from marketloom.universe import BENCHMARK, TRADING_DAYS_PER_MONTH

# Returns with a standard deviation below this threshold are treated as constant.
FLAT_RETURNS_TOLERANCE = 1e-12


def trailing_volatility(
    returns: DataFrame, days: int = TRADING_DAYS_PER_MONTH
) -> DataFrame:
    """Compute rolling volatility over each symbol's last `days` rows, scaled to monthly."""
    trailing_window = symbol_date_window().rowsBetween(1 - days, Window.currentRow)
    return returns.select(
        "symbol",
        "price_date",
        F.count("daily_return").over(trailing_window).alias("n_returns"),
        to_monthly_scale(F.stddev_samp("daily_return").over(trailing_window)).alias(
            "volatility"
        ),
    )


def max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates.

    Non-positive prices are excluded because they are data errors rather than losses.
    """
    running_window = symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    drawdown = simple_return(F.col("price"), F.col("peak")).alias("drawdown")
    trough = F.min(F.struct(drawdown, "price_date", "peak")).over(
        Window.partitionBy("symbol")
    )
    daily = (
        prices.filter("price > 0")
        .withColumn("peak", F.max("price").over(running_window))
        .withColumn("worst", trough)
    )
    min_date_sql = (
        "min(price_date) FILTER (WHERE worst.drawdown < 0 AND {}) AS {}".format
    )
    return daily.groupBy("symbol").agg(
        F.expr("min(worst.drawdown) AS max_drawdown"),
        F.expr(min_date_sql("price = worst.peak", "peak_date")),
        F.expr(min_date_sql("price_date = worst.price_date", "trough_date")),
        F.expr(
            min_date_sql(
                "price_date > worst.price_date AND price >= worst.peak", "recovery_date"
            )
        ),
    )


def yearly_betas(
    returns: DataFrame, benchmark: str = BENCHMARK, min_days: int = 20
) -> DataFrame:
    """Fit an OLS regression of daily returns on benchmark returns, per symbol and year."""
    valid_returns = returns.filter("daily_return IS NOT NULL")
    market_returns = valid_returns.filter(F.col("symbol") == benchmark).selectExpr(
        "price_date", "daily_return AS market_return"
    )
    beta = F.when(
        F.stddev_samp("market_return") >= FLAT_RETURNS_TOLERANCE,
        F.covar_samp("daily_return", "market_return") / F.var_samp("market_return"),
    )
    return (
        valid_returns.join(F.broadcast(market_returns), "price_date")
        .groupBy("symbol", F.year("price_date").alias("year"))
        .agg(
            F.count("*").alias("n"),
            beta.alias("beta"),
            (F.avg("daily_return") - beta * F.avg("market_return")).alias("alpha"),
            correlation("daily_return", "market_return", FLAT_RETURNS_TOLERANCE).alias(
                "correlation"
            ),
        )
        .filter(F.col("n") >= min_days)
    )
