"""Entry points for data quality checks and monitoring. Each reads input tables from `data_dir`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketloom.analytics.market import closing_prices, with_daily_returns
from marketloom.quality import anomalies, coverage, integrity, monitoring
from marketloom.sources.feeds import (
    FRED,
    PRICE_FEEDS,
    YAHOO,
    Feed,
    union_by_source,
    read_raw,
)
from marketloom.sources.inputs import read_input


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every raw column and mark key columns that contain nulls as failed."""
    return union_by_source(read_raw(spark, data_dir), integrity.null_counts).drop(
        "source"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate raw keys, distinguishing identical values from conflicting versions."""
    return union_by_source(read_raw(spark, data_dir), integrity.repeated_keys)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the symbols and series excluded from the fact tables because they have no listing."""
    return _check_against_listings(spark, data_dir, integrity.unlisted_entities)


def load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, new keys and ingestion delay per source and load date."""
    return union_by_source(read_raw(spark, data_dir), monitoring.daily_loads)


def freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each listed symbol and series lags behind its source's latest date."""
    return _check_against_listings(spark, data_dir, monitoring.freshness)


def row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and fact row counts per load so that every dropped row is accounted for."""
    return _check_against_listings(spark, data_dir, monitoring.row_fates)


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct entities and keys per source and year to measure duplication."""
    return union_by_source(read_raw(spark, data_dir), monitoring.yearly_profile)


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbols that account for roughly 1% or more of the rows in a raw price table."""
    return union_by_source(
        read_raw(spark, data_dir, PRICE_FEEDS), monitoring.heavy_entities
    )


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing trading days between each symbol's first and last price."""
    raw = read_input(spark, data_dir, YAHOO.raw_table)
    return coverage.find_missing_trading_days(closing_prices(raw))


def macro_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each listed series has a value for every period expected at its frequency."""
    observations = FRED.current_measures(read_input(spark, data_dir, FRED.raw_table))
    return coverage.series_coverage(
        observations, read_input(spark, data_dir, FRED.listing_table)
    )


def bar_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current OHLCV bars that are incomplete or internally inconsistent."""
    raw_tables = read_raw(spark, data_dir, PRICE_FEEDS)
    return union_by_source(
        raw_tables,
        lambda feed, raw: anomalies.find_invalid_bars(feed.current_rows(raw)),
    )


def stale_price_runs(
    spark: SparkSession, data_dir: str, min_length: int = 5
) -> DataFrame:
    """Find runs of consecutive identical prices from each vendor."""
    raw_tables = read_raw(spark, data_dir, PRICE_FEEDS)
    return union_by_source(
        raw_tables,
        lambda _, raw: anomalies.find_stale_prices(closing_prices(raw), min_length),
    )


def return_outliers(
    spark: SparkSession, data_dir: str, limit: float = 10.0
) -> DataFrame:
    """Flag outliers in each symbol's daily returns that may indicate an incorrect price."""
    prices = closing_prices(read_input(spark, data_dir, YAHOO.raw_table))
    return anomalies.find_return_outliers(with_daily_returns(prices), limit)


def adjustment_events(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Detect adjustment factor jumps caused by splits, dividends or mismatches between loads."""
    raw = read_input(spark, data_dir, YAHOO.raw_table)
    return anomalies.find_adjustment_jumps(
        YAHOO.current_rows(raw, through="close"), tolerance
    )


def _check_against_listings(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[Feed, DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    return union_by_source(
        read_raw(spark, data_dir),
        lambda feed, raw: check(
            feed, raw, read_input(spark, data_dir, feed.listing_table)
        ),
    )
