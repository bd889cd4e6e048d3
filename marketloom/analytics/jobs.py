"""Analytics job entry points. Each job reads its input tables from `data_dir`.

Jobs that publish a result write it to `output_dir`, by default a new folder under
`spark.checkpoint.dir`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.analytics import (
    macro,
    market,
    risk,
    rollup,
    structure,
    vendors,
    vintages,
)
from marketloom.operators.constraints import report_absent
from marketloom.operators.neighbours import IvfConfig
from marketloom.operators.timeseries import pivot_entities
from marketloom.session import output_folder
from marketloom.sources.feeds import (
    FRED,
    PRICE_FEEDS,
    YAHOO,
    Feed,
    union_by_source,
    read_raw,
)
from marketloom.sources.inputs import deduplicate_listings, read_input
from marketloom.sources.tables import publish
from marketloom.universe import BENCHMARK, MODEL_SERIES, VOLATILITY_INDEX


def pivot_prices(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] = (BENCHMARK, VOLATILITY_INDEX),
) -> DataFrame:
    """Pivot daily prices to one column per symbol, ordered by date."""
    prices = _prices(spark, data_dir).withColumnRenamed(YAHOO.date, "full_date")
    return pivot_entities(prices, "full_date", "symbol", "price", symbols).orderBy(
        "full_date"
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns per symbol, using the volatility index's calendar to detect gaps."""
    return market.with_daily_returns(_prices(spark, data_dir))


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every symbol to month-end prices and returns, including months with no data."""
    return market.month_end_returns(_prices(spark, data_dir))


def market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each symbol's monthly return and volatility with the month-end volatility index."""
    return market.market_predictors(_prices(spark, data_dir))


def monthly_top_movers(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Rank each month's best and worst listed assets by return."""
    listings = read_input(spark, data_dir, YAHOO.listing_table)
    listed_returns = market.filter_listed_assets(
        monthly_returns(spark, data_dir), listings
    )
    return market.top_movers(listed_returns, count)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of each month's daily returns across all assets."""
    returns = daily_returns(spark, data_dir)
    return market.return_quantiles(returns.filter(F.col("symbol") != VOLATILITY_INDEX))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility per symbol and day over a rolling window of one trading month."""
    return risk.trailing_volatility(daily_returns(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery date."""
    return risk.max_drawdowns(_prices(spark, data_dir))


def market_beta(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute the beta of daily returns against the benchmark, per symbol and year."""
    return risk.yearly_betas(daily_returns(spark, data_dir), benchmark)


def star_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the market facts by source, asset type, year and quarter, with subtotals."""
    staged = union_by_source(read_raw(spark, data_dir, PRICE_FEEDS), Feed.current_rows)
    assets = deduplicate_listings(
        read_input(spark, data_dir, YAHOO.listing_table), "symbol"
    )
    return rollup.volume_rollup(staged, assets)


def vendor_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the vendors' adjusted closes per symbol and day."""
    return vendors.reconcile(
        vendors.align_vendor_prices(read_raw(spark, data_dir, PRICE_FEEDS))
    )


def vendor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure vendor agreement on price levels and returns for each symbol."""
    return vendors.vendor_agreement_stats(
        vendors.align_vendor_prices(read_raw(spark, data_dir, PRICE_FEEDS))
    )


def consolidated_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one bar per symbol and day, preferring Yahoo and falling back to Tiingo."""
    consolidated = vendors.consolidate(read_raw(spark, data_dir, PRICE_FEEDS))
    return publish(
        consolidated, f"{output_folder(spark, output_dir)}/consolidated_prices"
    )


def pivot_macro(
    spark: SparkSession, data_dir: str, series: Sequence[str] = MODEL_SERIES
) -> DataFrame:
    """Pivot values to one column per series, ordered by date, and warn about missing series."""
    values = _values(spark, data_dir).withColumnRenamed(FRED.date, "full_date")
    report_absent(values, "series_id", series)
    return pivot_entities(values, "full_date", "series_id", "value", series).orderBy(
        "full_date"
    )


def macro_monthly_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every macro series to month ends, forward-filling gaps."""
    return macro.monthly_levels(_values(spark, data_dir))


def macro_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly differences, log growth and their lags for every macro series."""
    return macro.monthly_changes(macro_monthly_filled(spark, data_dir))


def macro_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fourteen lagged macro predictors, and warn about any model series without data."""
    values = _values(spark, data_dir)
    report_absent(values, "series_id", MODEL_SERIES)
    return macro.lagged_predictors(values)


def macro_series_screen(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Screen all macro series as predictors of the benchmark's next monthly return."""
    returns = monthly_returns(spark, data_dir).filter(F.col("symbol") == benchmark)
    return macro.screen_predictors(macro_changes(spark, data_dir), returns)


def macro_vintages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each observation's revision history with validity intervals."""
    history = vintages.vintages(read_input(spark, data_dir, FRED.raw_table))
    return publish(history, f"{output_folder(spark, output_dir)}/macro_vintages")


def macro_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-release lag and revision statistics per series."""
    return vintages.revision_statistics(read_input(spark, data_dir, FRED.raw_table))


def macro_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each series' latest known value as of every month end."""
    return vintages.values_as_of_month_ends(read_input(spark, data_dir, FRED.raw_table))


def prices_with_known_macro(
    spark: SparkSession, data_dir: str, series: Sequence[str] = MODEL_SERIES
) -> DataFrame:
    """As-of join daily prices to the latest macro values ingested before each price date."""
    observations = read_input(spark, data_dir, FRED.raw_table)
    return vintages.with_as_of_values(_prices(spark, data_dir), observations, series)


def renamed_symbol_groups(
    spark: SparkSession, data_dir: str, min_days: int = 5
) -> DataFrame:
    """Group symbols that refer to the same instrument."""
    bars = YAHOO.current_rows(read_input(spark, data_dir, YAHOO.raw_table))
    return structure.group_renamed_symbols(bars, min_days)


def asset_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 5, tolerance: float = 0.0
) -> DataFrame:
    """Cluster assets by return and risk using k-means.

    Iteration stops when the fraction of assets that would change cluster is at most `tolerance`.
    """
    return structure.risk_clusters(
        market_features(spark, data_dir), clusters, tolerance
    )


def approx_similar_assets(
    spark: SparkSession, data_dir: str, peers: int = 5, probes: int = IvfConfig.probes
) -> DataFrame:
    """Find each asset's approximate nearest neighbours by similarity of monthly returns.

    Each asset is compared with `probes` IVF cells of about a thousand assets each.
    """
    monthly = monthly_returns(spark, data_dir).filter(
        F.col("symbol") != VOLATILITY_INDEX
    )
    return structure.similar_assets(monthly, peers, IvfConfig(probes))


def macro_factors(spark: SparkSession, data_dir: str, components: int = 3) -> DataFrame:
    """Extract the leading monthly factors from all macro series using PCA."""
    return structure.common_factors(macro_changes(spark, data_dir), components)


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.closing_prices(read_input(spark, data_dir, YAHOO.raw_table))


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    return FRED.current_measures(read_input(spark, data_dir, FRED.raw_table))
