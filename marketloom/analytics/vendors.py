"""Reconcile the two price vendors and consolidate them into a single price history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.analytics.market import symbol_date_window
from marketloom.analytics.risk import FLAT_RETURNS_TOLERANCE
from marketloom.functions.numbers import correlation, ratio, simple_return
from marketloom.schemas import BAR_COLUMNS
from marketloom.sources.feeds import BAR_PRECEDENCE, Feed, FeedTables, union_by_source

# Two prices match if they differ by at most 1/MATCH_PARTS of the Yahoo price.
MATCH_PARTS = 1000


def align_vendor_prices(raw: FeedTables) -> DataFrame:
    """Return `yahoo_price` and `tiingo_price` for each symbol and day priced by either vendor."""
    return (
        _current_per_vendor(raw, ("ingested_at", "adjusted_close"))
        .selectExpr(
            "symbol",
            "price_date",
            "yahoo.adjusted_close AS yahoo_price",
            "tiingo.adjusted_close AS tiingo_price",
        )
        .filter("yahoo_price IS NOT NULL OR tiingo_price IS NOT NULL")
    )


def reconcile(price_pairs: DataFrame) -> DataFrame:
    """Classify price pairs as matched, mismatched or single-vendor, using exact arithmetic."""
    return price_pairs.selectExpr(
        "*",
        "CAST(tiingo_price - yahoo_price AS DECIMAL(38, 6)) AS difference",
        f"""
        CASE WHEN tiingo_price IS NULL THEN 'only_yahoo'
             WHEN yahoo_price IS NULL THEN 'only_tiingo'
             WHEN {MATCH_PARTS} * abs(tiingo_price - yahoo_price) <= abs(yahoo_price) THEN 'match'
             ELSE 'mismatch'
        END AS status""",
    )


def vendor_agreement_stats(price_pairs: DataFrame) -> DataFrame:
    """Compute vendor agreement statistics per symbol, over days when both prices are positive.

    Different price levels with highly correlated returns suggest a different price adjustment
    rather than bad data.
    """
    yahoo = F.col("yahoo_price")
    tiingo = F.col("tiingo_price")
    daily = price_pairs.filter("yahoo_price > 0 AND tiingo_price > 0").select(
        "symbol",
        ratio(F.abs(tiingo - yahoo), yahoo).alias("gap"),
        simple_return(yahoo, F.lag(yahoo).over(symbol_date_window())).alias(
            "yahoo_return"
        ),
        simple_return(tiingo, F.lag(tiingo).over(symbol_date_window())).alias(
            "tiingo_return"
        ),
    )
    return daily.groupBy("symbol").agg(
        F.count("*").alias("common_days"),
        F.median("gap").alias("median_gap"),
        F.max("gap").alias("max_gap"),
        correlation("yahoo_return", "tiingo_return", FLAT_RETURNS_TOLERANCE).alias(
            "return_correlation"
        ),
    )


def consolidate(raw: FeedTables) -> DataFrame:
    """Select one whole bar per symbol and day: Yahoo's, or Tiingo's if Yahoo's price is invalid."""
    source_sql = """
        CASE WHEN yahoo.adjusted_close > 0 THEN 'yahoo'
             WHEN tiingo.adjusted_close > 0 THEN 'tiingo'
        END AS source"""
    return (
        _current_per_vendor(raw, BAR_PRECEDENCE)
        .selectExpr("*", source_sql)
        .filter("source IS NOT NULL")
        .selectExpr("*", "IF(source = 'yahoo', yahoo, tiingo) AS bar")
        .selectExpr(
            "symbol", "price_date", "source", *[f"bar.{name}" for name in BAR_COLUMNS]
        )
    )


def _current_per_vendor(raw: FeedTables, precedence: tuple[str, ...]) -> DataFrame:
    """Return each vendor's latest row per symbol and day as a struct column.

    A single aggregation both deduplicates and pivots the rows, avoiding the shuffles of a join.
    """
    struct_sql = f"struct({', '.join(precedence)})"
    agg_exprs = [
        F.expr(
            f"max({struct_sql}) FILTER (WHERE source = '{feed.source}') AS {feed.source}"
        )
        for feed in raw
    ]
    return (
        union_by_source(raw, Feed.keyed_rows)
        .groupBy("symbol", "price_date")
        .agg(*agg_exprs)
    )
