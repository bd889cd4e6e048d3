"""Load the market and macro star schemas, and read their facts with natural keys restored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.dates import date_key
from marketloom.operators.constraints import require_valid_keys
from marketloom.operators.dedupe import Deduplicator
from marketloom.plans.dimensions import (
    ASSETS,
    SERIES,
    DimensionSpec,
    add_dates,
    add_members,
    macro_dates,
)
from marketloom.plans.warehouse import Warehouse
from marketloom.session import run_in_parallel
from marketloom.sources.feeds import FRED, YAHOO

MARKET_KEY = ("date_key", "asset_key", "source")
MACRO_KEY = ("date_key", "macro_series_key")


def with_surrogate_keys(
    current_rows: DataFrame, date_col: str, dimension: DimensionSpec, members: DataFrame
) -> DataFrame:
    """Add `date_key` and the dimension's surrogate key, dropping rows with no matching member.

    The dimension grows with the data, so there is no broadcast hint: Spark broadcasts it only
    while it is small. Current rows have no hot keys, so a shuffle join is not skewed.
    """
    keys = members.select(dimension.natural_key, dimension.surrogate_key)
    return current_rows.join(keys, dimension.natural_key).withColumn(
        "date_key", date_key(date_col)
    )


def load_market_star(
    warehouse: Warehouse,
    staged: DataFrame,
    listings: DataFrame,
    dates: DataFrame | None = None,
) -> None:
    """Extend the date and asset dimensions, then rebuild the price facts from staged prices.

    If `staged` is not a stored table, pass `dates` from a cheaper source to avoid recomputing it.
    """
    if dates is None:
        dates = staged.selectExpr("price_date AS full_date")
    fact_table = warehouse.table("curated.fact_market").create()
    dim_date, dim_asset = run_in_parallel(
        warehouse.spark,
        lambda: add_dates(warehouse, dates),
        lambda: add_members(warehouse, ASSETS, listings),
    )
    foreign_keys = {"date_key": dim_date, "asset_key": dim_asset}
    fact_table.replace(
        with_surrogate_keys(staged, "price_date", ASSETS, dim_asset),
        check=lambda uncommitted: require_valid_keys(
            uncommitted, MARKET_KEY, foreign_keys
        ),
    )


def load_macro_star(
    warehouse: Warehouse, observations: DataFrame, listings: DataFrame
) -> None:
    """Extend the date and series dimensions, then rebuild the macro facts from raw observations.

    Macro data has a single vendor and skips staging, so unusable rows are quarantined here.
    """
    fact_table = warehouse.table("curated.fact_macro").create()
    quarantine_table = warehouse.table("quarantine.fred_observations")

    def load_facts(current_rows: DataFrame) -> None:
        dim_date, dim_series = run_in_parallel(
            warehouse.spark,
            lambda: add_dates(warehouse, macro_dates(observations)),
            lambda: add_members(warehouse, SERIES, listings),
        )
        foreign_keys = {"date_key": dim_date, "macro_series_key": dim_series}
        fact_table.replace(
            with_surrogate_keys(current_rows, FRED.date, SERIES, dim_series),
            check=lambda uncommitted: require_valid_keys(
                uncommitted, MACRO_KEY, foreign_keys
            ),
        )

    with Deduplicator(observations, FRED.key, FRED.precedence) as deduplicator:
        _, commit_quarantine = run_in_parallel(
            warehouse.spark,
            lambda: load_facts(deduplicator.kept()),
            lambda: quarantine_table.prepare(deduplicator.set_aside()),
        )
    commit_quarantine()


def read_market_history(
    warehouse: Warehouse,
    source: str = YAHOO.source,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return one vendor's daily adjusted closes, optionally filtered to `symbols`."""
    dim_asset = warehouse.read(ASSETS.table)
    facts = warehouse.table("curated.fact_market").read_partition(source)
    if symbols is not None:
        dim_asset = dim_asset.filter(F.col("symbol").isin(list(symbols)))
        # Collect these few keys as literals so predicate pushdown skips other assets' row groups.
        asset_keys = [key for (key,) in dim_asset.select("asset_key").collect()]
        facts = facts.filter(F.col("asset_key").isin(asset_keys))
    dated_facts = _join_date_dimension(warehouse, facts)
    return dated_facts.join(dim_asset, "asset_key").select(
        "full_date", "symbol", "source", "adjusted_close"
    )


def read_macro_history(warehouse: Warehouse) -> DataFrame:
    """Return every macro fact with its date and series ID."""
    return (
        _join_date_dimension(warehouse, warehouse.read("curated.fact_macro"))
        .join(warehouse.read(SERIES.table), "macro_series_key")
        .select("full_date", "series_id", "value")
    )


def yearly_totals(warehouse: Warehouse) -> DataFrame:
    """Return the fact count, distinct member count and exact measure sum per source and year."""
    market = _join_date_dimension(
        warehouse, warehouse.read("curated.fact_market")
    ).selectExpr("source", "year", "asset_key AS member", "adjusted_close AS value")
    macro = _join_date_dimension(
        warehouse, warehouse.read("curated.fact_macro")
    ).selectExpr(
        f"'{FRED.source}' AS source", "year", "macro_series_key AS member", "value"
    )
    return (
        market.union(macro)
        .groupBy("source", "year")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT member) AS key_count"),
            F.expr("sum(CAST(value AS DECIMAL(38, 6))) AS value_sum"),
        )
    )


def _join_date_dimension(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Join facts to the date dimension, which is safe to broadcast with at most one row per day."""
    return facts.join(F.broadcast(warehouse.read("curated.dim_date")), "date_key")
