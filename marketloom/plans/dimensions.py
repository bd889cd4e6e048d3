"""Date, asset and macro series dimensions. All are append-only, so existing fact keys stay valid."""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.dates import date_key
from marketloom.operators.constraints import require_not_null
from marketloom.operators.ranking import add_global_row_number
from marketloom.plans.warehouse import Warehouse
from marketloom.session import run_in_parallel
from marketloom.sources.feeds import FeedTables, union_by_source
from marketloom.sources.inputs import deduplicate_listings

# Both star schemas append to the date dimension and may be loaded concurrently.
_date_dimension_lock = threading.Lock()


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension whose members come from a manually maintained listing table."""

    table: str
    listing_table: str
    natural_key: str
    surrogate_key: str
    required: tuple[str, ...]


ASSETS = DimensionSpec(
    "curated.dim_asset", "asset_listings", "symbol", "asset_key", ("symbol",)
)
SERIES = DimensionSpec(
    "curated.dim_macro_series",
    "series_listings",
    "series_id",
    "macro_series_key",
    ("series_id", "series_name", "category", "frequency"),
)


def market_dates(raw: FeedTables) -> DataFrame:
    """Return the dates that reach staging, read directly from raw prices as a `full_date` per row."""
    keyed = union_by_source(raw, lambda feed, df: feed.keyed_rows(df))
    return keyed.selectExpr("price_date AS full_date")


def macro_dates(observations: DataFrame) -> DataFrame:
    """Return the `full_date` of each raw observation, across all series."""
    return observations.selectExpr("observation_date AS full_date")


def build_date_rows(dates: DataFrame) -> DataFrame:
    """Build a date dimension row for each distinct `full_date`, without filling calendar gaps."""
    return (
        dates.dropna()
        .distinct()
        .select(
            date_key("full_date").alias("date_key"),
            "full_date",
            F.year("full_date").alias("year"),
            F.month("full_date").alias("month"),
            F.dayofmonth("full_date").alias("day"),
            F.quarter("full_date").alias("quarter"),
        )
    )


def add_dates(warehouse: Warehouse, dates: DataFrame) -> DataFrame:
    """Insert missing dates into the date dimension and return the updated dimension."""
    table = warehouse.table("curated.dim_date")
    with _date_dimension_lock:
        return table.insert_absent(build_date_rows(dates), "date_key").read()


def add_members(
    warehouse: Warehouse, dimension: DimensionSpec, listings: DataFrame
) -> DataFrame:
    """Insert new members from `listings` and return the updated dimension.

    Surrogate keys are assigned sequentially in listing order, so full and incremental loads
    produce the same keys. Later listings for an existing member are ignored.
    """
    table = warehouse.table(dimension.table).create()
    existing = table.read()
    new_members = deduplicate_listings(listings, dimension.natural_key).join(
        existing, dimension.natural_key, "left_anti"
    )
    numbered, _ = run_in_parallel(
        warehouse.spark,
        lambda: add_global_row_number(
            new_members, ["listing_id", dimension.natural_key]
        ),
        lambda: require_not_null(new_members, dimension.required),
    )
    max_key = F.coalesce(
        existing.agg(F.max(dimension.surrogate_key)).scalar(), F.lit(0)
    )
    keyed = numbered.withColumn(dimension.surrogate_key, max_key + F.col("row_no"))
    return table.append(keyed).read()
