"""Warehouse table definitions and storage locations."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from marketloom import schemas
from marketloom.schemas import BIGINT, BOOLEAN, DATE, TEXT
from marketloom.sources.feeds import FEEDS, Feed, FeedTables
from marketloom.sources.inputs import has_input, input_path
from marketloom.sources.layout import Layout
from marketloom.sources.tables import Table

LAYER_TABLES = {
    **{f"raw.{feed.raw_table}": schemas.INPUTS[feed.raw_table] for feed in FEEDS},
    "staging.market_prices": schemas.STAGED_PRICES,
    "curated.dim_date": schemas.DIM_DATE,
    "curated.dim_asset": schemas.DIM_ASSET,
    "curated.dim_macro_series": schemas.DIM_MACRO_SERIES,
    "curated.fact_market": schemas.FACT_MARKET,
    "curated.fact_macro": schemas.FACT_MACRO,
}

_LOAD_COUNTS_SCHEMA = schemas.struct(
    entity=TEXT,
    requests=BIGINT,
    rejected=BIGINT,
    loaded_request_id=BIGINT,
    rows_loaded=BIGINT,
)

AUXILIARY_TABLES = {
    **{
        f"quarantine.{feed.landed_table}": schemas.extend(
            schemas.INPUTS[feed.landed_table], reason=TEXT
        )
        for feed in FEEDS
    },
    "quarantine.market_prices": schemas.extend(
        schemas.RAW_PRICES, source=TEXT, copies=BIGINT, reason=TEXT
    ),
    "quarantine.fred_observations": schemas.extend(
        schemas.RAW_OBSERVATIONS, copies=BIGINT, reason=TEXT
    ),
    **{f"reports.{feed.source}_load_counts": _LOAD_COUNTS_SCHEMA for feed in FEEDS},
    "reports.deliveries": schemas.struct(
        source=TEXT,
        delivery_date=DATE,
        **dict.fromkeys(
            ("reloaded", "inserted", "updated", "deleted", "fact_rows"), BIGINT
        ),
    ),
    "reports.quality": schemas.struct(
        check_name=TEXT, observed=BIGINT, expected=BIGINT, passed=BOOLEAN
    ),
}

# A reload replaces full histories, so tables are bucketed by symbol or series. Each daily batch
# touches nearly every bucket, so several batches are compacted in a single rewrite.
_reloadable_layout = partial(Layout, patches=16, compression="zstd")
_SYMBOL_LAYOUT = _reloadable_layout(bucket_by="symbol", on_merge=True)
_LAYOUTS = {
    **{
        f"raw.{feed.raw_table}": _reloadable_layout(
            bucket_by=feed.entity, on_merge=True
        )
        for feed in FEEDS
    },
    "staging.market_prices": _SYMBOL_LAYOUT,
    "quarantine.market_prices": _SYMBOL_LAYOUT,
    "quarantine.fred_observations": _reloadable_layout(
        bucket_by="series_id", on_merge=True
    ),
    "curated.fact_market": _reloadable_layout(
        "source", "asset_key", ("asset_key", "date_key"), on_merge=True
    ),
    "curated.fact_macro": _reloadable_layout(
        None, "macro_series_key", ("macro_series_key", "date_key"), on_merge=True
    ),
}


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables, each stored at `<root>/<layer>/<table>`.

    `buckets` is the initial bucket count for a table; the count then scales with table size.
    """

    spark: SparkSession
    root: str
    buckets: int | None = None
    writer: str | None = None

    def table(self, name: str) -> Table:
        """The table with a name such as 'curated.fact_market'."""
        layout = _LAYOUTS.get(name, Layout())
        return Table(
            self.spark,
            f"{self.root}/{name.replace('.', '/')}",
            {**LAYER_TABLES, **AUXILIARY_TABLES}[name],
            replace(layout, buckets=self.buckets or layout.buckets),
            self.writer,
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return self.table(name).exists()

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def read_raw(self, feeds: Iterable[Feed]) -> FeedTables:
        """Read the current version of each feed's raw table."""
        return {feed: self.read(f"raw.{feed.raw_table}") for feed in feeds}

    def create_raw(self, feed: Feed, data_dir: str | None = None) -> Table:
        """Create a feed's raw table if it does not exist.

        If `data_dir` contains earlier loads of the feed, the new table references those files
        without copying them.
        """
        table = self.table(f"raw.{feed.raw_table}")
        if data_dir and has_input(self.spark, data_dir, feed.raw_table):
            return table.create(input_path(data_dir, feed.raw_table))
        return table.create()

    def create(self, data_dir: str | None = None) -> Warehouse:
        """Create any of the nine layer tables that do not exist."""
        for feed in FEEDS:
            self.create_raw(feed, data_dir)
        for name in LAYER_TABLES:
            self.table(name).create()
        return self

    def register_views(self) -> None:
        """Let SQL read the current layer tables under names such as `curated.fact_market`."""
        for name in LAYER_TABLES:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.partition('.')[0]}")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {name} AS {self.table(name).as_sql()}"
            )

    def control_totals(self) -> DataFrame:
        """Return each layer table's row count and the exact sum of its prices or values."""

        def compute_totals(name: str) -> DataFrame:
            df = self.read(name)
            measure = next(
                (feed.measure for feed in FEEDS if feed.measure in df.columns), "NULL"
            )
            return df.selectExpr(
                f"'{name}' AS table_name",
                "count(*) AS row_count",
                f"sum(CAST({measure} AS DECIMAL(38, 6))) AS value_sum",
            )

        return reduce(DataFrame.union, map(compute_totals, LAYER_TABLES))
