"""Definitions of the three vendor feeds, with a common interface so jobs can process any feed."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators.dedupe import deduplicate_by_key
from marketloom.schemas import BAR_COLUMNS
from marketloom.sources.inputs import read_input
from marketloom.sources.responses import decode_fred, decode_tiingo, decode_yahoo

# Deduplication keeps the latest load. Value columns only break ties, to make it deterministic.
BAR_PRECEDENCE = (
    "ingested_at",
    "adjusted_close",
    "close",
    "open",
    "high",
    "low",
    "volume",
)
REQUEST_PRECEDENCE = ("requested_at", "request_id")


@dataclass(frozen=True)
class Feed:
    """A vendor's input tables, and the roles of the columns in its raw table."""

    source: str
    landed_table: str
    raw_table: str
    decode: Callable[[DataFrame], DataFrame]
    payload: str = "body"
    listing_table: str = "asset_listings"
    entity: str = "symbol"
    date: str = "price_date"
    measure: str = "adjusted_close"
    content: tuple[str, ...] = BAR_COLUMNS
    precedence: tuple[str, ...] = BAR_PRECEDENCE

    @property
    def key(self) -> list[str]:
        """The natural key columns that identify a record across loads."""
        return [self.entity, self.date]

    def current_rows(self, raw: DataFrame, through: str | None = None) -> DataFrame:
        """Deduplicate to the latest row for each non-null key.

        The result has at most one row per entity and calendar day, regardless of reloads. This
        bounds the size of downstream per-entity windows and groups.

        If `through` is set, only the key and the precedence columns up to and including it are
        selected. Lower-precedence columns cannot affect their values, so pruning them saves I/O
        and shuffle.
        """
        precedence = self.precedence
        if through:
            precedence = precedence[: precedence.index(through) + 1]
            raw = raw.select(*self.key, *precedence)
        return deduplicate_by_key(self.keyed_rows(raw), self.key, precedence)

    def current_measures(self, raw: DataFrame) -> DataFrame:
        """Return the key and measure of each key's latest row, dropping null measures."""
        latest_df = self.current_rows(raw, through=self.measure)
        return latest_df.filter(f"{self.measure} IS NOT NULL").drop("ingested_at")

    def keyed_rows(self, raw: DataFrame) -> DataFrame:
        """Filter out rows with a null entity or date."""
        return raw.filter(f"{self.entity} IS NOT NULL AND {self.date} IS NOT NULL")


YAHOO = Feed("yahoo", "yahoo_downloads", "yahoo_prices", decode_yahoo, payload="bars")
TIINGO = Feed("tiingo", "tiingo_payloads", "tiingo_prices", decode_tiingo)
FRED = Feed(
    "fred",
    "fred_payloads",
    "fred_observations",
    decode_fred,
    listing_table="series_listings",
    entity="series_id",
    date="observation_date",
    measure="value",
    content=("value",),
    precedence=("ingested_at", "value"),
)

PRICE_FEEDS = (YAHOO, TIINGO)
FEEDS = (YAHOO, TIINGO, FRED)

FeedTables = Mapping[Feed, DataFrame]


def read_raw(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> FeedTables:
    """Read each feed's raw table from `data_dir`."""
    return {feed: read_input(spark, data_dir, feed.raw_table) for feed in feeds}


def union_by_source(
    tables: FeedTables,
    transform: Callable[[Feed, DataFrame], DataFrame] = lambda feed, df: df,
) -> DataFrame:
    """Transform each feed's table and union the results, with the feed's name in `source`."""
    tagged_dfs = (
        transform(feed, df).select(F.lit(feed.source).alias("source"), "*")
        for feed, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)
