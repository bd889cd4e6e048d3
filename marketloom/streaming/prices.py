"""Streaming jobs that maintain price tables, handling duplicate and corrected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketloom import schemas
from marketloom.functions.dates import date_key
from marketloom.operators.dedupe import deduplicate_by_key
from marketloom.operators.keys import Lookup
from marketloom.plans.dimensions import ASSETS, add_members
from marketloom.plans.stars import MARKET_KEY
from marketloom.plans.warehouse import Warehouse
from marketloom.schemas import AMOUNT, BIGINT, DATE, PRICE_COLUMNS, TIMESTAMP_NTZ, TEXT
from marketloom.session import run_in_parallel
from marketloom.sources.feeds import BAR_PRECEDENCE, PRICE_FEEDS, YAHOO, union_by_source
from marketloom.sources.layout import Layout
from marketloom.sources.tables import Table
from marketloom.streaming.running import StreamJob, SummaryJob


class FactUpsert(StreamJob):
    """Upserts both vendors' prices into a fact table. An older row never overwrites a newer one.

    The table is partitioned by month, so a daily load rewrites one partition regardless of how
    much history is stored.
    """

    inputs = tuple(feed.raw_table for feed in PRICE_FEEDS)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        listings: DataFrame,
        buckets: int | None = None,
    ):
        super().__init__(spark, root, buckets)
        assets = add_members(Warehouse(spark, root), ASSETS, listings)
        self._asset_keys = Lookup(assets.select("symbol", "asset_key"))

    def target(self) -> Table:
        schema = schemas.extend(schemas.FACT_MARKET, ingested_at=TIMESTAMP_NTZ)
        layout = Layout(
            "date_key DIV 100", "asset_key", ("asset_key",), self.buckets or 1
        )
        return self.table("fact_market", schema, layout)

    def quarantine(self) -> Table:
        """Return the table of rejected rows and their rejection reasons."""
        schema = schemas.extend(schemas.RAW_PRICES, source=TEXT, reason=TEXT)
        return self.table("quarantine", schema)

    def prepare(self, *prices: DataFrame) -> DataFrame:
        return union_by_source(dict(zip(PRICE_FEEDS, prices, strict=True)))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        rejection_reason_sql = """
            CASE WHEN symbol IS NULL OR price_date IS NULL THEN 'missing key'
                 WHEN asset_key IS NULL THEN 'unlisted symbol'
            END"""
        enriched_df = self._asset_keys.join(batch, ["symbol"], "left").withColumns(
            {"date_key": date_key("price_date"), "reason": F.expr(rejection_reason_sql)}
        )
        fact_table = self.target()
        valid_df = enriched_df.filter("reason IS NULL").select(fact_table.schema.names)

        def upsert_latest(existing_df: DataFrame) -> DataFrame:
            return deduplicate_by_key(
                existing_df.union(valid_df), MARKET_KEY, BAR_PRECEDENCE
            )

        run_in_parallel(
            self.spark,
            lambda: fact_table.merge(valid_df, upsert_latest, batch_id),
            lambda: self.quarantine().append(
                enriched_df.filter("reason IS NOT NULL"), batch_id
            ),
        )


class MonthlyBars(SummaryJob):
    """Maintains monthly OHLCV bars per symbol, ignoring nulls independently in each column.

    Daily rows are retained because a monthly high or low must be recomputed after a correction.
    """

    inputs = (YAHOO.raw_table,)
    scope = ("symbol", "month_end")
    summary_schema = schemas.struct(
        symbol=TEXT,
        month_end=DATE,
        trading_days=BIGINT,
        **dict.fromkeys(PRICE_COLUMNS, AMOUNT),
        volume=DecimalType(38, 0),
    )

    def prepare(self, prices: DataFrame) -> DataFrame:
        return YAHOO.keyed_rows(prices).withColumn(
            "month_end", F.last_day("price_date")
        )

    def absorb(
        self, details: Table, batch: DataFrame, batch_keys: Lookup, batch_id: int
    ) -> None:
        def upsert_latest(existing_df: DataFrame) -> DataFrame:
            return deduplicate_by_key(
                existing_df.union(batch), [*YAHOO.key, "month_end"], BAR_PRECEDENCE
            )

        details.merge(batch_keys, upsert_latest, batch_id)

    def summarize(self, details: DataFrame) -> DataFrame:
        first_or_last_sql = (
            "{0}({1}, price_date) FILTER (WHERE {1} IS NOT NULL) AS {1}".format
        )
        return details.groupBy("symbol", "month_end").agg(
            F.expr("count(*) AS trading_days"),
            F.expr(first_or_last_sql("min_by", "open")),
            F.expr("max(high) AS high"),
            F.expr("min(low) AS low"),
            F.expr(first_or_last_sql("max_by", "close")),
            F.expr(first_or_last_sql("max_by", "adjusted_close")),
            F.expr("sum(CAST(volume AS DECIMAL(38, 0))) AS volume"),
        )
