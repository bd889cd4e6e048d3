"""Streaming jobs that monitor feed quality and forecast accuracy."""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketloom.analytics.vendors import MATCH_PARTS
from marketloom.operators.dedupe import deduplicate_by_key
from marketloom.operators.keys import Lookup
from marketloom.operators.time_band import aggregate_band_join
from marketloom.reports.forecasts import MODEL_KEY, current_forecasts
from marketloom.schemas import (
    AMOUNT,
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    TIMESTAMP_NTZ,
    TEXT,
    extend,
    struct,
)
from marketloom.sources.feeds import PRICE_FEEDS, TIINGO, YAHOO, union_by_source
from marketloom.sources.layout import Layout
from marketloom.sources.tables import Table
from marketloom.streaming.running import StreamJob, SummaryJob

MATCH_TIME_TOLERANCE = datetime.timedelta(hours=12)
LATE_AFTER_DAYS = 3

# Long enough to span a holiday weekend. Must be at least one day.
SESSION_GAP_HOURS = 120

STUDY_SHARDS = 4096

_MODEL_MONTH_SCHEMA = struct(specification=TEXT, model=TEXT, month_end=DATE, n=BIGINT)


class VendorMatch(SummaryJob):
    """Reconciles the two vendors' daily closing prices ingested within twelve hours of each other.

    A stream-stream join would keep every row in executor state indefinitely and emit every pair
    for a frequently reloaded symbol. This job stores distinct quotes and only counts the pairs.
    """

    inputs = tuple(feed.raw_table for feed in PRICE_FEEDS)
    scope = ("symbol", "month_end")
    summary_schema = struct(
        symbol=TEXT,
        month_end=DATE,
        price_date=DATE,
        pairs=BIGINT,
        mismatches=BIGINT,
        max_difference=DecimalType(38, 6),
    )

    def prepare(self, *prices: DataFrame) -> DataFrame:
        all_prices = union_by_source(dict(zip(PRICE_FEEDS, prices, strict=True)))
        quotes = all_prices.select(
            "source", "symbol", "price_date", "close", "ingested_at"
        ).dropna()
        return quotes.withColumn("month_end", F.last_day("price_date"))

    def absorb(
        self, details: Table, batch: DataFrame, affected_keys: Lookup, batch_id: int
    ) -> None:
        existing_df = affected_keys.keep(details.read_around(affected_keys))
        details.append(
            batch.distinct().join(existing_df, batch.columns, "left_anti"), batch_id
        )

    def summarize(self, details: DataFrame) -> DataFrame:
        # Filter to Tiingo's keys first: it covers far fewer symbols, and the rest cannot match.
        tiingo_quotes = details.filter(F.col("source") == TIINGO.source)
        tiingo_keys = Lookup(tiingo_quotes.select(*self.scope).distinct())
        scale_factor = 10**AMOUNT.scale
        ingestion_lag = "ingested_at - CAST(price_date AS TIMESTAMP_NTZ)"
        scaled_quotes = tiingo_keys.keep(details).selectExpr(
            *YAHOO.key,
            f"source = '{YAHOO.source}' AS is_left",
            f"bigint(CAST({ingestion_lag} AS DECIMAL(18, 6)) * 1000000) AS time",
            f"bigint(close * {scale_factor}) AS value",
        )
        totals = aggregate_band_join(
            scaled_quotes, YAHOO.key, MATCH_TIME_TOLERANCE, MATCH_PARTS
        )
        max_diff = F.expr(f"CAST(max_difference AS DECIMAL(19, 0)) / {scale_factor}")
        return totals.withColumns(
            {"max_difference": max_diff, "month_end": F.last_day("price_date")}
        )


class QualityCounts(StreamJob):
    """Counts invalid and late price rows per source and ingestion date.

    Running counts are kept in Spark's state store, one entry per source and date. They increase
    monotonically, so the row with the highest count is the latest.
    """

    inputs = tuple(feed.raw_table for feed in PRICE_FEEDS)
    output_mode = "update"

    def settings(self) -> Mapping[str, str]:
        # Use few partitions: each writes a state file per batch, and this state is always small.
        return {"spark.sql.shuffle.partitions": "4"}

    def target(self) -> Table:
        schema = struct(
            source=TEXT,
            load_date=DATE,
            row_count=BIGINT,
            null_key_rows=BIGINT,
            not_positive_rows=BIGINT,
            late_rows=BIGINT,
            passed=BOOLEAN,
        )
        return self.table("daily_counts", schema)

    def prepare(self, *prices: DataFrame) -> DataFrame:
        is_late = f"datediff(ingested_at, price_date) > {LATE_AFTER_DAYS}"
        return (
            union_by_source(dict(zip(PRICE_FEEDS, prices, strict=True)))
            .filter("ingested_at IS NOT NULL")
            .groupBy("source", F.to_date("ingested_at").alias("load_date"))
            .agg(
                F.expr("count(*) AS row_count"),
                F.expr(
                    "count_if(symbol IS NULL OR price_date IS NULL) AS null_key_rows"
                ),
                F.expr("count_if(adjusted_close <= 0) AS not_positive_rows"),
                F.expr(f"count_if({is_late}) AS late_rows"),
            )
            .selectExpr("*", "null_key_rows = 0 AND not_positive_rows = 0 AS passed")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def get_latest_counts(existing_df: DataFrame) -> DataFrame:
            return deduplicate_by_key(
                existing_df.union(batch), ["source", "load_date"], ["row_count"]
            )

        self.target().merge(batch, get_latest_counts)


class FeedSessions(StreamJob):
    """Sessionizes each symbol's price rows by ingestion time, so that outages show up as gaps.

    Spark's session windows emit a session only after the watermark passes it, and from then on a
    late row cannot merge two sessions. This job merges each batch into the stored sessions instead.
    """

    inputs = (YAHOO.raw_table,)

    def target(self) -> Table:
        schema = struct(
            symbol=TEXT,
            first_ingested_at=TIMESTAMP_NTZ,
            last_ingested_at=TIMESTAMP_NTZ,
            row_count=BIGINT,
        )
        return self.table("sessions", schema, self.bucketed_by("symbol"))

    def prepare(self, prices: DataFrame) -> DataFrame:
        return prices.select("symbol", "ingested_at").dropna()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by day to reduce skew from hot symbols; a day's rows always share a session.
        daily_df = batch.groupBy("symbol", F.to_date("ingested_at").alias("day")).agg(
            F.expr("min(ingested_at) AS first_ingested_at"),
            F.expr("max(ingested_at) AS last_ingested_at"),
            F.expr("count(*) AS row_count"),
        )
        self.target().merge(
            batch,
            lambda existing_df: _merge_sessions(
                existing_df.union(daily_df.drop("day"))
            ),
            batch_id,
        )


class ForecastErrors(SummaryJob):
    """Monitors each model's monthly error across all studies as forecasts are logged or corrected.

    A study spans most months, so partial error sums are stored per shard of studies. Each batch
    recomputes its affected shards and re-aggregates all partial sums. Nothing is ever subtracted,
    so rounding error does not accumulate.
    """

    inputs = ("forecast_log",)
    scope = ("shard",)
    summary_schema = extend(
        _MODEL_MONTH_SCHEMA, shard=INT, plain=DOUBLE, absolute=DOUBLE, squared=DOUBLE
    )

    def layout(self) -> Layout:
        return self.bucketed_by("shard")

    def target(self) -> Table:
        return self.table(
            "errors", extend(_MODEL_MONTH_SCHEMA, bias=DOUBLE, mae=DOUBLE, rmse=DOUBLE)
        )

    def prepare(self, forecast_log: DataFrame) -> DataFrame:
        return forecast_log.selectExpr(
            "*", f"pmod(hash(study_id), {STUDY_SHARDS}) AS shard"
        )

    def absorb(
        self, details: Table, batch: DataFrame, affected_keys: Lookup, batch_id: int
    ) -> None:
        details.merge(
            affected_keys,
            lambda existing_df: current_forecasts(existing_df.union(batch)),
            batch_id,
        )

    def summarize(self, details: DataFrame) -> DataFrame:
        errors = details.selectExpr("*", "prediction - actual_return AS miss")
        return errors.groupBy(*MODEL_KEY, "month_end", "shard").agg(
            F.expr("count(*) AS n"),
            F.expr("sum(miss) AS plain"),
            F.expr("sum(abs(miss)) AS absolute"),
            F.expr("sum(miss * miss) AS squared"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        partial_sums = self.summary().read().groupBy(*MODEL_KEY, "month_end")
        self.target().replace(
            partial_sums.agg(
                F.expr("sum(n) AS n"),
                F.expr("sum(plain) / sum(n) AS bias"),
                F.expr("sum(absolute) / sum(n) AS mae"),
                F.expr("sqrt(sum(squared) / sum(n)) AS rmse"),
            )
        )


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge each symbol's intervals that overlap or are at most the session gap apart."""
    window = Window.partitionBy("symbol").orderBy("first_ingested_at")
    prev_max_end = F.max("last_ingested_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = F.expr(
        f"count_if(first_ingested_at - reached > INTERVAL {SESSION_GAP_HOURS} HOURS)"
    )
    return (
        intervals.withColumn("reached", prev_max_end)
        .withColumn("session", gap_count.over(window))
        .groupBy("symbol", "session")
        .agg(
            F.expr("min(first_ingested_at) AS first_ingested_at"),
            F.expr("max(last_ingested_at) AS last_ingested_at"),
            F.expr("sum(row_count) AS row_count"),
        )
    )
