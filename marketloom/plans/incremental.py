"""Incremental loads, and previews of what a load would change."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.analytics.market import closing_prices, month_end_returns
from marketloom.operators.dedupe import deduplicate_by_key
from marketloom.operators.keys import Lookup
from marketloom.plans.ingest import (
    decode_once,
    good_responses,
    latest_responses,
    raw_rows,
)
from marketloom.schemas import AMOUNT, DATE, DOUBLE, TIMESTAMP_NTZ, TEXT, struct
from marketloom.session import materialize
from marketloom.sources.feeds import FRED, Feed
from marketloom.sources.layout import Layout
from marketloom.sources.tables import Table

MONTHLY_RETURNS_SCHEMA = struct(
    symbol=TEXT, month_end=DATE, price_date=DATE, price=AMOUNT, monthly_return=DOUBLE
)
_CHANGES_SCHEMA = struct(
    symbol=TEXT, month_end=DATE, action=TEXT, price=AMOUNT, monthly_return=DOUBLE
)

_MONTH_KEY = ["symbol", "month_end"]


def upsert(target: Table, feed: Feed, decoded: DataFrame) -> DataFrame:
    """Upsert all valid responses into a table with one row per key. Nothing is deleted.

    An existing row is updated only if the incoming row differs and is at least as recent, so the
    merge is idempotent. Returns the rows written, with `action` set to 'insert' or 'update'.
    """
    incoming = raw_rows(feed, good_responses(feed, decoded))
    deduplicated = deduplicate_by_key(
        incoming, feed.key, ["ingested_at", "request_id", "position"]
    )
    content_sql = f"struct({', '.join(feed.content)})"
    existing = target.read_around(incoming).selectExpr(
        *feed.key, f"{content_sql} AS stored_content", "ingested_at AS stored_at"
    )
    action_sql = f"""
        CASE WHEN stored_content IS NULL THEN 'insert'
             WHEN stored_at > ingested_at THEN NULL
             WHEN NOT stored_content <=> {content_sql} THEN 'update'
        END AS action"""
    compared = deduplicated.join(existing, feed.key, "left").selectExpr(
        *target.schema.names, action_sql
    )
    changes = materialize(compared.filter("action IS NOT NULL"))
    target.replace_keys(Lookup(changes.select(feed.key)), changes)
    return changes


def preview_macro_reload(observations: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the observations that loading these responses would add, revise or remove."""
    latest = latest_responses(FRED, decode_once(FRED, responses))

    def select_current_values(df: DataFrame, side: str) -> DataFrame:
        current = FRED.current_rows(df.select(observations.columns))
        return current.selectExpr(
            *FRED.key, f"value AS {side}_value", f"true AS in_{side}"
        )

    old = select_current_values(
        Lookup(latest.select(FRED.entity)).keep(observations), "old"
    )
    new = select_current_values(raw_rows(FRED, latest), "new")
    change_type_sql = """
        CASE WHEN in_old IS NULL THEN 'added'
             WHEN in_new IS NULL THEN 'removed'
             WHEN NOT old_value <=> new_value THEN 'revised'
        END AS change_type"""
    return (
        old.join(new, FRED.key, "full")
        .selectExpr(*FRED.key, change_type_sql, "old_value", "new_value")
        .filter("change_type IS NOT NULL")
    )


def update_monthly_returns(root: str, raw: DataFrame, lookback_days: int) -> DataFrame:
    """Incrementally update the monthly returns under `root` and publish the changed rows.

    Daily prices are re-aggregated only for months with rows ingested since the previous update,
    and only changed months are rewritten. On the first run, the table is initialized from rows
    ingested before the last `lookback_days`.

    Each update's changes are written to `<root>/changes/<latest ingestion time>` before they are
    applied. They are never overwritten, so a rerun returns the same changes.
    """
    spark = raw.sparkSession
    layout = Layout.monthly("month_end", "symbol")
    returns_table = Table(
        spark, f"{root}/monthly_returns", MONTHLY_RETURNS_SCHEMA, layout
    )
    watermark_table = Table(
        spark, f"{root}/progress", struct(ingested_at=TIMESTAMP_NTZ)
    )
    max_ingested_at = materialize(raw.selectExpr("max(ingested_at) AS ingested_at"))
    if not watermark_table.exists():
        initial_watermark_sql = (
            f"ingested_at - INTERVAL {lookback_days} DAYS AS ingested_at"
        )
        watermark_table.replace(max_ingested_at.selectExpr(initial_watermark_sql))
    (watermark,) = watermark_table.read().selectExpr("string(ingested_at)").first()
    (new_watermark,) = max_ingested_at.selectExpr("string(ingested_at)").first()
    is_newer = F.isnotnull("ingested_at")
    if watermark:
        is_newer &= F.col("ingested_at") > F.lit(watermark).cast(TIMESTAMP_NTZ)
    if not returns_table.exists():
        returns_table.replace(month_end_returns(closing_prices(raw.filter(~is_newer))))

    changes_table = Table(
        spark,
        f"{root}/changes/{re.sub('[ :]', '-', new_watermark or 'undated')}",
        _CHANGES_SCHEMA,
    )
    if watermark != new_watermark:
        changed_months = materialize(
            _find_changed_months(returns_table.read(), raw, is_newer)
        )
        if not changes_table.exists():
            changes_table.replace(changed_months.filter("action IS NOT NULL"))
        upserts = changed_months.filter("action IS DISTINCT FROM 'delete'")
        returns_table.replace_keys(Lookup(changed_months.select(_MONTH_KEY)), upserts)
        watermark_table.replace(max_ingested_at)
    return changes_table.create().read()


def _find_changed_months(
    old_returns: DataFrame, raw: DataFrame, is_newer: Column
) -> DataFrame:
    """Return the months changed by newer loads. `action` is null if only `price_date` changed.

    Months are compared on the exact current and previous prices rather than the computed return.
    """
    with_month = raw.withColumn("month_end", F.last_day("price_date"))
    affected_months = Lookup(with_month.filter(is_newer).select(_MONTH_KEY).distinct())
    start_date = affected_months.entries.selectExpr(
        "trunc(min(month_end), 'MM')"
    ).scalar()
    recomputed = closing_prices(
        affected_months.keep(with_month.filter(F.col("price_date") >= start_date))
    )
    # A symbol with no older rows has had its history replaced, so drop all its existing months.
    retained_symbols = raw.filter(~is_newer).select("symbol").distinct()
    retained = affected_months.drop(old_returns.filter("price IS NOT NULL")).join(
        retained_symbols, "symbol", "left_semi"
    )
    new_returns = month_end_returns(
        retained.select(recomputed.columns).union(recomputed)
    )

    previous_price = F.lag("price").over(
        Window.partitionBy("symbol").orderBy("month_end")
    )
    prices = F.struct("price", previous_price.alias("previous"))
    action_sql = """
        CASE WHEN old_prices IS NULL THEN 'insert'
             WHEN new_prices IS NULL THEN 'delete'
             WHEN NOT old_prices <=> new_prices THEN 'update'
        END"""
    return (
        old_returns.select(
            *_MONTH_KEY,
            prices.alias("old_prices"),
            F.col("price_date").alias("old_date"),
        )
        .join(new_returns.withColumn("new_prices", prices), _MONTH_KEY, "full")
        .withColumn("action", F.expr(action_sql))
        .filter("action IS NOT NULL OR NOT old_date <=> price_date")
        .select(*MONTHLY_RETURNS_SCHEMA.names, "action")
    )
