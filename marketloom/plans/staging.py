"""Stage both vendors' raw prices in a common schema, with one row per source, symbol and date."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame

from marketloom.operators.constraints import (
    ConstraintError,
    KeyAudit,
    audit_keys,
    require_audit_passed,
)
from marketloom.operators.dedupe import Deduplicator, set_aside
from marketloom.plans.warehouse import Warehouse
from marketloom.session import run_in_parallel
from marketloom.sources.feeds import BAR_PRECEDENCE, Feed, FeedTables, union_by_source

STAGING_KEY = ("source", "symbol", "price_date")


def staged_prices(raw: FeedTables) -> DataFrame:
    """Return each vendor's current bars, tagged by source. Neither vendor takes precedence."""
    return union_by_source(raw, Feed.current_rows).drop("ingested_at")


def quarantined_prices(raw: FeedTables) -> DataFrame:
    """Return raw rows excluded from staging: those with null keys and superseded duplicates."""
    return set_aside(union_by_source(raw), STAGING_KEY, BAR_PRECEDENCE)


def try_overwrite_staging(warehouse: Warehouse, batch: DataFrame) -> KeyAudit:
    """Overwrite staging only if the batch's keys are non-null and unique; return the key audit."""
    audits = []

    def validate_keys(uncommitted: DataFrame) -> None:
        audits.append(audit_keys(uncommitted, STAGING_KEY))
        require_audit_passed(audits[0])

    with suppress(ConstraintError):
        warehouse.table("staging.market_prices").create().replace(batch, validate_keys)
    return audits[0]


def load_staging(warehouse: Warehouse, raw: FeedTables) -> None:
    """Fully rebuild staging, quarantining rows with null keys and superseded duplicates."""
    quarantine_table = warehouse.table("quarantine.market_prices")
    with Deduplicator(
        union_by_source(raw), STAGING_KEY, BAR_PRECEDENCE
    ) as deduplicator:
        _, commit_quarantine = run_in_parallel(
            warehouse.spark,
            lambda: require_audit_passed(
                try_overwrite_staging(warehouse, deduplicator.kept())
            ),
            lambda: quarantine_table.prepare(deduplicator.set_aside()),
        )
    commit_quarantine()
