"""Ingest landed vendor responses into the raw layer.

Each response contains an entity's full history, including revisions. The latest valid response
therefore replaces all stored rows for its symbol or series, even if it is empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators.dedupe import deduplicate_by_key
from marketloom.operators.keys import Lookup
from marketloom.plans.warehouse import Warehouse
from marketloom.session import run_in_parallel, materialize, spread
from marketloom.sources.feeds import REQUEST_PRECEDENCE, Feed


def decode_once(feed: Feed, responses: DataFrame) -> DataFrame:
    """Decode and materialize responses for reuse, keeping the payload only for rejected ones."""
    decoded = feed.decode(spread(responses))
    rejected_payload = F.when(F.isnotnull("reason"), F.col(feed.payload))
    return materialize(decoded.withColumn(feed.payload, rejected_payload))


def rejected_responses(decoded: DataFrame) -> DataFrame:
    """Return rejected responses with their original columns and the rejection `reason`."""
    return decoded.filter("reason IS NOT NULL").drop("rows")


def good_responses(feed: Feed, decoded: DataFrame) -> DataFrame:
    """Return valid responses with their decoded `rows`."""
    return decoded.filter("reason IS NULL").select(
        feed.entity, *REQUEST_PRECEDENCE, "rows"
    )


def latest_responses(feed: Feed, decoded: DataFrame) -> DataFrame:
    """Return the latest valid response for each entity."""
    return deduplicate_by_key(
        good_responses(feed, decoded), [feed.entity], REQUEST_PRECEDENCE
    )


def raw_rows(feed: Feed, responses: DataFrame) -> DataFrame:
    """Explode valid responses into raw rows, with `request_id` and `position` in the response."""
    # An inner explode would add an empty-array filter, which decodes each response again.
    return (
        responses.selectExpr("*", "posexplode_outer(rows) AS (position, row)")
        .filter("position IS NOT NULL")
        .selectExpr(
            "request_id",
            "position",
            feed.entity,
            "row.*",
            "requested_at AS ingested_at",
        )
    )


def count_loads(feed: Feed, decoded: DataFrame) -> DataFrame:
    """Count requests, rejections and rows in the latest valid response for each entity."""
    # Compute the array size first so only a few scalars per response are sorted and shuffled.
    outcomes = decoded.selectExpr(
        f"{feed.entity} AS entity",
        "IF(reason IS NULL, struct(requested_at, request_id, size(rows) AS size), NULL) AS good",
    )
    return outcomes.groupBy("entity").agg(
        F.expr("count(*) AS requests"),
        F.expr("count_if(good IS NULL) AS rejected"),
        F.expr("max(good).request_id AS loaded_request_id"),
        F.expr("coalesce(max(good).size, 0L) AS rows_loaded"),
    )


def count_outcomes(feed: Feed, decoded: DataFrame) -> DataFrame:
    """Return counts and the request time range per `outcome` ('good' or a rejection reason)."""
    return decoded.groupBy(F.expr("coalesce(reason, 'good') AS outcome")).agg(
        F.expr("count(*) AS responses"),
        F.expr(f"count(DISTINCT {feed.entity}) AS entities"),
        F.expr("min(requested_at) AS first_requested_at"),
        F.expr("max(requested_at) AS last_requested_at"),
    )


def ingest(
    warehouse: Warehouse,
    feed: Feed,
    responses: DataFrame,
    entities: Sequence[str] | None = None,
) -> DataFrame:
    """Load a feed's responses, optionally filtered to `entities`, and return the load counts.

    All reloaded histories are committed atomically, so an interrupted run leaves none partially
    replaced and is safe to retry. Rejected responses go to the quarantine layer.
    """
    if entities is not None:
        responses = responses.filter(F.col(feed.entity).isin(list(entities)))
    return load_decoded(warehouse, feed, decode_once(feed, responses))


def load_decoded(warehouse: Warehouse, feed: Feed, decoded: DataFrame) -> DataFrame:
    """Ingest the output of `decode_once`. Load counts are committed only after the data."""
    reloaded_keys = good_responses(feed, decoded).select(feed.entity).distinct()
    histories = raw_rows(feed, latest_responses(feed, decoded))

    raw_table = warehouse.create_raw(feed)
    quarantine_table = warehouse.table(f"quarantine.{feed.landed_table}")
    report_table = warehouse.table(f"reports.{feed.source}_load_counts")
    *_, commit_report = run_in_parallel(
        warehouse.spark,
        lambda: raw_table.replace_keys(Lookup(reloaded_keys), histories),
        lambda: quarantine_table.insert_absent(
            rejected_responses(decoded), "request_id"
        ),
        lambda: report_table.prepare(count_loads(feed, decoded)),
    )
    return commit_report().read()
