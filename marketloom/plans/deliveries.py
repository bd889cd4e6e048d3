"""Incremental warehouse loads by delivery, where a delivery is one source's requests for one day.

Only reloaded symbols or series are propagated from the raw layer to the fact tables. Every step is
idempotent, and a delivery's change counts are written before its facts are updated, so a resumed
run produces the same tables and counts as an uninterrupted one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators.dedupe import set_aside
from marketloom.operators.keys import Lookup
from marketloom.plans import dimensions, ingest, stars
from marketloom.plans.warehouse import Warehouse
from marketloom.session import run_in_parallel, materialize
from marketloom.sources.feeds import FEEDS, FRED, Feed
from marketloom.sources.files import Folder
from marketloom.sources.inputs import read_input


@dataclass(frozen=True)
class Delivery:
    """A feed's responses for one date, with its cumulative request count through that date."""

    feed: Feed
    date: str
    requests_so_far: int
    responses: DataFrame

    @property
    def receipt(self) -> str:
        """Name of the marker file written once this delivery is applied.

        A late-arriving request invalidates the feed's markers from its date onward.
        """
        return f"{self.feed.source}_{self.date}_{self.requests_so_far}.json"


def apply_deliveries(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Apply pending deliveries in date order and return the change counts for all deliveries.

    Dimension members are not updated: a newly listed symbol or series requires a refresh.
    """
    spark = warehouse.spark
    markers = Folder(spark, f"{warehouse.root}/deliveries")
    report_table = warehouse.table("reports.deliveries").create()
    landed_by_feed = run_in_parallel(
        spark,
        *[
            partial(_list_landed_deliveries, warehouse, data_dir, feed)
            for feed in FEEDS
        ],
    )
    applied = set(markers.names())
    for delivery in sorted(
        (d for deliveries in landed_by_feed for d in deliveries), key=lambda d: d.date
    ):
        if delivery.receipt not in applied:
            _apply_delivery(warehouse, delivery)
            markers.create_json(delivery.receipt, {})
    return report_table.read()


def _list_landed_deliveries(
    warehouse: Warehouse, data_dir: str, feed: Feed
) -> list[Delivery]:
    responses = read_input(warehouse.spark, data_dir, feed.landed_table)
    request_date = F.col("requested_at").cast("date")
    daily_counts = dict(
        sorted(responses.groupBy(request_date.cast("string")).count().collect())
    )
    return [
        Delivery(
            feed,
            date,
            running_count,
            responses.filter(request_date == F.lit(date).cast("date")),
        )
        for date, running_count in zip(
            daily_counts, accumulate(daily_counts.values()), strict=True
        )
    ]


def _apply_delivery(warehouse: Warehouse, delivery: Delivery) -> None:
    feed = delivery.feed
    source = F.lit(feed.source).alias("source")
    decoded = ingest.decode_once(feed, delivery.responses)
    latest = materialize(ingest.latest_responses(feed, decoded))
    reloaded_keys = Lookup(
        latest.select(feed.entity, *([] if feed is FRED else [source]))
    )
    raw = ingest.raw_rows(feed, latest).drop("request_id", "position")
    current = materialize(feed.current_rows(raw)).select("*", source)

    def replace_reloaded_rows(table_name: str, df: DataFrame) -> None:
        warehouse.table(table_name).replace_keys(reloaded_keys, df)

    def update_quarantine() -> None:
        table_name = (
            "quarantine.fred_observations"
            if feed is FRED
            else "quarantine.market_prices"
        )
        replace_reloaded_rows(
            table_name, set_aside(raw, feed.key, feed.precedence).select("*", source)
        )

    steps = [
        lambda: ingest.load_decoded(warehouse, feed, decoded),
        lambda: dimensions.add_dates(
            warehouse, raw.selectExpr(f"{feed.date} AS full_date")
        ),
        update_quarantine,
    ]
    if feed is not FRED:
        steps.append(lambda: replace_reloaded_rows("staging.market_prices", current))
    run_in_parallel(warehouse.spark, *steps)
    _replace_facts(warehouse, delivery, reloaded_keys, current)


def _replace_facts(
    warehouse: Warehouse, delivery: Delivery, reloaded_keys: Lookup, current: DataFrame
) -> None:
    feed = delivery.feed
    if feed is FRED:
        dimension = dimensions.SERIES
        fact_table = warehouse.table("curated.fact_macro")
        existing_facts = fact_table.read()
    else:
        dimension = dimensions.ASSETS
        fact_table = warehouse.table("curated.fact_market")
        existing_facts = fact_table.read_partition(feed.source)
    members = warehouse.read(dimension.table).select(
        feed.entity, dimension.surrogate_key
    )
    surrogate_keys = Lookup(
        reloaded_keys.join(members, [feed.entity]).drop(feed.entity)
    )
    new_facts = stars.with_surrogate_keys(current, feed.date, dimension, members)

    join_key = ["date_key", dimension.surrogate_key]
    content = F.struct(*feed.content)
    old_facts = surrogate_keys.keep(fact_table.read_around(surrogate_keys)).select(
        *join_key, content.alias("old")
    )
    inserted = F.count_if(F.isnull("old"))
    deleted = F.count_if(F.isnull("new"))
    change_counts = (
        old_facts.join(
            new_facts.select(*join_key, content.alias("new")), join_key, "full"
        )
        .agg(
            inserted.alias("inserted"),
            F.count_if(F.col("old") != F.col("new")).alias("updated"),
            deleted.alias("deleted"),
        )
        .withColumns(
            {
                "source": F.lit(feed.source),
                "delivery_date": F.lit(delivery.date).cast("date"),
                "reloaded": reloaded_keys.entries.groupBy().count().scalar(),
                "fact_rows": existing_facts.groupBy().count().scalar()
                + F.expr("inserted - deleted"),
            }
        )
    )
    warehouse.table("reports.deliveries").insert_absent(
        change_counts, ["source", "delivery_date"]
    )
    fact_table.replace_keys(surrogate_keys, new_facts)
