"""Entry points for the warehouse jobs.

Each job reads input tables from `data_dir`. Load jobs write their warehouse to `output_dir` (by
default a new directory under `spark.checkpoint.dir`) and return results read back from it.
`buckets` is the initial bucket count for a new table; the count then scales with table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom import schemas
from marketloom.plans import deliveries, dimensions, incremental, ingest, staging, stars
from marketloom.plans.history import RunLog, get_table_lineage
from marketloom.plans.refresh import STAGING_STEP, refresh, run_quality_gate
from marketloom.plans.warehouse import Warehouse
from marketloom.schemas import BIGINT, BOOLEAN, INT
from marketloom.session import run_in_parallel, output_folder, spread
from marketloom.sources.feeds import (
    FEEDS,
    FRED,
    PRICE_FEEDS,
    TIINGO,
    YAHOO,
    Feed,
    union_by_source,
    read_raw,
)
from marketloom.sources.inputs import create_dataframe, read_input
from marketloom.sources.layout import Layout
from marketloom.sources.tables import Table

_STAGING_ATTEMPTS_SCHEMA = schemas.struct(
    attempt=INT,
    offered_rows=BIGINT,
    null_key_rows=BIGINT,
    repeated_keys=BIGINT,
    accepted=BOOLEAN,
    stored_rows=BIGINT,
)


def fred_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the observations in every valid macro response without loading them."""
    return _read_landed_rows(spark, data_dir, FRED)


def tiingo_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the prices in every valid Tiingo response without loading them."""
    return _read_landed_rows(spark, data_dir, TIINGO)


def yahoo_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the bars in every valid Yahoo download to raw price rows without loading them."""
    return _read_landed_rows(spark, data_dir, YAHOO)


def ingest_fred(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    series: Sequence[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Replace each requested series' raw history with its latest valid response."""
    return _ingest_feed(
        _open_warehouse(spark, output_dir, buckets), data_dir, FRED, series
    )


def ingest_tiingo(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    symbols: Sequence[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Replace each requested symbol's raw Tiingo prices with its latest valid response."""
    return _ingest_feed(
        _open_warehouse(spark, output_dir, buckets), data_dir, TIINGO, symbols
    )


def ingest_yahoo(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    symbols: Sequence[str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Replace each requested symbol's raw Yahoo prices with its latest valid download."""
    return _ingest_feed(
        _open_warehouse(spark, output_dir, buckets), data_dir, YAHOO, symbols
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, rejections and loadable rows per symbol or series to detect empty loads."""
    return union_by_source(
        {feed: _read_decoded_responses(spark, data_dir, feed) for feed in FEEDS},
        ingest.count_loads,
    )


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vendor's responses by outcome to distinguish outages from format changes."""
    decoded = {feed: _read_decoded_responses(spark, data_dir, feed) for feed in FEEDS}
    return union_by_source(decoded, ingest.count_outcomes)


def load_staging_market(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild staging from both vendors' raw prices, with one current row per key."""
    warehouse = _open_warehouse(spark, output_dir)
    staging.load_staging(warehouse, read_raw(spark, data_dir, PRICE_FEEDS))
    return warehouse.read("staging.market_prices")


def staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw prices excluded from staging, with the rejection reason and number of copies."""
    return staging.quarantined_prices(read_raw(spark, data_dir, PRICE_FEEDS))


def strict_staging_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Try to overwrite staging with cleaned and then raw prices, and report each key audit."""
    warehouse = _open_warehouse(spark, output_dir)
    raw = read_raw(spark, data_dir, PRICE_FEEDS)
    attempts = []
    for attempt, batch in enumerate(
        [staging.staged_prices(raw), union_by_source(raw)], start=1
    ):
        audit = staging.try_overwrite_staging(warehouse, batch)
        row_count = warehouse.read("staging.market_prices").count()
        attempts.append(
            (
                attempt,
                audit.rows,
                audit.null_key_rows,
                audit.repeated_keys,
                audit.passed,
                row_count,
            )
        )
    return create_dataframe(spark, attempts, _STAGING_ATTEMPTS_SCHEMA)


def date_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load observed market dates into the date dimension, then insert any missing macro dates."""
    warehouse = _open_warehouse(spark, output_dir)
    prices = read_raw(spark, data_dir, PRICE_FEEDS)
    observations = read_input(spark, data_dir, FRED.raw_table)
    dimensions.add_dates(warehouse, dimensions.market_dates(prices))
    return dimensions.add_dates(warehouse, dimensions.macro_dates(observations))


def asset_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Assign a stable surrogate key to every listed symbol over `runs` incremental loads."""
    return _load_dimension_in_runs(
        _open_warehouse(spark, output_dir), data_dir, dimensions.ASSETS, runs
    )


def series_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Assign a stable surrogate key to every listed macro series over `runs` incremental loads."""
    return _load_dimension_in_runs(
        _open_warehouse(spark, output_dir), data_dir, dimensions.SERIES, runs
    )


def load_curated_market(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the market star schema from raw prices and return its fact table."""
    return _curate_market(_open_warehouse(spark, output_dir), data_dir).read(
        "curated.fact_market"
    )


def load_curated_macro(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the macro star schema from raw observations and return its fact table."""
    return _curate_macro(_open_warehouse(spark, output_dir), data_dir).read(
        "curated.fact_macro"
    )


def market_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str = YAHOO.source,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Extract one vendor's adjusted closes from the market star schema, ordered by date.

    If `data_dir` is a warehouse, read its existing star schema. Otherwise, build one first.
    """
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.has("curated.fact_market"):
        warehouse = _curate_market(_open_warehouse(spark, output_dir), data_dir)
    return stars.read_market_history(warehouse, source, symbols).orderBy(
        "full_date", "symbol"
    )


def macro_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract all observations from the macro star schema, ordered by date.

    If `data_dir` is a warehouse, read its existing star schema. Otherwise, build one first.
    """
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.has("curated.fact_macro"):
        warehouse = _curate_macro(_open_warehouse(spark, output_dir), data_dir)
    return stars.read_macro_history(warehouse).orderBy("full_date", "series_id")


def quality_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build both star schemas, run the four quality checks, and write and return the report."""
    warehouse = _open_warehouse(spark, output_dir)
    run_in_parallel(
        spark,
        lambda: _curate_market(warehouse, data_dir),
        lambda: _curate_macro(warehouse, data_dir),
    )
    return run_quality_gate(warehouse)


def build_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a full refresh and return control totals for the nine layer tables."""
    warehouse = _open_warehouse(spark, output_dir)
    refresh(warehouse, data_dir)
    return warehouse.control_totals()


def update_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Apply each new daily batch of responses to a warehouse and count the changed fact rows.

    If `output_dir` has no warehouse yet, bootstrap one from the raw tables only.
    """
    warehouse = _open_warehouse(spark, output_dir, buckets)
    if not warehouse.has("reports.quality"):
        refresh(warehouse, data_dir, ingest_landed=False)
    counts = deliveries.apply_deliveries(warehouse, data_dir)
    run_quality_gate(warehouse)
    return counts


def resume_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate recovery: stop a refresh after staging, resume it and return yearly fact totals."""
    root = output_folder(spark, output_dir)
    refresh(Warehouse(spark, root), data_dir, ingest_landed=False)
    refresh(Warehouse(spark, root), data_dir, stop_after=STAGING_STEP.name)
    restarted = Warehouse(spark, root)
    refresh(restarted, data_dir)
    return stars.yearly_totals(restarted)


def run_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a refresh and list every attempt with its input and output table versions.

    `is_current` flags the current versions, linking each table to the run that produced it.
    """
    warehouse = _open_warehouse(spark, output_dir)
    refresh(warehouse, data_dir)
    current = get_table_lineage(warehouse).selectExpr(
        "table_name", "version", "true AS is_current"
    )
    attempts = RunLog(warehouse).read()
    return (
        attempts.join(current, ["table_name", "version"], "left")
        .selectExpr(*attempts.columns, "is_current IS NOT NULL AS is_current")
        .orderBy("run_id", "started_at", "role", "table_name")
    )


def upsert_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert landed Tiingo prices by symbol and date, and return each row with its merge action.

    On the first run, the target table is initialized from the current raw rows.
    """
    warehouse = _open_warehouse(spark, output_dir)
    layout = Layout.monthly(TIINGO.date, TIINGO.entity, buckets)
    target = Table(
        spark, f"{warehouse.root}/merged/tiingo_prices", schemas.RAW_PRICES, layout
    )
    quarantine_table = warehouse.table(f"quarantine.{TIINGO.landed_table}")

    def initialize_target() -> None:
        if not target.exists():
            target.replace(
                TIINGO.current_rows(read_input(spark, data_dir, TIINGO.raw_table))
            )

    def decode_batch() -> DataFrame:
        decoded = ingest.decode_once(
            TIINGO, read_input(spark, data_dir, TIINGO.landed_table)
        )
        quarantine_table.insert_absent(ingest.rejected_responses(decoded), "request_id")
        return decoded

    _, decoded = run_in_parallel(spark, initialize_target, decode_batch)
    actions = incremental.upsert(target, TIINGO, decoded).select(*TIINGO.key, "action")
    return target.read().join(actions, TIINGO.key, "left").fillna({"action": "keep"})


def reload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the values that the landed macro responses would insert, update and delete."""
    return incremental.preview_macro_reload(
        read_input(spark, data_dir, FRED.raw_table),
        read_input(spark, data_dir, FRED.landed_table),
    )


def refresh_monthly_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookback_days: int = 90,
) -> DataFrame:
    """Apply recent loads to stored monthly returns, and publish the rows that changed."""
    raw = read_input(spark, data_dir, YAHOO.raw_table)
    return incremental.update_monthly_returns(
        output_folder(spark, output_dir), raw, lookback_days
    )


def _open_warehouse(
    spark: SparkSession, root: str | None, buckets: int | None = None
) -> Warehouse:
    return Warehouse(spark, output_folder(spark, root), buckets)


def _read_decoded_responses(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    return feed.decode(spread(read_input(spark, data_dir, feed.landed_table)))


def _read_landed_rows(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return ingest.raw_rows(feed, _read_decoded_responses(spark, data_dir, feed)).drop(
        "position"
    )


def _ingest_feed(
    warehouse: Warehouse, data_dir: str, feed: Feed, entities: Sequence[str] | None
) -> DataFrame:
    raw_table = warehouse.create_raw(feed, data_dir)
    responses = read_input(warehouse.spark, data_dir, feed.landed_table)
    ingest.ingest(warehouse, feed, responses, entities)
    return raw_table.read()


def _load_dimension_in_runs(
    warehouse: Warehouse, data_dir: str, dimension: dimensions.DimensionSpec, runs: int
) -> DataFrame:
    """Load cumulative snapshots of the listings; the final run loads the full list."""
    listings = read_input(warehouse.spark, data_dir, dimension.listing_table)
    if runs > 1:
        quantiles = [run / runs for run in range(1, runs)]
        (cutoffs,) = listings.agg(F.percentile_approx("listing_id", quantiles)).first()
        for cutoff in cutoffs or []:
            dimensions.add_members(
                warehouse, dimension, listings.filter(F.col("listing_id") <= cutoff)
            )
    return dimensions.add_members(warehouse, dimension, listings)


def _curate_market(warehouse: Warehouse, data_dir: str) -> Warehouse:
    raw = read_raw(warehouse.spark, data_dir, PRICE_FEEDS)
    listings = read_input(warehouse.spark, data_dir, "asset_listings")
    staged = staging.staged_prices(raw)
    dates = dimensions.market_dates(raw)
    stars.load_market_star(warehouse, staged, listings, dates)
    return warehouse


def _curate_macro(warehouse: Warehouse, data_dir: str) -> Warehouse:
    observations = read_input(warehouse.spark, data_dir, FRED.raw_table)
    listings = read_input(warehouse.spark, data_dir, "series_listings")
    stars.load_macro_star(warehouse, observations, listings)
    return warehouse
