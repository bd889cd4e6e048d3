"""Entry points that backfill each streaming job from the input tables in `data_dir`.

Inputs are processed in roughly `batches` micro-batches. A job writes its tables and checkpoints to
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Rerunning with the
same `output_dir` resumes the job and processes new files. `buckets` sets the initial bucket count
for new tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.session import output_folder
from marketloom.sources.inputs import read_input
from marketloom.streaming.macro import FredIngest, NewMacroValues
from marketloom.streaming.monitors import (
    FeedSessions,
    ForecastErrors,
    QualityCounts,
    VendorMatch,
)
from marketloom.streaming.prices import FactUpsert, MonthlyBars

BATCHES = 3


def stream_fred_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    buckets: int | None = None,
) -> DataFrame:
    """Ingest FRED responses, replacing each series with its latest valid response."""
    job = FredIngest(spark, output_folder(spark, output_dir), buckets)
    return job.backfill(data_dir, batches)


def stream_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert both vendors' prices, including corrections, into the market fact table."""
    listings = read_input(spark, data_dir, "asset_listings")
    job = FactUpsert(spark, output_folder(spark, output_dir), listings, buckets)
    return job.backfill(data_dir, batches)


def stream_monthly_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    buckets: int | None = None,
) -> DataFrame:
    """Maintain each symbol's monthly open, high, low, close and volume."""
    job = MonthlyBars(spark, output_folder(spark, output_dir), buckets)
    return job.backfill(data_dir, batches)


def stream_vendor_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    buckets: int | None = None,
) -> DataFrame:
    """Reconcile the two vendors' closing prices ingested within twelve hours of each other."""
    job = VendorMatch(spark, output_folder(spark, output_dir), buckets)
    return job.backfill(data_dir, batches).drop("month_end")


def stream_new_macro_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    buckets: int | None = None,
) -> DataFrame:
    """Publish each macro observation and each revision exactly once."""
    job = NewMacroValues(spark, output_folder(spark, output_dir), buckets)
    return job.backfill(data_dir, batches)


def stream_quality_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    buckets: int | None = None,
) -> DataFrame:
    """Count invalid and late price rows per source and ingestion date."""
    job = QualityCounts(spark, output_folder(spark, output_dir), buckets)
    return job.backfill(data_dir, batches)


def stream_feed_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    buckets: int | None = None,
) -> DataFrame:
    """Sessionize each symbol's price rows by ingestion time."""
    job = FeedSessions(spark, output_folder(spark, output_dir), buckets)
    return job.backfill(data_dir, batches)


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    buckets: int | None = None,
) -> DataFrame:
    """Monitor forecast error per model and month as studies are logged and corrected."""
    job = ForecastErrors(spark, output_folder(spark, output_dir), buckets)
    return job.backfill(data_dir, batches)
