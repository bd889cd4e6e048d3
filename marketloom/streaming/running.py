"""Base classes for streaming jobs that read landing directories or backfill from stored tables."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketloom import schemas
from marketloom.operators.keys import Lookup
from marketloom.session import run_in_parallel, using_settings
from marketloom.sources.layout import Layout
from marketloom.sources.tables import Table
from marketloom.streaming.replay import prepare_stream_source


class StreamJob(ABC):
    """A job that streams Parquet directories and stores its tables and checkpoint under `root`.

    Spark replays a micro-batch if the job stopped before committing it, so `apply` must be
    idempotent. `buckets` is the initial bucket count for new tables.
    """

    inputs: tuple[str, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root
        self.buckets = buckets

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the stream that `apply` processes from one stream per input table."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def target(self) -> Table:
        """Return the job's main output table."""

    def settings(self) -> Mapping[str, str]:
        """Return the Spark configuration overrides for the job's query."""
        return {}

    def table(
        self, name: str, schema: StructType, layout: Layout | None = None
    ) -> Table:
        """Return the named table under the job's root directory."""
        return Table(self.spark, f"{self.root}/{name}", schema, layout)

    def bucketed_by(self, key: str) -> Layout:
        """Return a layout bucketed by `key`, for tables where a batch usually updates few keys."""
        return Layout(bucket_by=key, buckets=self.buckets or Layout.buckets)

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start a query over the unprocessed files in `<landing_dir>/<input table>`.

        With a trigger `interval` such as '1 minute', the query keeps polling for new files.
        Otherwise it stops after processing all available files.
        """
        streams = [
            self._follow(n, f"{landing_dir}/{n}", files_per_batch) for n in self.inputs
        ]
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return self._launch(streams, trigger)

    def backfill(self, data_dir: str, batches: int) -> DataFrame:
        """Process the full input tables in roughly `batches` micro-batches and return the target.

        Subsequent calls resume from the checkpoint and ingest any new files.
        """
        streams = run_in_parallel(
            self.spark,
            *[partial(self._stored, name, data_dir, batches) for name in self.inputs],
        )
        self._launch(streams, {"availableNow": True}).awaitTermination()
        return self.target().create().read()

    def _stored(self, name: str, data_dir: str, batches: int) -> DataFrame:
        path, num_files = prepare_stream_source(
            self.spark, data_dir, name, self.root, batches
        )
        return self._follow(name, path, math.ceil(num_files / batches))

    def _follow(self, name: str, path: str, files_per_batch: int | None) -> DataFrame:
        reader = self.spark.readStream.schema(schemas.INPUTS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path, recursiveFileLookup=True)

    def _launch(self, streams: Sequence[DataFrame], trigger: Mapping) -> StreamingQuery:
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
        )
        # A query copies the session configuration on start, so the overrides can be temporary.
        with using_settings(self.spark, self.settings()):
            return writer.start()


class SummaryJob(StreamJob):
    """A job that retains detail rows because a batch alone is not enough to correct its aggregates.

    The detail and summary tables both contain the `scope` grouping columns and are laid out by
    them, with monthly partitions by default. Each batch is applied to the detail table, then only
    the affected groups are re-aggregated.
    """

    scope: tuple[str, ...]
    summary_schema: StructType

    @abstractmethod
    def absorb(
        self, details: Table, batch: DataFrame, batch_keys: Lookup, batch_id: int
    ) -> None:
        """Apply a batch to the detail table. `batch_keys` holds its distinct `scope` keys."""

    @abstractmethod
    def summarize(self, details: DataFrame) -> DataFrame:
        """Aggregate complete `scope` groups of detail rows into summary rows."""

    def layout(self) -> Layout:
        """Return the storage layout shared by the detail and summary tables."""
        return Layout.monthly("month_end", "symbol", self.buckets)

    def summary(self) -> Table:
        """Return the summary table."""
        return self.table("summary", self.summary_schema, self.layout())

    def target(self) -> Table:
        return self.summary()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_keys = Lookup(batch.select(*self.scope).distinct())
        details = self.table("details", batch.schema, self.layout())
        self.absorb(details, batch, batch_keys, batch_id)
        affected_df = batch_keys.keep(details.read_around(batch_keys))
        self.summary().replace_keys(batch_keys, self.summarize(affected_df))
