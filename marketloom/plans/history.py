"""Persistent run history for refreshes: loads, attempts, durations and table versions."""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators.dedupe import deduplicate_by_key
from marketloom.plans.warehouse import LAYER_TABLES, Warehouse
from marketloom.schemas import BIGINT, TEXT, struct
from marketloom.sources.files import Folder
from marketloom.sources.inputs import create_dataframe

# An attempt left in 'started' was interrupted. 'checks_failed' means the load completed but its
# output failed validation.
STARTED = "started"
SUCCEEDED = "succeeded"
FAILED = "failed"
CHECKS_FAILED = "checks_failed"

_EVENT_SCHEMA = """
    run_id BIGINT, load STRING, attempt INT, status STRING, started_at TIMESTAMP_NTZ,
    duration_seconds DOUBLE, error STRING,
    tables ARRAY<STRUCT<role: STRING, table_name: STRING, version: BIGINT, rows_written: BIGINT>>
"""


def utc_now() -> str:
    """Return the current UTC time in the log's format: ISO 8601 without a time zone."""
    return datetime.datetime.now(datetime.UTC).replace(tzinfo=None).isoformat()


class RunLog:
    """Event log with one file per event, at `<warehouse>/runs/<run>/<load>.<attempt>.<status>.json`."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._folder = Folder(warehouse.spark, f"{warehouse.root}/runs")

    def latest_run(self) -> int:
        """Return the latest run id, or 0 if there are no runs."""
        return max(map(int, self._folder.names()), default=0)

    def outcomes(self, run_id: int) -> dict[str, str]:
        """Return the status of each completed load in the run."""
        completed = (SUCCEEDED, CHECKS_FAILED)
        return {
            load: status
            for load, _, status in self._events(run_id)
            if status in completed
        }

    def attempts(self, run_id: int, load: str) -> int:
        """Return the number of times the load was attempted in the run."""
        return max(
            (int(n) for name, n, _ in self._events(run_id) if name == load), default=0
        )

    def record(self, event: Mapping[str, Any]) -> None:
        """Write an event to the log."""
        path = "{run_id:08d}/{load}.{attempt}.{status}.json".format(**event)
        self._folder.create_json(path, event)

    def read(self) -> DataFrame:
        """Return the run history, with one row per attempt and table read or written."""
        events = self._spark.read.json(
            self._folder.path, _EVENT_SCHEMA, recursiveFileLookup=True
        )
        attempts = deduplicate_by_key(
            events, ["run_id", "load", "attempt"], ["duration_seconds"]
        )
        return attempts.select("*", F.inline_outer("tables")).drop("tables")

    def _events(self, run_id: int) -> list[list[str]]:
        return [name.split(".")[:3] for name in self._folder.names(f"{run_id:08d}")]


def get_table_lineage(warehouse: Warehouse) -> DataFrame:
    """Return each layer table's current version and the run, load and attempt that wrote it."""
    versions = {name: warehouse.table(name).version() for name in LAYER_TABLES}
    return create_dataframe(
        warehouse.spark,
        [
            (name, version.number, version.written_by)
            for name, version in versions.items()
        ],
        struct(table_name=TEXT, version=BIGINT, written_by=TEXT),
    )
