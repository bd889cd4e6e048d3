"""Orchestrate a full refresh: three ingests, staging, both star schemas and the quality gate.

Every step is idempotent and is recorded in the run log on completion. To resume an interrupted
refresh, call `refresh` again.
"""

from __future__ import annotations

import dataclasses
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from marketloom.plans import history
from marketloom.plans.history import RunLog
from marketloom.plans.ingest import ingest
from marketloom.plans.staging import load_staging
from marketloom.plans.stars import load_macro_star, load_market_star
from marketloom.plans.warehouse import Warehouse
from marketloom.quality.gate import (
    QualityGateError,
    check_curated,
    require_checks_passed,
)
from marketloom.session import run_in_parallel
from marketloom.sources.feeds import FEEDS, PRICE_FEEDS, Feed
from marketloom.sources.inputs import input_path, read_input, read_listings

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshInputs:
    """The input directory, and whether to use the starter listings instead of its own."""

    data_dir: str
    starter_lists: bool = False


@dataclass(frozen=True)
class LoadStep:
    """One refresh step. Warehouse tables are named `layer.table`; input tables are unqualified."""

    name: str
    reads: tuple[str, ...]
    writes: tuple[str, ...]
    run: Callable[[Warehouse, RefreshInputs], object]


@dataclass(frozen=True)
class RefreshResult:
    """The status of a run. `passed` is None until the quality gate has run."""

    run_id: int
    passed: bool | None


def run_quality_gate(warehouse: Warehouse) -> DataFrame:
    """Validate the curated tables, then write and return the report. No load is rolled back."""
    checks = check_curated(*map(warehouse.read, QUALITY_STEP.reads))
    return warehouse.table("reports.quality").replace(checks).read()


def _ingest(feed: Feed, warehouse: Warehouse, inputs: RefreshInputs) -> None:
    ingest(
        warehouse, feed, read_input(warehouse.spark, inputs.data_dir, feed.landed_table)
    )


def _stage(warehouse: Warehouse, inputs: RefreshInputs) -> None:
    load_staging(warehouse, warehouse.read_raw(PRICE_FEEDS))


def _read_listings(
    warehouse: Warehouse, inputs: RefreshInputs, table: str
) -> DataFrame:
    return read_listings(warehouse.spark, inputs.data_dir, table, inputs.starter_lists)


def _curate_market(warehouse: Warehouse, inputs: RefreshInputs) -> None:
    listings = _read_listings(warehouse, inputs, "asset_listings")
    load_market_star(warehouse, warehouse.read("staging.market_prices"), listings)


def _curate_macro(warehouse: Warehouse, inputs: RefreshInputs) -> None:
    listings = _read_listings(warehouse, inputs, "series_listings")
    load_macro_star(warehouse, warehouse.read("raw.fred_observations"), listings)


def _check_quality(warehouse: Warehouse, inputs: RefreshInputs) -> None:
    require_checks_passed(run_quality_gate(warehouse))


INGEST_STEPS = tuple(
    LoadStep(
        f"ingest_{feed.source}",
        reads=(feed.landed_table, f"raw.{feed.raw_table}"),
        writes=(f"raw.{feed.raw_table}", f"quarantine.{feed.landed_table}"),
        run=partial(_ingest, feed),
    )
    for feed in FEEDS
)
STAGING_STEP = LoadStep(
    "staging",
    reads=("raw.yahoo_prices", "raw.tiingo_prices"),
    writes=("staging.market_prices", "quarantine.market_prices"),
    run=_stage,
)
MARKET_STAR_STEP = LoadStep(
    "market_star",
    reads=("staging.market_prices", "asset_listings"),
    writes=("curated.dim_date", "curated.dim_asset", "curated.fact_market"),
    run=_curate_market,
)
MACRO_STAR_STEP = LoadStep(
    "macro_star",
    reads=("raw.fred_observations", "series_listings"),
    writes=(
        "curated.dim_date",
        "curated.dim_macro_series",
        "curated.fact_macro",
        "quarantine.fred_observations",
    ),
    run=_curate_macro,
)
QUALITY_STEP = LoadStep(
    "quality",
    reads=("curated.fact_market", "curated.fact_macro", "curated.dim_macro_series"),
    writes=("reports.quality",),
    run=_check_quality,
)

REBUILD_STEPS = (STAGING_STEP, MARKET_STAR_STEP, MACRO_STAR_STEP, QUALITY_STEP)


def refresh(
    warehouse: Warehouse,
    data_dir: str,
    ingest_landed: bool = True,
    stop_after: str | None = None,
    starter_lists: bool = False,
) -> RefreshResult:
    """Resume the warehouse's unfinished run, or start a new one.

    If `ingest_landed` is false, downstream layers are rebuilt from the existing raw layer.
    `stop_after` names a step to pause after, e.g. to inspect staging before facts are replaced.
    A missing listings table is an error unless `starter_lists` selects the starter listings.
    """
    if stop_after not in (None, *(load.name for load in REBUILD_STEPS)):
        raise ValueError(f"a refresh cannot stop after {stop_after!r}")
    warehouse.create(data_dir)
    run_log = RunLog(warehouse)
    run_id = run_log.latest_run()
    if run_id == 0 or QUALITY_STEP.name in run_log.outcomes(run_id):
        run_id += 1
    completed_steps = run_log.outcomes(run_id)

    def run_step(load: LoadStep) -> None:
        if load.name in completed_steps:
            log.info("run %d: %s has finished already", run_id, load.name)
        else:
            _run_attempt(
                warehouse, RefreshInputs(data_dir, starter_lists), run_id, load
            )

    if ingest_landed and STAGING_STEP.name not in completed_steps:
        run_in_parallel(
            warehouse.spark, *[partial(run_step, load) for load in INGEST_STEPS]
        )
    for load in REBUILD_STEPS:
        run_step(load)
        if load.name == stop_after:
            break
    gate_status = run_log.outcomes(run_id).get(QUALITY_STEP.name)
    if gate_status == history.CHECKS_FAILED:
        log.error(
            "run %d failed its quality checks; see the table reports.quality", run_id
        )
    return RefreshResult(
        run_id, None if gate_status is None else gate_status == history.SUCCEEDED
    )


def _run_attempt(
    warehouse: Warehouse, inputs: RefreshInputs, run_id: int, load: LoadStep
) -> None:
    """Run one attempt of a step and record its start and end in the run log."""
    run_log = RunLog(warehouse)
    attempt = run_log.attempts(run_id, load.name) + 1
    tagged_warehouse = dataclasses.replace(
        warehouse, writer=f"run {run_id}, {load.name}, attempt {attempt}"
    )
    input_lineage = _get_input_lineage(tagged_warehouse, inputs.data_dir, load.reads)
    event = dict(
        run_id=run_id, load=load.name, attempt=attempt, started_at=history.utc_now()
    )
    run_log.record({**event, "status": history.STARTED, "tables": input_lineage})
    start_time = time.monotonic()

    def record_outcome(status: str, error: Exception | None = None) -> None:
        elapsed_seconds = time.monotonic() - start_time
        log.info(
            "run %d: %s %s after %.1f s", run_id, load.name, status, elapsed_seconds
        )
        outcome = dict(
            status=status, duration_seconds=elapsed_seconds, error=error and str(error)
        )
        run_log.record(
            {
                **event,
                **outcome,
                "tables": input_lineage
                + _get_output_lineage(tagged_warehouse, load.writes),
            }
        )

    try:
        load.run(tagged_warehouse, inputs)
    except QualityGateError as error:
        record_outcome(history.CHECKS_FAILED, error)
    except Exception as error:
        record_outcome(history.FAILED, error)
        raise
    else:
        record_outcome(history.SUCCEEDED)


def _get_input_lineage(
    warehouse: Warehouse, data_dir: str, names: Sequence[str]
) -> list[dict]:
    return [
        (
            dict(
                role="input",
                table_name=name,
                version=warehouse.table(name).version().number,
            )
            if "." in name
            else dict(role="input", table_name=input_path(data_dir, name))
        )
        for name in names
    ]


def _get_output_lineage(warehouse: Warehouse, names: Sequence[str]) -> list[dict]:
    """Return lineage for tables last written by this attempt, omitting those it left unchanged."""
    versions = {name: warehouse.table(name).version() for name in names}
    return [
        dict(
            role="output",
            table_name=name,
            version=v.number,
            rows_written=v.rows_written,
        )
        for name, v in versions.items()
        if v.written_by == warehouse.writer
    ]
