"""Manage a warehouse, stream from landing directories, or run any job by name."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketloom import catalog
from marketloom.models.dataset import MissingInputError
from marketloom.plans.history import RunLog, get_table_lineage
from marketloom.plans.refresh import REBUILD_STEPS, refresh, run_quality_gate
from marketloom.plans.warehouse import Warehouse
from marketloom.quality.gate import QualityGateError, require_checks_passed
from marketloom.reports import charts
from marketloom.session import build_session, output_folder
from marketloom.sources.inputs import read_listings
from marketloom.sources.tables import publish
from marketloom.streaming.macro import FredIngest, NewMacroValues
from marketloom.streaming.monitors import (
    FeedSessions,
    ForecastErrors,
    QualityCounts,
    VendorMatch,
)
from marketloom.streaming.prices import FactUpsert, MonthlyBars

log = logging.getLogger("marketloom")

STREAMS = {
    "fred_ingest": FredIngest,
    "new_macro_values": NewMacroValues,
    "fact_upsert": FactUpsert,
    "monthly_bars": MonthlyBars,
    "vendor_match": VendorMatch,
    "quality_counts": QualityCounts,
    "feed_sessions": FeedSessions,
    "forecast_errors": ForecastErrors,
}

# These jobs end with the quality gate, and the command fails if the gate does.
GATED_JOBS = (
    "quality_gate build_warehouse update_warehouse resume_warehouse run_history".split()
)

_STARTER_HELP = "use the starter entries instead of the listings"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if a quality check fails or a study input is missing."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.handler(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except QualityGateError as error:
        log.error("quality checks failed: %s", error)
        return 1
    except MissingInputError as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser("marketloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not name one"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag in path_flags:
            subparser.add_argument(flag, required=True)
        return subparser

    subparser = add_command("refresh", _refresh, "--data-dir", "--warehouse")
    subparser.add_argument(
        "--skip-ingest", action="store_true", help="use the raw layer as it is"
    )
    subparser.add_argument("--starter-lists", action="store_true", help=_STARTER_HELP)
    subparser.add_argument(
        "--stop-after", choices=[step.name for step in REBUILD_STEPS]
    )
    subparser.add_argument(
        "--buckets", type=int, help="buckets of newly created raw tables"
    )
    add_command("check", _check, "--warehouse")
    add_command("history", _history, "--warehouse")
    add_command("sql", _sql, "--warehouse").add_argument("statement")
    add_command("charts", _charts, "--study-dir")

    subparser = add_command("follow", _follow, "--landing-dir", "--output-dir")
    subparser.add_argument("stream", choices=STREAMS)
    subparser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    subparser.add_argument("--starter-lists", action="store_true", help=_STARTER_HELP)
    subparser.add_argument("--files-per-batch", type=int)
    subparser.add_argument(
        "--buckets", type=int, help="buckets of newly created tables"
    )

    job_parsers = add_command("run", _run).add_subparsers(
        required=True, dest="job", metavar="job"
    )
    for name, job in catalog.jobs().items():
        _add_job(job_parsers, name, job)
    return parser


def _add_job(subparsers: argparse._SubParsersAction, name: str, job: Callable) -> None:
    """Add a subcommand for a job, deriving its options from the job's signature."""
    doc = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
    )
    hints = typing.get_type_hints(job)
    for parameter in _job_parameters(job):
        if parameter.name == "strict":
            parser.set_defaults(strict=True)
            continue
        param_types = (hints[parameter.name], *typing.get_args(hints[parameter.name]))
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=next(
                (num_type for num_type in (int, float) if num_type in param_types), str
            ),
            nargs="+" if Sequence[str] in param_types else None,
            required=parameter.default is parameter.empty,
            default=parameter.default,
        )
    parser.add_argument("--save-as", help="also store the job's result as a table here")


def _job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _show_results(df: DataFrame, args: argparse.Namespace) -> None:
    df.show(args.show, truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job on a directory of input tables."""
    job = catalog.jobs()[args.job]
    if "output_dir" in args:
        args.output_dir = output_folder(spark, args.output_dir)
        log.info("writing to %s", args.output_dir)
    result_df = job(
        spark, **{p.name: getattr(args, p.name) for p in _job_parameters(job)}
    )
    _show_results(publish(result_df, args.save_as) if args.save_as else result_df, args)
    if args.job in GATED_JOBS:
        require_checks_passed(Warehouse(spark, args.output_dir).read("reports.quality"))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh a warehouse from landed responses, or resume an interrupted refresh."""
    warehouse = Warehouse(spark, args.warehouse, args.buckets)
    result = refresh(
        warehouse,
        args.data_dir,
        not args.skip_ingest,
        args.stop_after,
        args.starter_lists,
    )
    if result.passed is not None:
        _show_results(warehouse.read("reports.quality"), args)
        require_checks_passed(warehouse.read("reports.quality"))


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the quality checks on a warehouse's curated tables."""
    report_df = run_quality_gate(Warehouse(spark, args.warehouse))
    _show_results(report_df, args)
    require_checks_passed(report_df)


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show table lineage and the most recent run attempts."""
    warehouse = Warehouse(spark, args.warehouse)
    _show_results(get_table_lineage(warehouse), args)
    _show_results(RunLog(warehouse).read().orderBy("started_at", ascending=False), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query a warehouse's raw, staging and curated tables with Spark SQL."""
    Warehouse(spark, args.warehouse).register_views()
    _show_results(spark.sql(args.statement), args)


def _charts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish chart tables from the output files of compare_models."""
    for chart_df in charts.publish_study_charts(spark, args.study_dir):
        _show_results(chart_df, args)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on files arriving in a landing directory."""
    job_kwargs = {"buckets": args.buckets}
    if STREAMS[args.stream] is FactUpsert:
        job_kwargs["listings"] = read_listings(
            spark, args.landing_dir, "asset_listings", args.starter_lists
        )
    job = STREAMS[args.stream](spark, args.output_dir, **job_kwargs)
    job.start(args.landing_dir, args.interval, args.files_per_batch).awaitTermination()
