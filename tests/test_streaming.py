"""Tests for how streaming jobs handle late data, duplicate input and interrupted batches."""

import itertools
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from marketloom import catalog, cli, schemas
from marketloom.sources.inputs import create_dataframe
from marketloom.sources.tables import Table
from marketloom.streaming import jobs
from marketloom.streaming.macro import FredIngest, NewMacroValues
from marketloom.streaming.monitors import (
    FeedSessions,
    ForecastErrors,
    QualityCounts,
    VendorMatch,
)
from marketloom.streaming.prices import FactUpsert, MonthlyBars
from marketloom.streaming.replay import ChangedInputError
from tests.odd_rows import bar, make_fred_body, make_observation, make_three_year_prices
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    parse_timestamp,
    write_tables,
)


@pytest.fixture
def land(tmp_path):
    """Provide a function that adds one file per input table to the landing folder and returns its path."""
    delivery_ids = itertools.count()

    def write_delivery(**tables):
        delivery_id = next(delivery_ids)
        delivery_dir = write_tables(tmp_path / f"delivery-{delivery_id}", **tables)
        for name in schemas.INPUTS:
            (tmp_path / "landing" / name).mkdir(parents=True, exist_ok=True)
            shutil.copy(
                f"{delivery_dir}/{name}.parquet",
                tmp_path / f"landing/{name}/{delivery_id}.parquet",
            )
        return str(tmp_path / "landing")

    return write_delivery


def run_with_crash_before_checkpoint(job, landing_dir):
    """Crash the job after it applies a batch but before Spark checkpoints it, then restart."""

    def apply_and_crash(batch_df, batch_id):
        type(job).apply(job, batch_df, batch_id)
        raise OSError("cluster lost")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "apply", apply_and_crash)
        with pytest.raises(StreamingQueryException, match="cluster lost"):
            job.start(landing_dir).awaitTermination()
    job.start(landing_dir).awaitTermination()


def run_with_crash_before_table_commit(table_name, job, landing_dir):
    """Crash the job between a batch's commits, just before committing `table_name`, then restart."""
    original_publish = Table._publish

    def publish_or_fail(self, version):
        if self.path.endswith(table_name):
            raise OSError("cluster lost")
        original_publish(self, version)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_publish", publish_or_fail)
        with pytest.raises(StreamingQueryException, match="cluster lost"):
            job.start(landing_dir).awaitTermination()
    job.start(landing_dir).awaitTermination()


def make_forecast(study_id, prediction, logged_at="2002-01-01", symbol="A"):
    return (
        study_id,
        symbol,
        "Levels",
        "Ridge",
        day("2001-01-31"),
        0.0,
        prediction,
        parse_timestamp(logged_at),
    )


def test_newer_empty_response_supersedes_older_response(spark, tmp_path, land):
    job = FredIngest(spark, f"{tmp_path}/job")
    body = make_fred_body(("2001-01-01", "1"))
    older_ts = parse_timestamp("2002-01-01")
    newer_ts = parse_timestamp("2002-01-02")
    job.start(
        land(fred_payloads=[(1, "A", newer_ts, 200, make_fred_body())])
    ).awaitTermination()
    payloads = [(2, "A", older_ts, 200, body), (3, "B", older_ts, 200, body)]
    payloads.append((4, "B", newer_ts, 503, ""))
    run_with_crash_before_checkpoint(job, land(fred_payloads=payloads))
    assert_rows_equal(job.target().read(), [("B", day("2001-01-01"), 1, 3)])
    assert_rows_equal(
        job.quarantine().read().select("request_id", "reason"), [(4, "HTTP status 503")]
    )


def test_upsert_does_not_overwrite_newer_price(spark, tmp_path, land):
    listings_df = create_dataframe(
        spark, [(1, "A", None, None)], schemas.ASSET_LISTINGS
    )
    job = FactUpsert(spark, f"{tmp_path}/job", listings_df)
    job.start(
        land(yahoo_prices=[bar("A", "2001-01-02", 5, "2001-02-01")])
    ).awaitTermination()
    late_rows = [
        bar("A", "2001-01-02", 9, "2001-01-02"),
        bar("A", None, 1),
        bar("B", "2001-01-02", 1),
    ]
    run_with_crash_before_checkpoint(
        job, land(yahoo_prices=late_rows, tiingo_prices=late_rows[:1])
    )
    assert_rows_equal(
        job.target().read().select("source", "close"), [("yahoo", 5), ("tiingo", 9)]
    )
    reasons_df = job.quarantine().read().select("symbol", "reason")
    assert_rows_equal(reasons_df, [("A", "missing key"), ("B", "unlisted symbol")])


def test_price_correction_lowers_monthly_high(spark, tmp_path, land):
    job = MonthlyBars(spark, f"{tmp_path}/job")
    initial_prices = [
        bar("A", "2001-01-02", 5),
        bar("A", "2001-01-03", 90),
        bar("A", "2001-02-01", 7),
    ]
    job.start(land(yahoo_prices=initial_prices)).awaitTermination()
    run_with_crash_before_checkpoint(
        job, land(yahoo_prices=[bar("A", "2001-01-03", 6, "2005-01-01")])
    )
    bars_df = job.target().read().select("month_end", "trading_days", "high", "volume")
    assert_rows_equal(
        bars_df, [(day("2001-01-31"), 2, 6, 200), (day("2001-02-28"), 1, 7, 100)]
    )


def test_late_row_merges_two_sessions(spark, tmp_path, land):
    job = FeedSessions(spark, f"{tmp_path}/job")
    rows_with_gap = [bar("A", None, 1, "2001-01-01"), bar("A", None, 1, "2001-01-11")]
    job.start(land(yahoo_prices=rows_with_gap)).awaitTermination()
    assert job.target().read().count() == 2
    run_with_crash_before_checkpoint(
        job, land(yahoo_prices=[bar("A", None, 1, "2001-01-06")])
    )
    assert_rows_equal(
        job.target().read(),
        [("A", parse_timestamp("2001-01-01"), parse_timestamp("2001-01-11"), 3)],
    )


def test_macro_values_are_deduplicated(spark, tmp_path, land):
    job = NewMacroValues(spark, f"{tmp_path}/job")
    original = make_observation("A", "2001-01-01", 1)
    revision = make_observation("A", "2001-01-01", 2)
    run_with_crash_before_checkpoint(job, land(fred_observations=[original, original]))
    job.start(land(fred_observations=[revision, original])).awaitTermination()
    assert_rows_equal(job.target().read(), [original[:3], revision[:3]])


def test_cli_resumes_quality_counts_from_checkpoint(spark, tmp_path, land):
    job = QualityCounts(spark, f"{tmp_path}/job")
    run_with_crash_before_checkpoint(
        job, land(yahoo_prices=[bar("A", "2001-01-02", 1, "2001-01-05")])
    )
    landing_dir = land(yahoo_prices=[bar("A", "2001-01-01", 0, "2001-01-05")])
    command = [
        "follow",
        "quality_counts",
        "--landing-dir",
        landing_dir,
        "--output-dir",
        job.root,
    ]
    assert cli.main(command) == 0
    assert_rows_equal(
        job.target().read(), [("yahoo", day("2001-01-05"), 2, 0, 1, 1, False)]
    )


def test_interrupted_backfill_resumes_then_streams_new_files(
    spark, tmp_path, land, monkeypatch
):
    for i in range(3):
        land(yahoo_prices=[bar("A", None, 1, f"2001-01-0{i + 1}")])
    shutil.copytree(
        tmp_path / "landing/yahoo_prices", tmp_path / "stored/yahoo_prices.parquet"
    )
    job = FeedSessions(spark, f"{tmp_path}/job")
    attempted_batch_ids = []

    def apply_with_one_crash(batch_df, batch_id):
        attempted_batch_ids.append(batch_id)
        if attempted_batch_ids == [0, 1]:
            raise OSError("cluster lost")
        FeedSessions.apply(job, batch_df, batch_id)

    monkeypatch.setattr(job, "apply", apply_with_one_crash)
    with pytest.raises(StreamingQueryException):
        job.backfill(f"{tmp_path}/stored", batches=3)
    assert job.backfill(f"{tmp_path}/stored", batches=3).first().row_count == 3
    job.start(f"{tmp_path}/landing").awaitTermination()
    assert (
        attempted_batch_ids == [0, 1, 1, 2, 3]
        and job.target().read().first().row_count == 6
    )


@pytest.mark.parametrize(
    "name", [name for name in catalog.jobs() if name.startswith("stream_")]
)
def test_incremental_runs_match_full_recompute(spark, tmp_path, name):
    input_dir = tmp_path / "in"
    for n in range(1, 5):
        prices = [
            bar("A", "2001-01-02", n, f"2001-01-0{n}"),
            bar("A", f"2001-0{n}-09", 7),
        ]
        delivery_dir = write_tables(
            tmp_path / f"delivery-{n}",
            yahoo_prices=prices,
            tiingo_prices=prices,
            asset_listings=[(n, "A", None, None)],
            fred_observations=[make_observation("S", "2001-01-01", n // 2)],
            fred_payloads=[
                (n, "S", prices[0][-1], 200, make_fred_body(("2001-01-01", str(n))))
            ],
            forecast_log=[make_forecast(n // 2, float(n))],
        )
        for table in schemas.INPUTS:
            (input_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
            shutil.copy(
                f"{delivery_dir}/{table}.parquet",
                input_dir / f"{table}.parquet/{n}.parquet",
            )
        result_df = catalog.jobs()[name](spark, str(input_dir), f"{tmp_path}/job")
        assert_matches_sql(result_df, name, str(input_dir))


def test_single_file_is_processed_once_and_raises_if_modified(spark, tmp_path):
    input_dir = write_tables(tmp_path / "my data", yahoo_prices=[bar("A", None, 1)] * 2)
    for _ in range(2):
        assert (
            jobs.stream_feed_sessions(spark, input_dir, f"{tmp_path}/job")
            .first()
            .row_count
            == 2
        )
    write_tables(tmp_path / "my data", yahoo_prices=[bar("A", None, 1)] * 3)
    with pytest.raises(ChangedInputError, match="yahoo_prices"):
        jobs.stream_feed_sessions(spark, input_dir, f"{tmp_path}/job")


def test_vendor_match_recovers_from_crashes_between_and_after_commits(
    spark, tmp_path, land
):
    job = VendorMatch(spark, f"{tmp_path}/job")
    quote = bar("A", "2001-01-02", 5)
    run_with_crash_before_table_commit(
        "summary", job, land(yahoo_prices=[quote], tiingo_prices=[quote])
    )
    run_with_crash_before_checkpoint(
        job, land(tiingo_prices=[quote, bar("A", "2001-01-02", 7)])
    )
    assert_rows_equal(
        job.target().read().select("pairs", "mismatches", "max_difference"), [(2, 1, 2)]
    )


@pytest.mark.parametrize("table", ["summary", "errors"])
def test_forecast_errors_recover_from_crash_between_commits(
    spark, tmp_path, land, table
):
    job = ForecastErrors(spark, f"{tmp_path}/job")
    job.start(
        land(forecast_log=[make_forecast(1, 9.0), make_forecast(2, -1.0)])
    ).awaitTermination()
    run_with_crash_before_table_commit(
        table, job, land(forecast_log=[make_forecast(1, 7.0, "2003-01-01")])
    )
    assert_rows_equal(
        job.target().read().select("n", "bias", "mae", "rmse"), [(2, 3.0, 4.0, 5.0)]
    )


@pytest.mark.parametrize("kind", [FactUpsert, MonthlyBars, VendorMatch])
def test_new_day_rewrites_only_its_month_partition(spark, tmp_path, land, kind):
    listings = [(n, symbol, None, None) for n, symbol in enumerate("ABCDE")]
    extra_args = (
        [create_dataframe(spark, listings, schemas.ASSET_LISTINGS)]
        if kind is FactUpsert
        else []
    )
    job = kind(spark, f"{tmp_path}/job", *extra_args)
    for prices in (
        make_three_year_prices(),
        [bar(symbol, "2003-12-21", 2) for symbol in "ABCDE"],
    ):
        existing_partitions = set(tmp_path.glob("job/*/data/*/cell=*"))
        job.start(land(yahoo_prices=prices, tiingo_prices=prices)).awaitTermination()
    written_partitions = set(tmp_path.glob("job/*/data/*/cell=*")) - existing_partitions
    assert {partition.name for partition in written_partitions} == {"cell=200312_0"}


def test_new_study_rewrites_only_a_fraction_of_forecasts(spark, tmp_path, land):
    job = ForecastErrors(spark, f"{tmp_path}/job")
    for study_ids in (range(100), [100]):
        forecasts = [
            make_forecast(study_id, 1.0, symbol=f"S{n}")
            for study_id in study_ids
            for n in range(30)
        ]
        job.start(land(forecast_log=forecasts)).awaitTermination()
    assert job.table("details", schemas.FORECAST_LOG).version().rows_written < 3000 / 4
