"""Tests for warehouse loads across runs: idempotency, failure recovery and quarantined rows."""

import re

import pandas as pd
import pytest

from marketloom import cli, schemas
from marketloom.models import jobs as models
from marketloom.models.design import MODELS, prediction_column
from marketloom.operators.constraints import ConstraintError
from marketloom.plans import dimensions, jobs, stars
from marketloom.plans import refresh as refreshing
from marketloom.plans.history import RunLog, get_table_lineage
from marketloom.plans.incremental import MONTHLY_RETURNS_SCHEMA
from marketloom.plans.refresh import RefreshResult, refresh
from marketloom.plans.warehouse import Warehouse
from marketloom.quality.gate import (
    QualityGateError,
    check_curated,
    require_checks_passed,
)
from marketloom.quality.jobs import row_lineage
from marketloom.session import using_settings
from marketloom.sources.inputs import create_dataframe, read_listings, starter_listings
from marketloom.sources.tables import Table
from marketloom.universe import MODEL_SERIES
from tests.odd_rows import (
    bar,
    make_fred_body,
    make_observation,
    make_three_year_prices,
    make_tiingo_body,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    rows_of,
    parse_timestamp,
    write_tables,
)

LANDED_AT = parse_timestamp("2003-01-01")


def fail_next_commit(patch: pytest.MonkeyPatch, table_name: str) -> None:
    """Make the next commit of a table that already has rows fail."""
    original_publish = Table._publish

    def publish_or_fail(self, version):
        if self.path.endswith(table_name) and self.version().folders:
            raise OSError("cluster lost")
        original_publish(self, version)

    patch.setattr(Table, "_publish", publish_or_fail)


def test_ingest_is_idempotent_and_limited_to_requested_series(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        fred_observations=[make_observation(name, "2001-01-01", 1) for name in "ABC"],
        fred_payloads=[
            (1, "A", LANDED_AT, 200, make_fred_body(("2001-02-01", "2"))),
            (2, "B", LANDED_AT, 500, "sorry"),
            (3, "C", LANDED_AT, 200, make_fred_body()),
        ],
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    for _ in range(2):
        raw_df = jobs.ingest_fred(spark, input_dir, warehouse.root, series=["A", "B"])
        assert_rows_equal(
            raw_df.select("series_id", "value"), [("A", 2), ("B", 1), ("C", 1)]
        )
    expected_quarantine = [(2, "B", LANDED_AT, 500, "sorry", "HTTP status 500")]
    assert_rows_equal(warehouse.read("quarantine.fred_payloads"), expected_quarantine)
    expected_counts = [("A", 1, 0, 1, 1), ("B", 1, 1, None, 0)]
    assert_rows_equal(warehouse.read("reports.fred_load_counts"), expected_counts)


def test_initial_ingest_copies_existing_data_without_a_shuffle(spark, tmp_path):
    series_ids = [f"S{i}" for i in range(40)]
    input_dir = write_tables(
        tmp_path / "in",
        fred_observations=[
            make_observation(series_id, "2001-01-01", 1) for series_id in series_ids
        ],
        fred_payloads=[(1, "S0", LANDED_AT, 200, make_fred_body())],
    )
    existing_df = spark.read.parquet(f"{input_dir}/fred_observations.parquet").where(
        "series_id != 'S0'"
    )
    raw_df = jobs.ingest_fred(spark, input_dir, f"{tmp_path}/warehouse")

    def group_series_by_file(df):
        series_files = df.selectExpr(
            "input_file_name() AS file", "series_id"
        ).toPandas()
        return sorted(series_files.groupby("file").series_id.agg(list))

    assert group_series_by_file(raw_df) == group_series_by_file(existing_df)
    assert all(f"{tmp_path}/warehouse" in file for file in raw_df.inputFiles())


def test_failed_load_does_not_publish_report_or_quarantine(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(
        tmp_path / "in",
        yahoo_prices=[bar("A", "2001-01-02", 5)] * 2,
        fred_payloads=[(1, "A", LANDED_AT, 200, make_fred_body(("2001-02-01", "2")))],
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    jobs.load_staging_market(spark, input_dir, warehouse.root)
    fail_next_commit(monkeypatch, "raw/fred_observations")
    fail_next_commit(monkeypatch, "staging/market_prices")
    for job in (jobs.ingest_fred, jobs.load_staging_market):
        with pytest.raises(OSError, match="cluster lost"):
            job(spark, input_dir, warehouse.root)
    assert not warehouse.has("reports.fred_load_counts")
    assert warehouse.table("quarantine.market_prices").version().number == 1


def test_missing_listings_raise_unless_starter_listings_are_enabled(spark, tmp_path):
    assert (
        read_listings(spark, str(tmp_path), "asset_listings", starter=True).count() == 3
    )
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_listings(spark, str(tmp_path), "asset_listings", starter=False)


def test_dimension_surrogate_keys_are_stable(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    starter_df = starter_listings(spark, "asset_listings")
    dimensions.add_members(warehouse, dimensions.ASSETS, starter_df)
    new_listings = [
        (-9, "QQQ", "Renamed", "Fund"),
        (-5, "ZZZ", None, None),
        (-1, "AAA", None, None),
    ]
    for _ in range(2):
        listings_df = create_dataframe(spark, new_listings, schemas.ASSET_LISTINGS)
        assets_df = dimensions.add_members(warehouse, dimensions.ASSETS, listings_df)
    unchanged = [(1, "SPY", "ETF"), (2, "QQQ", "ETF"), (3, "^VIX", "Index")]
    assert_rows_equal(
        assets_df.drop("asset_name"), [*unchanged, (4, "ZZZ", None), (5, "AAA", None)]
    )


def test_series_with_null_attributes_are_rejected(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    listings_df = create_dataframe(
        spark, [(1, "A", "Name", None, "Monthly")], schemas.SERIES_LISTINGS
    )
    with pytest.raises(ConstraintError):
        dimensions.add_members(warehouse, dimensions.SERIES, listings_df)
    assert warehouse.read("curated.dim_macro_series").isEmpty()


def test_load_with_duplicate_keys_leaves_fact_table_unchanged(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    listings_df = starter_listings(spark, "asset_listings")
    rows = [
        (source, *bar("SPY", "2001-01-02", 5)[:-1]) for source in ("yahoo", "tiingo")
    ]
    staged_df = create_dataframe(spark, rows, schemas.STAGED_PRICES)
    stars.load_market_star(warehouse, staged_df, listings_df)
    with pytest.raises(ConstraintError):
        stars.load_market_star(warehouse, staged_df.union(staged_df), listings_df)
    assert stars.read_market_history(warehouse, "tiingo", ["SPY"]).count() == 1
    assert stars.read_market_history(warehouse, symbols=["QQQ"]).isEmpty()


def test_every_quality_check_can_fail(spark):
    market_df = spark.sql(
        "VALUES (1, 1, 'a', 0), (1, 1, NULL, -1), (NULL, 1, 'a', NULL), (1, NULL, 'a', 5)"
    ).toDF("date_key", "asset_key", "source", "adjusted_close")
    macro_df = spark.sql("VALUES (1, NULL), (1, 1)").toDF(
        "date_key", "macro_series_key"
    )
    report_df = check_curated(
        market_df, macro_df, spark.sql("VALUES 'GS10', 'gs10'").toDF("series_id")
    )
    assert_rows_equal(
        report_df,
        [
            ("market_keys", 3, 0, False),
            ("positive_prices", 2, 0, False),
            ("macro_keys", 1, 0, False),
            ("series_count", 1, 7, False),
        ],
    )
    with pytest.raises(QualityGateError, match="series_count: expected 7, found 1"):
        require_checks_passed(report_df)


def test_crashed_refresh_resumes_from_failed_step(spark, tmp_path, monkeypatch):
    input_dir = write_tables(
        tmp_path / "in",
        tiingo_prices=[bar("SPY", "2001-01-02", 5)],
        tiingo_payloads=[
            (1, "SPY", LANDED_AT, 200, make_tiingo_body(("2001-01-03", 6)))
        ],
        asset_listings=[(1, "SPY", None, None)],
        series_listings=[(n, name, "", "", "") for n, name in enumerate(MODEL_SERIES)],
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    assert refresh(warehouse, input_dir, ingest_landed=False) == RefreshResult(1, True)

    def crash(*args):
        raise OSError("cluster lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(refreshing, "load_market_star", crash)
        refresh(warehouse, input_dir)
    assert_rows_equal(warehouse.read("staging.market_prices").select("close"), [(6,)])
    assert_rows_equal(warehouse.read("curated.fact_market").select("close"), [(5,)])

    assert refresh(warehouse, input_dir) == RefreshResult(2, True)
    assert_rows_equal(warehouse.read("curated.fact_market").select("close"), [(6,)])
    assert_rows_equal(
        warehouse.read("curated.dim_date").select("date_key"),
        [(20010102,), (20010103,)],
    )
    single_attempt_loads = [
        "ingest_yahoo",
        "ingest_tiingo",
        "ingest_fred",
        "staging",
        "macro_star",
        "quality",
    ]
    assert_rows_equal(
        RunLog(warehouse)
        .read()
        .where("run_id = 2")
        .select("load", "attempt", "status")
        .distinct(),
        [(load, 1, "succeeded") for load in single_attempt_loads]
        + [("market_star", 1, "failed"), ("market_star", 2, "succeeded")],
    )
    lineage = dict(get_table_lineage(warehouse).drop("version").collect())
    assert lineage["curated.fact_market"] == "run 2, market_star, attempt 2"
    assert lineage["curated.dim_asset"] == "run 1, market_star, attempt 1"


def test_upsert_prices_is_idempotent(spark, data_dir, tmp_path):
    first_df, second_df = (
        jobs.upsert_prices(spark, data_dir, str(tmp_path)) for _ in range(2)
    )
    assert rows_of(first_df.select("action").distinct()) == [
        ("insert",),
        ("keep",),
        ("update",),
    ]
    assert rows_of(second_df.select("action").distinct()) == [("keep",)]
    assert rows_of(second_df.drop("action")) == rows_of(first_df.drop("action"))


def test_incremental_monthly_returns_match_full_rebuild(spark, data_dir, tmp_path):
    first_df, second_df = (
        jobs.refresh_monthly_returns(spark, data_dir, str(tmp_path)) for _ in range(2)
    )
    assert rows_of(first_df.select("action").distinct()) == [
        ("delete",),
        ("insert",),
        ("update",),
    ]
    assert rows_of(second_df) == rows_of(first_df)
    stored_df = Table(
        spark, f"{tmp_path}/monthly_returns", MONTHLY_RETURNS_SCHEMA
    ).read()
    assert_matches_sql(stored_df, "monthly_returns", data_dir)


def test_monthly_returns_process_all_loads_after_long_gap_between_runs(spark, tmp_path):
    prices = [bar("A", "2001-01-02", 4, "2001-01-02")]
    new_prices = [
        bar("A", "2001-02-02", 5, "2001-02-02"),
        bar("B", "2003-01-02", 1, "2003-01-02"),
    ]
    for i, rows in enumerate([prices, prices + new_prices]):
        input_dir = write_tables(tmp_path / f"in-{i}", yahoo_prices=rows)
        changes_df = jobs.refresh_monthly_returns(spark, input_dir, f"{tmp_path}/out")
    assert_rows_equal(
        changes_df.select("symbol", "monthly_return"), [("A", 0.25), ("B", None)]
    )


@pytest.mark.parametrize("table", ["monthly_returns", "progress"])
def test_interrupted_update_publishes_same_changes_on_retry(
    spark, tmp_path, monkeypatch, table
):
    prices = [bar("A", f"2001-0{month}-02", 4, "2001-04-02") for month in (1, 2, 3, 4)]
    input_dir = write_tables(
        tmp_path / "in", yahoo_prices=[*prices, bar("A", "2001-04-03", 5)]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="cluster lost"):
        fail_next_commit(patch, table)
        jobs.refresh_monthly_returns(spark, input_dir, f"{tmp_path}/out")
    changes_df = jobs.refresh_monthly_returns(spark, input_dir, f"{tmp_path}/out")
    assert_rows_equal(changes_df, [("A", day("2001-04-30"), "update", 5, 0.25)])
    returns_table = Table(
        spark, f"{tmp_path}/out/monthly_returns", MONTHLY_RETURNS_SCHEMA
    )
    assert (returns_table.version().rows_written, returns_table.read().count()) == (
        1,
        4,
    )


def test_replacing_price_history_deletes_stale_months(spark, tmp_path):
    initial_prices = [
        bar("A", date, 4, "2001-03-01") for date in ("2001-01-02", "2001-02-02")
    ]
    for i, rows in enumerate(
        [initial_prices, [bar("A", "2001-02-02", 4, "2001-03-02")]]
    ):
        input_dir = write_tables(tmp_path / f"in-{i}", yahoo_prices=rows)
        changes_df = jobs.refresh_monthly_returns(spark, input_dir, f"{tmp_path}/out")
    expected = [
        (day("2001-01-31"), "delete", None, None),
        (day("2001-02-28"), "update", 4, None),
    ]
    assert_rows_equal(changes_df.drop("symbol"), expected)


def test_new_day_rewrites_only_its_month_partition(spark, tmp_path):
    body = make_tiingo_body(("2003-12-21", 2))
    payloads = [
        (n, symbol, parse_timestamp("2004-01-01"), 200, body)
        for n, symbol in enumerate("ABCDE")
    ]
    input_dir = write_tables(
        tmp_path / "in",
        tiingo_prices=make_three_year_prices(),
        tiingo_payloads=payloads,
    )
    assert jobs.upsert_prices(spark, input_dir, f"{tmp_path}/out").count() == 5 * (
        72 + 1
    )
    merged_table = Table(
        spark, f"{tmp_path}/out/merged/tiingo_prices", schemas.RAW_PRICES
    )
    assert merged_table.version().rows_written == 5 * (2 + 1)


def test_deliveries_are_applied_exactly_once_after_crash(spark, tmp_path, monkeypatch):
    later_ts = parse_timestamp("2003-01-02T23:59")
    prices = [bar(symbol, f"2001-01-0{n}", n) for symbol in "AB" for n in (1, 2, 3)]
    history_body = make_tiingo_body(
        ("2001-01-02", 2), ("2001-01-03", 9), *[("2001-01-04", 4)] * 2
    )
    input_dir = write_tables(
        tmp_path / "in",
        yahoo_prices=prices,
        tiingo_prices=prices,
        fred_observations=[make_observation("S", "2001-01-01", 1)],
        asset_listings=[(1, "A", None, None), (2, "B", None, None)],
        series_listings=[(1, "S", "", "", "")],
        tiingo_payloads=[
            (1, "A", LANDED_AT, 200, history_body),
            (2, "UNLISTED", LANDED_AT, 200, make_tiingo_body(("2001-01-05", 1))),
            (3, "B", later_ts, 200, "[]"),
        ],
        yahoo_downloads=[(1, "A", later_ts, None)],
        fred_payloads=[(1, "S", later_ts, 200, make_fred_body(("2001-01-01", None)))],
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="cluster lost"):
        fail_next_commit(patch, "fact_market")
        jobs.update_warehouse(spark, input_dir, warehouse.root)
    for _ in range(2):
        assert_rows_equal(
            jobs.update_warehouse(spark, input_dir, warehouse.root),
            [
                ("tiingo", LANDED_AT.date(), 2, 1, 1, 1, 6),
                ("tiingo", later_ts.date(), 1, 0, 0, 3, 3),
                ("yahoo", later_ts.date(), 0, 0, 0, 0, 6),
                ("fred", later_ts.date(), 1, 0, 1, 0, 1),
            ],
        )
    assert_matches_sql(warehouse.control_totals(), "build_warehouse", input_dir)
    assert_rows_equal(
        warehouse.read("quarantine.market_prices").select("close", "copies"), [(4, 1)]
    )
    # The last delivery only deletes a symbol's price history, so it writes no rows.
    for name in ("raw.tiingo_prices", "staging.market_prices", "curated.fact_market"):
        assert warehouse.table(name).version().rows_written == 0
        assert warehouse.table(name).version().patches


def test_study_builds_chart_table_from_landed_responses(spark, sample_dir, tmp_path):
    root = f"{tmp_path}/warehouse"
    weights_path = f"{sample_dir}/network_weights.parquet"
    chart_rows = models.warehouse_study(
        spark, sample_dir, f"{tmp_path}/study", root
    ).collect()
    assert chart_rows and [row.position for row in chart_rows] == [1, 2, 3] * (
        len(chart_rows) // 3
    )
    files = (tmp_path / "study" / "predictions").glob("*.csv")
    exported = pd.concat(pd.read_csv(file, keep_default_na=False) for file in files)
    for row in chart_rows:
        predictions = exported[exported.symbol == row.symbol]
        ridge, neural = (
            predictions[prediction_column(row.specification, model)] for model in MODELS
        )
        values = pd.concat([predictions.actual_return, ridge, neural])
        assert (row.n_test, str(row.last_month)) == (
            len(predictions),
            predictions.date.max(),
        )
        assert (row.axis_min, row.axis_max) == pytest.approx(
            (values.min(), values.max())
        )
        assert row.ridge_mae == pytest.approx(
            (ridge - predictions.actual_return).abs().mean()
        )
        assert row.neural_mae == pytest.approx(
            (neural - predictions.actual_return).abs().mean()
        )

    assert_rows_equal(
        models.warehouse_study(spark, root, f"{tmp_path}/study", weights=weights_path),
        chart_rows,
    )
    assert RunLog(Warehouse(spark, root)).latest_run() == 1


class TestBuiltWarehouse:
    """Tests that share a warehouse built from dirty data through the CLI."""

    @pytest.fixture(scope="class")
    @staticmethod
    def warehouse(spark, data_dir, tmp_path_factory):
        root = str(tmp_path_factory.mktemp("warehouse"))
        command = [
            "refresh",
            "--data-dir",
            data_dir,
            "--warehouse",
            root,
            "--skip-ingest",
        ]
        assert cli.main([*command, "--stop-after", "staging"]) == 0
        assert cli.main(command) == 1
        return Warehouse(spark, root)

    def test_failed_checks_are_recorded_without_rollback(self, warehouse, data_dir):
        assert cli.main(["check", "--warehouse", warehouse.root]) == 1
        assert_matches_sql(warehouse.read("reports.quality"), "quality_gate", data_dir)
        assert_matches_sql(
            warehouse.read("curated.fact_market"), "load_curated_market", data_dir
        )
        assert RunLog(warehouse).outcomes(1)["quality"] == "checks_failed"

    def test_staging_and_quarantine_account_for_all_raw_rows(self, warehouse):
        (quarantined_count,) = (
            warehouse.read("quarantine.market_prices").selectExpr("sum(copies)").first()
        )
        raw_df = warehouse.read("raw.yahoo_prices").union(
            warehouse.read("raw.tiingo_prices")
        )
        assert (
            warehouse.read("staging.market_prices").count() + quarantined_count
            == raw_df.count()
        )

    def test_study_reads_from_star_schemas(self, spark, warehouse, data_dir):
        features_df = models.monthly_features(spark, warehouse.root)
        assert_matches_sql(features_df, "monthly_features", data_dir)

    def test_history_queries_prune_partitions_and_push_down_filters(
        self, spark, warehouse, data_dir
    ):
        assert_matches_sql(
            jobs.macro_history(spark, warehouse.root), "macro_history", data_dir
        )
        history_df = jobs.market_history(spark, warehouse.root, symbols=["SPY", "^VIX"])
        fact_files = [file for file in history_df.inputFiles() if "fact_market" in file]
        assert fact_files and all(
            warehouse.root in file and "=yahoo_" in file for file in fact_files
        )
        with using_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            plan = history_df._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"PushedFilters.*In\(asset_key, \[\d+,\d+\]", plan)

    def test_other_jobs_read_the_raw_layer_and_the_dimensions(
        self, spark, warehouse, data_dir
    ):
        assert_matches_sql(row_lineage(spark, warehouse.root), "row_lineage", data_dir)

    def test_sql_and_history_commands(self, warehouse, capsys):
        statement = """
            SELECT symbol, count(*)
            FROM curated.fact_market JOIN curated.dim_asset USING (asset_key)
            WHERE symbol = 'FOUR' GROUP BY symbol"""
        assert cli.main(["sql", "--warehouse", warehouse.root, statement]) == 0
        assert cli.main(["history", "--warehouse", warehouse.root]) == 0
        stdout = capsys.readouterr().out
        assert "|FOUR  |120 " in stdout and "run 1, macro_star, attempt 1" in stdout


def test_run_history_records_every_curated_table(spark, sample_dir, tmp_path):
    history_df = jobs.run_history(spark, sample_dir, str(tmp_path))
    current_df = history_df.where(
        "is_current AND role = 'output' AND table_name LIKE 'curated.%'"
    )
    writes_by_table = {row.table_name: row for row in current_df.collect()}
    assert len(writes_by_table) == 5 and all(
        row.duration_seconds > 0 for row in writes_by_table.values()
    )
    facts_df = Warehouse(spark, str(tmp_path)).read("curated.fact_macro")
    assert writes_by_table["curated.fact_macro"].rows_written == facts_df.count()
