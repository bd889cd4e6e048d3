"""Tests for physical plan properties that determine whether a job scales to large data."""

import re

import pytest

from marketloom import catalog
from marketloom.analytics import jobs as analytics
from marketloom.models import jobs as models


def get_query_plan(df, capsys) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", 1000)
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("monthly_returns", 2),
        ("max_drawdown", 2),
        ("adjustment_events", 2),
        ("vendor_reconciliation", 1),
        ("vendor_agreement", 2),
        ("macro_revisions", 2),
    ],
)
def test_number_of_shuffles(spark, sample_dir, capsys, name, shuffles):
    assert (
        get_query_plan(catalog.jobs()[name](spark, sample_dir), capsys).count(
            "Exchange "
        )
        == shuffles
    )


def test_scan_pushes_down_symbol_filter_and_prunes_columns(spark, sample_dir, capsys):
    (scan,) = re.findall(
        "FileScan.*", get_query_plan(analytics.pivot_prices(spark, sample_dir), capsys)
    )
    assert "In(symbol, [SPY,^VIX])" in scan and "volume" not in scan


def test_partial_aggregation_runs_before_first_shuffle(spark, sample_dir, capsys):
    plan = get_query_plan(analytics.monthly_returns(spark, sample_dir), capsys)
    assert "partial_max" in plan.rpartition("Exchange ")[2]


def test_top_movers_applies_group_limit_before_shuffle(spark, sample_dir, capsys):
    plan = get_query_plan(analytics.monthly_top_movers(spark, sample_dir), capsys)
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_as_of_join_uses_broadcast_hash_join(spark, sample_dir, capsys):
    plan = get_query_plan(analytics.prices_with_known_macro(spark, sample_dir), capsys)
    assert re.findall(r"\w+Join|CartesianProduct", plan) == ["BroadcastHashJoin"]


@pytest.mark.parametrize("job", [analytics.daily_returns, models.ridge_predict])
def test_prices_are_fully_scanned_only_once(spark, sample_dir, capsys, job):
    scans = re.findall(
        "FileScan.*yahoo_prices.*", get_query_plan(job(spark, sample_dir), capsys)
    )
    full_scans = [
        scan for scan in scans if not re.search(r"[\[ ]EqualTo\(symbol,\^VIX", scan)
    ]
    assert len(full_scans) == 1 and len(scans) <= 2


@pytest.mark.parametrize("job", [models.ridge_predict, models.rolling_origin_ridge])
def test_ridge_is_fitted_once_and_scored_without_a_shuffle(
    spark, sample_dir, capsys, job
):
    plan = get_query_plan(job(spark, sample_dir), capsys)
    assert re.findall(r"\w+EvalPython", plan) == ["ArrowEvalPython"]
    scoring_plan = plan.partition("ArrowEvalPython")[0].rpartition("partial_avg")[2]
    assert "Generate" in scoring_plan and "Exchange" not in scoring_plan
    assert set(re.findall(r"\w+Join|CartesianProduct", plan)) == {"BroadcastHashJoin"}
