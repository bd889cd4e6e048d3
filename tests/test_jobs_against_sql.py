"""Check that every job with a reference SQL query returns the same result as that query."""

import pytest

from marketloom import catalog
from marketloom.reports import jobs as reports
from tests.support import assert_matches_sql

JOBS_WITH_SQL = sorted(catalog.jobs().keys() & catalog.sql_files().keys())

SORT_COLUMNS = {
    "market_history": ["full_date"],
    "macro_history": ["full_date"],
    "pivot_prices": ["full_date"],
    "pivot_macro": ["full_date"],
    "feature_comparison_report": ["study_id", "symbol", "position"],
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    result = catalog.jobs()[name](spark, data_dir).toArrow()
    assert result.num_rows > 0
    assert_matches_sql(result, name, data_dir)
    sort_keys = [
        tuple(row.values())
        for row in result.select(SORT_COLUMNS.get(name, [])).to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "name",
    [
        "ingest_fred",
        "quality_gate",
        "check_not_null",
        "forecast_metrics",
        "stream_monthly_bars",
    ],
)
def test_job_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(catalog.jobs()[name](spark, empty_dir), name, empty_dir)


def test_reports_read_upstream_csv_exports(spark, data_dir, empty_dir, tmp_path):
    reports.forecast_metrics(spark, data_dir, str(tmp_path))
    reports.prediction_table(spark, data_dir, str(tmp_path))
    csv_paths = {"metrics_csv": f"{tmp_path}/forecast_metrics"}
    comparison = reports.feature_comparison_report(spark, empty_dir, **csv_paths)
    assert_matches_sql(comparison, "feature_comparison_report", data_dir)
    csv_paths["predictions_csv"] = f"{tmp_path}/prediction_table"
    (expected_count,) = comparison.selectExpr(
        "count(ridge_rmse) + count(neural_rmse)"
    ).first()
    assert (
        reports.model_results_report(spark, empty_dir, **csv_paths).count()
        == expected_count
    )
