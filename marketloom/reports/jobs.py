"""Entry points for the reports. Each reads the `forecast_log` table from `data_dir`.

Output is written to `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
The two chart reports also accept the exports of `forecast_metrics`, `prediction_table` and
`compare_models`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.reports import charts, forecasts
from marketloom.session import run_in_parallel, output_folder
from marketloom.sources.exports import export_csv
from marketloom.sources.inputs import read_input
from marketloom.sources.tables import publish


def forecast_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every logged study with RMSE, MAE and R-squared, and export the metrics as CSV."""
    metrics = forecasts.score(_read_current_forecasts(spark, data_dir))
    return export_csv(metrics, f"{output_folder(spark, output_dir)}/forecast_metrics")


def prediction_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each month's actual return and the six models' predictions as a wide-format CSV."""
    wide_df = forecasts.pivot_predictions(_read_current_forecasts(spark, data_dir))
    return export_csv(wide_df, f"{output_folder(spark, output_dir)}/prediction_table")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each feature set and model has the lowest RMSE or a positive R-squared."""
    return forecasts.leaderboard(
        forecasts.score(_read_current_forecasts(spark, data_dir))
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest trading on each model's forecasts against a buy-and-hold benchmark."""
    return forecasts.backtest(_read_current_forecasts(spark, data_dir))


def model_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the errors of the neural network and ridge models differ significantly."""
    return forecasts.diebold_mariano_test(_read_current_forecasts(spark, data_dir))


def feature_comparison_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metrics_csv: str | None = None,
) -> DataFrame:
    """Publish metrics by feature set and model, from `metrics_csv` or else the forecast log."""
    output_root = output_folder(spark, output_dir)
    sort_columns = [*forecasts.COMPARISON_KEY, "position"]
    comparison = charts.comparison_table(
        _read_or_export_metrics(spark, data_dir, output_root, metrics_csv)
    )
    return publish(
        comparison.orderBy(*sort_columns), f"{output_root}/feature_comparison"
    ).orderBy(*sort_columns)


def model_results_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    predictions_csv: str | None = None,
    metrics_csv: str | None = None,
) -> DataFrame:
    """Publish error metrics and axis ranges. Omitted CSVs are exported from the forecast log."""
    output_root = output_folder(spark, output_dir)
    predictions, metrics = run_in_parallel(
        spark,
        lambda: _read_or_export_predictions(
            spark, data_dir, output_root, predictions_csv
        ),
        lambda: _read_or_export_metrics(spark, data_dir, output_root, metrics_csv),
    )
    return publish(
        charts.results_table(predictions, metrics), f"{output_root}/model_results"
    )


def _read_current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.current_forecasts(read_input(spark, data_dir, "forecast_log"))


def _read_or_export_metrics(
    spark: SparkSession, data_dir: str, output_root: str, csv_path: str | None
) -> DataFrame:
    if csv_path:
        return charts.read_metrics(spark, csv_path)
    return forecast_metrics(spark, data_dir, output_root)


def _read_or_export_predictions(
    spark: SparkSession, data_dir: str, output_root: str, csv_path: str | None
) -> DataFrame:
    if csv_path:
        return charts.read_forecasts(spark, csv_path)
    forecasts_df = _read_current_forecasts(spark, data_dir).select(
        charts.LOGGED_FORECASTS_SCHEMA.names
    )
    return export_csv(forecasts_df, f"{output_root}/forecasts")
