"""Build chart tables from a study's result files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketloom.functions.text import quoted_list
from marketloom.models.design import MODELS, SPECIFICATIONS, prediction_column
from marketloom.operators.timeseries import pivot_by_conditions
from marketloom.reports.forecasts import COMPARISON_KEY, MODEL_KEY, unpivot_predictions
from marketloom.schemas import BIGINT, DATE, DOUBLE, FORECAST_LOG, TEXT, struct
from marketloom.sources.exports import read_csv
from marketloom.sources.tables import publish

_ERROR_METRIC_FIELDS = {"rmse": DOUBLE, "mae": DOUBLE, "r2": DOUBLE}

# Schemas of the files exported from the forecast log, which covers multiple studies.
LOGGED_METRICS_SCHEMA = struct(
    study_id=BIGINT,
    symbol=TEXT,
    specification=TEXT,
    model=TEXT,
    n=BIGINT,
    **_ERROR_METRIC_FIELDS,
)
LOGGED_FORECASTS_SCHEMA = FORECAST_LOG[:-1]

# Schemas of the files exported by a single study run.
STUDY_METRICS_SCHEMA = struct(
    symbol=TEXT,
    specification=TEXT,
    model=TEXT,
    n_train=BIGINT,
    n_test=BIGINT,
    **_ERROR_METRIC_FIELDS,
)
STUDY_PREDICTIONS_SCHEMA = struct(
    symbol=TEXT,
    date=DATE,
    actual_return=DOUBLE,
    **{
        prediction_column(spec, model): DOUBLE
        for spec in SPECIFICATIONS
        for model in MODELS
    },
)
LOGGED_PREDICTIONS_SCHEMA = StructType(
    [FORECAST_LOG["study_id"], *STUDY_PREDICTIONS_SCHEMA]
)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read a metrics export with either schema. Single-run exports get `study_id` 0."""
    return _with_study_id(
        read_csv(spark, path, LOGGED_METRICS_SCHEMA, STUDY_METRICS_SCHEMA)
    )


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Read long or wide predictions into long format. Single-run exports get `study_id` 0."""
    schemas = (
        LOGGED_FORECASTS_SCHEMA,
        LOGGED_PREDICTIONS_SCHEMA,
        STUDY_PREDICTIONS_SCHEMA,
    )
    df = _with_study_id(read_csv(spark, path, *schemas))
    return df if "prediction" in df.columns else unpivot_predictions(df)


def read_study_files(
    spark: SparkSession, study_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the predictions and metrics exported by a single study run."""
    return (
        read_csv(spark, f"{study_dir}/predictions", STUDY_PREDICTIONS_SCHEMA),
        read_csv(spark, f"{study_dir}/metrics", STUDY_METRICS_SCHEMA),
    )


def comparison_table(
    metrics: DataFrame, comparison_key: Sequence[str] = COMPARISON_KEY
) -> DataFrame:
    """Pivot both models' RMSE and R-squared to a row per comparison and standard feature set."""
    exploded_df = metrics.withColumnRenamed("specification", "entered").select(
        "*", F.posexplode(F.lit(list(SPECIFICATIONS))).alias("slot", "specification")
    )
    pivot_columns = {
        f"{prefix}_{metric}": (f"entered = specification AND model = '{model}'", metric)
        for metric in ("rmse", "r2")
        for model, prefix in MODELS.items()
    }
    numbered_df = exploded_df.withColumn("position", F.col("slot") + 1)
    return pivot_by_conditions(
        numbered_df, [*comparison_key, "specification", "position"], pivot_columns
    )


def results_table(
    forecasts: DataFrame,
    metrics: DataFrame,
    comparison_key: Sequence[str] = COMPARISON_KEY,
) -> DataFrame:
    """Return both models' errors and date ranges, with a shared axis range for comparison."""
    join_keys = [*comparison_key, *MODEL_KEY]
    standard_forecasts = forecasts.filter(F.col("model").isin(list(MODELS)))
    axis_ranges = standard_forecasts.groupBy(*join_keys).agg(*_axis_range_aggregates())
    chart_window = Window.partitionBy(*comparison_key, "specification")
    return metrics.join(axis_ranges, join_keys).select(
        *join_keys,
        "rmse",
        "mae",
        "first_month",
        "last_month",
        F.min("low").over(chart_window).alias("axis_min"),
        F.max("high").over(chart_window).alias("axis_max"),
    )


def overview_table(predictions: DataFrame, metrics: DataFrame) -> DataFrame:
    """Summarize one run's model errors, date range and axis range per symbol and feature set."""
    chart_key = ["symbol", "specification"]
    axis_ranges = (
        unpivot_predictions(predictions, ["symbol"])
        .groupBy(*chart_key)
        .agg(*_axis_range_aggregates())
    )
    pivot_columns = {
        f"{prefix}_{metric}": (f"model = '{model}'", metric)
        for model, prefix in MODELS.items()
        for metric in _ERROR_METRIC_FIELDS
    }
    position_sql = (
        f"int(array_position(array({quoted_list(SPECIFICATIONS)}), specification))"
    )
    return (
        pivot_by_conditions(metrics, [*chart_key, "n_test"], pivot_columns)
        .join(axis_ranges, chart_key)
        .selectExpr(
            *chart_key,
            f"{position_sql} AS position",
            "n_test",
            "first_month",
            "last_month",
            *pivot_columns,
            "low AS axis_min",
            "high AS axis_max",
        )
    )


def publish_study_charts(
    spark: SparkSession, study_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Publish a study run's comparison and results tables under `study_dir` and return them."""
    comparison_key = ["symbol"]
    predictions, metrics = read_study_files(spark, study_dir)
    comparison = comparison_table(metrics, comparison_key).orderBy(
        *comparison_key, "position"
    )
    results = results_table(
        unpivot_predictions(predictions, comparison_key), metrics, comparison_key
    )
    return (
        publish(comparison, f"{study_dir}/feature_comparison"),
        publish(results, f"{study_dir}/model_results"),
    )


def _axis_range_aggregates() -> list[Column]:
    return [
        F.expr("min(month_end) AS first_month"),
        F.expr("max(month_end) AS last_month"),
        F.expr("min(least(actual_return, prediction)) AS low"),
        F.expr("max(greatest(actual_return, prediction)) AS high"),
    ]


def _with_study_id(df: DataFrame) -> DataFrame:
    return df if "study_id" in df.columns else df.selectExpr("0L AS study_id", "*")
