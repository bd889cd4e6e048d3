"""Forecast evaluation and model comparison.

A `forecasts` DataFrame has one row per comparison key, `specification`, `model` and `month_end`.
The comparison key identifies what the models are compared on: a symbol within a study.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.functions.errors import mae, r2, rmse, squared_error
from marketloom.functions.numbers import is_finite
from marketloom.models.design import (
    MODELS,
    NETWORK,
    RIDGE,
    SPECIFICATIONS,
    prediction_column,
)
from marketloom.operators.dedupe import deduplicate_by_key
from marketloom.operators.ranking import exact_medians
from marketloom.operators.timeseries import pivot_by_conditions
from marketloom.session import materialize

COMPARISON_KEY = ("study_id", "symbol")
MODEL_KEY = ("specification", "model")
FORECAST_KEY = (*COMPARISON_KEY, *MODEL_KEY, "month_end")

# Differences within these tolerances are floating-point noise, not real model differences.
_ERROR_TIE_TOLERANCE = 1e-12
_R2_ZERO_TOLERANCE = 1e-9


def current_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the latest log entry with a finite actual return and prediction for each forecast."""
    valid_df = forecast_log.filter(is_finite("actual_return") & is_finite("prediction"))
    return deduplicate_by_key(
        valid_df, FORECAST_KEY, ["logged_at", "prediction", "actual_return"]
    )


def score(
    forecasts: DataFrame, comparison_key: Sequence[str] = COMPARISON_KEY
) -> DataFrame:
    """Compute the forecast count and error metrics per comparison, specification and model."""
    return forecasts.groupBy(*comparison_key, *MODEL_KEY).agg(
        F.count("*").alias("n"), rmse(), mae(), r2()
    )


def pivot_predictions(
    forecasts: DataFrame, comparison_key: Sequence[str] = COMPARISON_KEY
) -> DataFrame:
    """Pivot forecasts to wide format, with one row per comparison key and `date`.

    Each row holds the actual return and the predictions of the six standard models.
    """
    standard_forecasts = forecasts.filter(
        F.col("specification").isin(list(SPECIFICATIONS))
        & F.col("model").isin(list(MODELS))
    )
    pivot_columns = {"actual_return": ("true", "actual_return")}
    for specification in SPECIFICATIONS:
        for model in MODELS:
            matches_model = f"specification = '{specification}' AND model = '{model}'"
            pivot_columns[prediction_column(specification, model)] = (
                matches_model,
                "prediction",
            )
    return pivot_by_conditions(
        standard_forecasts.withColumnRenamed("month_end", "date"),
        [*comparison_key, "date"],
        pivot_columns,
    )


def unpivot_predictions(
    wide_df: DataFrame, comparison_key: Sequence[str] = COMPARISON_KEY
) -> DataFrame:
    """Unpivot the wide format of `pivot_predictions` to long format, dropping null predictions."""
    stack_entries = [
        f"'{specification}', '{model}', {prediction_column(specification, model)}"
        for specification in SPECIFICATIONS
        for model in MODELS
    ]
    return wide_df.selectExpr(
        *comparison_key,
        "date AS month_end",
        "actual_return",
        f"stack({len(stack_entries)}, {', '.join(stack_entries)}) AS (specification, model, prediction)",
    ).filter("prediction IS NOT NULL")


def leaderboard(metrics: DataFrame) -> DataFrame:
    """Summarize performance per specification and model across all comparisons.

    Ties for the lowest RMSE all count as wins. The model key has low cardinality, so medians are
    computed without collecting each group's rows in one task.
    """
    metrics = materialize(metrics)
    min_rmse = F.min("rmse").over(Window.partitionBy(*COMPARISON_KEY))
    return (
        metrics.withColumn("won", F.col("rmse") <= min_rmse + _ERROR_TIE_TOLERANCE)
        .groupBy(*MODEL_KEY)
        .agg(
            F.count("*").alias("contests"),
            F.count_if("won").alias("wins"),
            F.avg("rmse").alias("mean_rmse"),
            F.count_if(F.col("r2") > _R2_ZERO_TOLERANCE).alias("positive_r2"),
        )
        .join(exact_medians(metrics, MODEL_KEY, "r2"), list(MODEL_KEY), "left")
        .selectExpr(
            *MODEL_KEY,
            "contests",
            "wins",
            "mean_rmse",
            "median AS median_r2",
            "positive_r2",
        )
    )


def backtest(forecasts: DataFrame) -> DataFrame:
    """Backtest a strategy that is long only after a positive forecast against buy-and-hold.

    Portfolio value starts at 1 in cash and is floored at 0. There are no transaction costs, and
    cash earns no interest. Each group has at most one forecast per month, so the collected array
    stays small.
    """
    growth_factor_sql = "greatest(1 + m.actual_return, 0D)"
    portfolio_value_sql = f"s.wealth * IF(m.held, {growth_factor_sql}, 1D)"
    final_state_sql = f"""aggregate(
        months,
        struct(false AS held, 0L AS trades, 1D AS wealth, 1D AS holding, 1D AS peak, 1D AS trough),
        (s, m) -> struct(
            m.held AS held,
            s.trades + int(m.held != s.held) AS trades,
            {portfolio_value_sql} AS wealth,
            s.holding * {growth_factor_sql} AS holding,
            greatest(s.peak, {portfolio_value_sql}) AS peak,
            least(s.trough, {portfolio_value_sql} / s.peak) AS trough))"""
    month_struct_sql = "struct(month_end, prediction > 0 AS held, actual_return)"
    return (
        forecasts.groupBy(*COMPARISON_KEY, *MODEL_KEY)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(prediction > 0) AS held_months"),
            F.expr(f"sort_array(collect_list({month_struct_sql})) AS months"),
        )
        .withColumn("final", F.expr(final_state_sql))
        .selectExpr(
            "* EXCEPT (months, final)",
            "final.trades",
            "final.wealth - 1 AS strategy_return",
            "final.holding - 1 AS hold_return",
            "final.trough - 1 AS max_drawdown",
        )
    )


def diebold_mariano_test(forecasts: DataFrame) -> DataFrame:
    """Run a paired t-test on the monthly squared errors of the neural network and ridge models.

    This is the Diebold-Mariano test for one-step forecasts. A positive `mean_gap` favours ridge.
    """
    losses = forecasts.withColumn("loss", squared_error())
    pivot_columns = {
        alias: (f"model = '{model}'", "loss") for model, alias in MODELS.items()
    }
    loss_diff = F.col(MODELS[NETWORK]) - F.col(MODELS[RIDGE])
    n = F.count("*")
    mean = F.avg(loss_diff)
    stddev = F.stddev_samp(loss_diff)
    t_statistic = F.when(stddev >= _ERROR_TIE_TOLERANCE, mean * F.sqrt(n) / stddev)
    return (
        pivot_by_conditions(
            losses, [*COMPARISON_KEY, "specification", "month_end"], pivot_columns
        )
        .filter(loss_diff.isNotNull())
        .groupBy(*COMPARISON_KEY, "specification")
        .agg(n.alias("n"), mean.alias("mean_gap"), t_statistic.alias("t_statistic"))
    )
