"""Monthly levels and changes of macro series, and macro features for the modelling dataset.

The `values` input must have one non-null `value` per `series_id` and `observation_date`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketloom.functions.dates import shift_month_end
from marketloom.functions.numbers import correlation, log_growth
from marketloom.functions.text import quoted_list, slug
from marketloom.operators.timeseries import (
    forward_fill_months,
    month_range,
    pivot_by_conditions,
)
from marketloom.universe import MODEL_SERIES, RATE_SERIES


def series_month_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by month."""
    return Window.partitionBy("series_id").orderBy("month_end")


def monthly_levels(values: DataFrame) -> DataFrame:
    """Return each series' latest value per month, forward-filled to the dataset's last month."""
    reported = values.groupBy(
        "series_id", F.last_day("observation_date").alias("month_end")
    ).agg(
        F.max_by("value", "observation_date").alias("level"),
        F.max("observation_date").alias("observation_date"),
    )
    return forward_fill_months(
        reported, "series_id", until=values.agg(F.max("observation_date")).scalar()
    )


def monthly_changes(levels: DataFrame) -> DataFrame:
    """Return the monthly level, exact difference and log growth, plus a one-month lag of each."""
    level = F.col("level")
    lag_1, lag_2 = (
        F.lag("level", months).over(series_month_window()) for months in (1, 2)
    )
    return levels.select(
        "series_id",
        "month_end",
        "level",
        (level - lag_1).cast("decimal(38,6)").alias("difference"),
        log_growth(level, lag_1).alias("log_growth"),
        lag_1.alias("lag_level"),
        (lag_1 - lag_2).cast("decimal(38,6)").alias("lag_difference"),
        log_growth(lag_1, lag_2).alias("lag_log_growth"),
    )


def lagged_predictors(values: DataFrame) -> DataFrame:
    """Return the model series' monthly levels and changes, lagged by one month.

    The lag approximates publication delay: a month's value is not available within that month.
    """
    precedence = ["observation_date", "value"]
    return monthly_predictors(values, "observation_date", precedence, lag_months=1)


def monthly_predictors(
    df: DataFrame, effective_date_col: str, precedence: Sequence[str], lag_months: int
) -> DataFrame:
    """Build one row per month, with `lag_level_<id>` and `lag_change_<id>` for each model series.

    A series' level in a month is the value of its highest-ranked row by `precedence` among rows
    with `effective_date_col` in or before that month. The month range covers all of `df`,
    including non-model series.
    """
    months = month_range(df, effective_date_col)
    series = quoted_list(MODEL_SERIES)
    spine = months.selectExpr("month_end", f"explode(array({series})) AS series_id")
    latest_per_month = (
        df.filter(f"series_id IN ({series})")
        .groupBy("series_id", F.last_day(effective_date_col).alias("month_end"))
        .agg(F.max(F.struct(*precedence)).alias("newest"))
    )
    levels = spine.join(
        F.broadcast(latest_per_month), ["series_id", "month_end"], "left"
    ).withColumn("carried", F.max("newest").over(series_month_window())["value"])
    level, previous = (
        F.lag("carried", lag_months + n).over(series_month_window()) for n in (0, 1)
    )
    is_rate = F.expr(f"series_id IN ({quoted_list(RATE_SERIES)})")
    change = F.when(is_rate, level - previous).otherwise(log_growth(level, previous))
    long_df = levels.withColumns({"level": level.cast("double"), "change": change})
    pivot_specs = {
        f"lag_{measure}_{slug(name)}": (f"series_id = '{name}'", measure)
        for measure in ("level", "change")
        for name in MODEL_SERIES
    }
    return pivot_by_conditions(long_df, ["month_end"], pivot_specs)


def screen_predictors(
    changes: DataFrame, benchmark: DataFrame, min_months: int = 12
) -> DataFrame:
    """Correlate each series' lagged level and changes with the benchmark's next monthly return.

    `benchmark` must hold a single symbol's monthly returns, one row per month.
    """
    targets = benchmark.select(
        shift_month_end("month_end", -1).alias("month_end"),
        F.col("monthly_return").alias("next_return"),
    )
    features = ["lag_level", "lag_difference", "lag_log_growth"]
    pairs = changes.join(F.broadcast(targets), "month_end", "left").unpivot(
        ["series_id", "next_return"], features, "feature", "reading"
    )
    n = F.regr_count("reading", "next_return")
    paired_feature = F.expr("IF(next_return IS NULL, NULL, reading)")
    paired_return = F.expr("IF(reading IS NULL, NULL, next_return)")
    corr = F.when(n >= min_months, correlation(paired_feature, paired_return, 1e-9))
    return pairs.groupBy("series_id", "feature").agg(
        n.alias("n"), corr.alias("correlation")
    )
