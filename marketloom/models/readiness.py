"""Data readiness checks that report why months are excluded from the study."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.analytics.macro import lagged_predictors
from marketloom.analytics.market import market_predictors
from marketloom.models.dataset import StudyData
from marketloom.models.design import CHANGE_FEATURES, LEVEL_FEATURES
from marketloom.universe import VOLATILITY_INDEX

# One month to train on and one to test on.
MIN_USABLE_MONTHS = 2

# Evaluated in order: each month is assigned the first matching outcome.
_OUTCOMES = {
    "no_vix": "vix IS NULL",
    "no_macro": "macro_complete IS NOT TRUE",
    "no_market": "asset_return IS NULL OR asset_volatility IS NULL",
    "no_target": "target IS NULL",
    "usable": "true",
}


def check_readiness(data: StudyData, missing_inputs: Sequence[str]) -> DataFrame:
    """Return month counts by outcome, a `ready` flag and missing inputs for each listed asset."""
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in (*LEVEL_FEATURES, *CHANGE_FEATURES)
    )
    macro_df = lagged_predictors(data.values).selectExpr(
        "month_end", f"{is_complete} AS macro_complete"
    )
    # A return outside the macro calendar is not used as the previous month's target.
    eligible_return = F.when(F.isnotnull("macro_complete"), F.col("asset_return"))
    target = F.lead(eligible_return).over(
        Window.partitionBy("symbol").orderBy("month_end")
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in _OUTCOMES.items()
    )
    counts_df = (
        market_predictors(data.prices)
        .join(F.broadcast(macro_df), "month_end", "left")
        .withColumn("target", target)
        .selectExpr("symbol", f"CASE {when_clauses} END AS outcome")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("months"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in _OUTCOMES),
        )
    )
    assets_df = (
        data.assets.select("symbol")
        .filter(F.col("symbol") != VOLATILITY_INDEX)
        .distinct()
    )
    return (
        assets_df.join(counts_df, "symbol", "left")
        .fillna(0)
        .withColumn("ready", F.col("usable") >= MIN_USABLE_MONTHS)
        .withColumn(
            "absent_inputs", F.lit(",".join(missing_inputs) or None).cast("string")
        )
    )
