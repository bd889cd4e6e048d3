"""Point-in-time views of macro data, based on ingestion time rather than observation period.

Values are published weeks after their period and revised for months, so using today's values in
a historical analysis introduces look-ahead bias. These functions take raw observations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.analytics.macro import monthly_predictors
from marketloom.operators.as_of import join_as_of
from marketloom.operators.timeseries import forward_fill_months
from marketloom.session import materialize
from marketloom.universe import MODEL_SERIES

OBSERVATION_KEY = ("series_id", "observation_date")

# Rank by observation date first so a late revision of an older period never overrides a newer one.
AS_OF_PRECEDENCE = ("observation_date", "ingested_at", "value")


def vintages(observations: DataFrame) -> DataFrame:
    """Build each observation's revision history with validity intervals (SCD Type 2).

    An observation can be resent and revised any number of times, so its releases are not put in
    a single window partition. Changes are detected within each ingestion day, and one summary row
    per day extends the vintage numbers and validity intervals across days.
    """
    changes = materialize(_intraday_changes(observations))
    return (
        changes.join(_day_boundaries(changes), [*OBSERVATION_KEY, "day"])
        .filter("place > 1 OR NOT continues")
        .selectExpr(
            *OBSERVATION_KEY,
            "int(counted_before + place) AS vintage_no",
            "value",
            "ingested_at AS valid_from",
            "coalesce(next_that_day, next_on_later_day) AS valid_to",
        )
    )


def revision_statistics(observations: DataFrame) -> DataFrame:
    """Summarize first-release lag and first-to-latest revision size per series."""
    per_observation = (
        observations.dropna()
        .groupBy(*OBSERVATION_KEY)
        .agg(
            # Negate the value so that min() breaks ties within a load by the largest value.
            F.expr("min(struct(ingested_at, -value AS negated)) AS earliest"),
            F.expr("max(struct(ingested_at, value)) AS latest"),
        )
        .selectExpr(
            "series_id",
            "latest.value + earliest.negated AS revision",
            "datediff(earliest.ingested_at, observation_date) AS lag_days",
        )
    )
    return per_observation.groupBy("series_id").agg(
        F.expr("count(*) AS observations"),
        F.expr("count_if(revision != 0) AS revised"),
        F.expr("CAST(sum(revision) AS DOUBLE) / count(*) AS mean_revision"),
        F.expr("CAST(sum(abs(revision)) AS DOUBLE) / count(*) AS mean_abs_revision"),
        F.expr("median(lag_days) AS median_lag_days"),
    )


def values_as_of_month_ends(observations: DataFrame) -> DataFrame:
    """Return each series' latest known value as of every month end."""
    valid_observations = observations.dropna()
    as_of_values = _latest_as_of(
        valid_observations, F.last_day("ingested_at")
    ).selectExpr(
        "series_id", "since AS month_end", "known.observation_date", "known.value"
    )
    last_ingest_date = valid_observations.agg(F.to_date(F.max("ingested_at"))).scalar()
    return forward_fill_months(as_of_values, "series_id", until=last_ingest_date).drop(
        "filled"
    )


def point_in_time_predictors(observations: DataFrame) -> DataFrame:
    """Build the macro predictors as of each month end, so no publication lag is needed."""
    return monthly_predictors(
        observations.dropna(), "ingested_at", AS_OF_PRECEDENCE, lag_months=0
    )


def with_as_of_values(
    prices: DataFrame, observations: DataFrame, series: Sequence[str] = MODEL_SERIES
) -> DataFrame:
    """As-of join daily prices to each series' latest value ingested before the price date."""
    filtered = observations.dropna().filter(F.col("series_id").isin(list(series)))
    timelines = _latest_as_of(filtered, F.date_add("ingested_at", 1)).selectExpr(
        "series_id AS timeline", "since", "known.value"
    )
    return join_as_of(prices, "price_date", timelines, series)


def _latest_as_of(valid_observations: DataFrame, effective_date: Column) -> DataFrame:
    """Return each series' latest row (`known`) as of each effective date (`since`)."""
    latest_per_date = valid_observations.groupBy(
        "series_id", effective_date.alias("since")
    ).agg(F.max(F.struct(*AS_OF_PRECEDENCE)).alias("arrived"))
    window = Window.partitionBy("series_id").orderBy("since")
    return latest_per_date.select(
        "series_id", "since", F.max("arrived").over(window).alias("known")
    )


def _intraday_changes(observations: DataFrame) -> DataFrame:
    """Return each observation's first release per day, plus same-day releases that change it."""
    intraday_window = Window.partitionBy(*OBSERVATION_KEY, "day").orderBy("ingested_at")
    return (
        observations.dropna()
        .groupBy(*OBSERVATION_KEY, "ingested_at")
        .agg(F.max("value").alias("value"))
        .withColumn("day", F.to_date("ingested_at"))
        .withColumn("previous", F.lag("value").over(intraday_window))
        .filter("NOT value <=> previous")
        .drop("previous")
        .withColumn("place", F.row_number().over(intraday_window))
        .withColumn("next_that_day", F.lead("ingested_at").over(intraday_window))
    )


def _day_boundaries(changes: DataFrame) -> DataFrame:
    """Compute each day's vintage number offset and the time of the next change on a later day.

    `continues` is true when the day's first value equals the previous ingestion day's last value.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(OBSERVATION_KEY)} ORDER BY day)"
    return (
        changes.groupBy(*OBSERVATION_KEY, "day")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min_by(value, place) AS opening"),
            F.expr("max_by(value, place) AS closing"),
            F.expr("min(ingested_at) AS opened"),
            F.expr("min(next_that_day) AS changed"),
        )
        .selectExpr("*", f"opening <=> lag(closing) {over_clause} AS continues")
        .selectExpr(
            *OBSERVATION_KEY,
            "day",
            "continues",
            f"sum(n - int(continues)) {over_clause} - n AS counted_before",
            f"lead(IF(continues, changed, opened)) IGNORE NULLS {over_clause} AS next_on_later_day",
        )
    )
