"""Calendars, gap filling and pivots for long-format time series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions.dates import month_number, shift_month_end
from marketloom.functions.text import column_names, quoted


def month_range(df: DataFrame, date_col: str) -> DataFrame:
    """Return a `month_end` row for every month from the earliest date to the latest."""
    return (
        df.selectExpr(f"min({date_col}) AS earliest", f"max({date_col}) AS latest")
        .withColumn("months", month_number("latest") - month_number("earliest"))
        .selectExpr("earliest", "explode(sequence(0, months)) AS step")
        .select(shift_month_end("earliest", "step").alias("month_end"))
    )


def forward_fill_months(
    monthly: DataFrame, entity_col: str, until: Column | None = None
) -> DataFrame:
    """Forward-fill missing months in rows keyed by entity and `month_end`.

    Generated rows have `filled` set. Each entity ends at its last row, or at the month of `until`
    if given. Each row is exploded into the months that follow it, avoiding a calendar join.
    """
    fill_end_sql = f"add_months(lead(month_end) OVER (PARTITION BY {entity_col} ORDER BY month_end), -1)"
    return (
        monthly.withColumn("until", F.col("month_end") if until is None else until)
        .withColumn("until", F.expr(f"coalesce({fill_end_sql}, until)"))
        .withColumn("repeats", month_number("until") - month_number("month_end"))
        .selectExpr("*", "explode(sequence(0, repeats)) AS step")
        .withColumn("month_end", shift_month_end("month_end", "step"))
        .selectExpr("* EXCEPT (until, repeats, step)", "step > 0 AS filled")
    )


def pivot_by_conditions(
    df: DataFrame, keys: Sequence[str], column_specs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Pivot to one row per key, taking the maximum value that meets each column's condition.

    `column_specs` maps an output column name to a SQL condition and a value column. This takes one
    shuffle, whereas `DataFrame.pivot` takes two.
    """
    agg_sql = "max({2}) FILTER (WHERE {1}) AS `{0}`".format
    return df.groupBy(*keys).agg(
        *[F.expr(agg_sql(name, *spec)) for name, spec in column_specs.items()]
    )


def pivot_entities(
    df: DataFrame,
    date_col: str,
    entity_col: str,
    value_col: str,
    entities: Sequence[str],
) -> DataFrame:
    """Pivot to one column per entity, on dates where any of them has a row. Gaps are not filled."""
    columns = column_names(entities).items()
    column_specs = {
        column: (f"{entity_col} = {quoted(entity)}", value_col)
        for column, entity in columns
    }
    return pivot_by_conditions(
        df.filter(F.col(entity_col).isin(list(entities))), [date_col], column_specs
    )
