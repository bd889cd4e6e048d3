"""Integrity checks for raw rows that would violate downstream constraints or be silently lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.sources.feeds import Feed


def null_counts(feed: Feed, raw: DataFrame) -> DataFrame:
    """Count the nulls in each column of a raw table. Only nulls in key columns fail the check."""
    counts = raw.selectExpr(
        "count(*) AS row_count",
        *[f"count(*) - count({name}) AS {name}" for name in raw.columns],
    )
    return (
        counts.unpivot("row_count", raw.columns, "column_name", "null_count")
        .withColumn("required", F.col("column_name").isin(feed.key))
        .selectExpr(
            f"'{feed.raw_table}' AS table_name",
            "column_name",
            "row_count",
            "null_count",
            "required",
            "NOT required OR null_count = 0 AS passed",
        )
    )


def repeated_keys(feed: Feed, raw: DataFrame) -> DataFrame:
    """Find duplicate keys. A `version_count` of 1 means the duplicates have identical values."""
    return (
        feed.keyed_rows(raw)
        .groupBy(
            F.col(feed.entity).alias("entity"), F.col(feed.date).alias("full_date")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*feed.content)).alias("version_count"),
        )
        .filter("row_count > 1")
    )


def unlisted_entities(feed: Feed, raw: DataFrame, listings: DataFrame) -> DataFrame:
    """Find symbols or series with data but no listing, and count the fact rows lost as a result.

    Raw rows are pre-aggregated by entity and day before the join to reduce skew from hot keys.
    """
    daily_counts = (
        raw.filter(F.isnotnull(feed.entity))
        .groupBy(*feed.key)
        .agg(F.count("*").alias("n"))
    )
    return (
        daily_counts.join(
            listings.select(feed.entity).distinct(), feed.entity, "left_anti"
        )
        .groupBy(F.col(feed.entity).alias("entity"))
        .agg(
            F.sum("n").alias("row_count"),
            F.count(feed.date).alias("date_count"),
            F.min(feed.date).alias("first_date"),
            F.max(feed.date).alias("last_date"),
        )
    )
