"""Ingestion volume, freshness and reconciliation metrics for a single feed's raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.sources.feeds import Feed

# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
_SKETCH_BITS = 15

# Tracking this many symbols limits each count's error to about 0.05% of the total row count.
_MAX_TRACKED_SYMBOLS = 5000


def daily_loads(feed: Feed, raw: DataFrame) -> DataFrame:
    """Count rows, entities, and new and resent keys per load date, with the max new-key delay."""
    daily_key_counts = (
        raw.filter("ingested_at IS NOT NULL")
        .groupBy(*feed.key, F.to_date("ingested_at").alias("load_date"))
        .agg(F.count("*").alias("n"))
    )
    has_key = F.isnotnull(feed.entity) & F.isnotnull(feed.date)
    first_load_date = F.min("load_date").over(Window.partitionBy(*feed.key))
    return (
        daily_key_counts.withColumn(
            "is_new", F.when(has_key, F.col("load_date") == first_load_date)
        )
        .groupBy("load_date")
        .agg(
            F.expr("sum(n) AS row_count"),
            F.expr(f"count(DISTINCT {feed.entity}) AS entity_count"),
            F.expr("count_if(is_new) AS new_keys"),
            F.expr("count_if(NOT is_new) AS resent_keys"),
            F.expr(
                f"max(IF(is_new, datediff(load_date, {feed.date}), NULL)) AS max_delay_days"
            ),
        )
    )


def freshness(feed: Feed, raw: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute the days each listed entity lags the feed's latest date (null if never loaded)."""
    valid_df = feed.keyed_rows(raw).filter(F.isnotnull(feed.measure))
    latest_per_entity = valid_df.groupBy(feed.entity).agg(
        F.max(feed.date).alias("last_date"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    latest_feed_date = valid_df.agg(F.max(feed.date)).scalar()
    return (
        listings.select(feed.entity)
        .distinct()
        .join(latest_per_entity, feed.entity, "left")
        .withColumnRenamed(feed.entity, "entity")
        .withColumn("days_behind", F.datediff(latest_feed_date, "last_date"))
    )


def row_fates(feed: Feed, raw: DataFrame, listings: DataFrame) -> DataFrame:
    """Break down each load's row count into null-key, superseded, unlisted and fact rows."""
    raw_counts = raw.groupBy("ingested_at").agg(
        F.expr("count(*) AS received"),
        F.expr(f"count_if({feed.entity} IS NULL OR {feed.date} IS NULL) AS keyless"),
    )
    listed_entities = (
        listings.select(feed.entity).distinct().withColumn("listed", F.lit(True))
    )
    deduplicated_counts = (
        feed.keyed_rows(raw)
        .groupBy(*feed.key)
        .agg(F.max("ingested_at").alias("ingested_at"))
        .join(listed_entities, feed.entity, "left")
        .groupBy("ingested_at")
        .agg(F.expr("count(*) AS surviving"), F.expr("count(listed) AS facts"))
    )
    return (
        raw_counts.unionByName(deduplicated_counts, allowMissingColumns=True)
        .fillna(0)
        .groupBy("ingested_at")
        .agg(
            F.expr("sum(received) AS raw_rows"),
            F.expr("sum(keyless) AS null_key_rows"),
            F.expr("sum(received - keyless - surviving) AS superseded_rows"),
            F.expr("sum(surviving - facts) AS unlisted_rows"),
            F.expr("sum(facts) AS fact_rows"),
        )
    )


def yearly_profile(feed: Feed, raw: DataFrame) -> DataFrame:
    """Count rows and estimate distinct entities and keys per year in one scan with HyperLogLog."""
    approx_distinct_sql = f"hll_sketch_estimate(hll_sketch_agg(xxhash64({{}}), {_SKETCH_BITS})) AS {{}}".format
    return (
        feed.keyed_rows(raw)
        .groupBy(F.year(feed.date).alias("year"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(approx_distinct_sql(feed.entity, "approx_entities")),
            F.expr(approx_distinct_sql(", ".join(feed.key), "approx_keys")),
        )
    )


def heavy_entities(feed: Feed, raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Find entities that account for at least `share` of the rows, using a frequent-items sketch.

    The threshold is 25% below `share` so that estimation error cannot exclude a heavy hitter.
    """
    threshold = 0.75 * share
    return (
        raw.filter(F.isnotnull(feed.entity))
        .selectExpr(
            f"approx_top_k({feed.entity}, {int(2 / threshold)}, {_MAX_TRACKED_SYMBOLS}) AS heaviest",
            "count(*) AS total_rows",
        )
        .selectExpr(f"inline(heaviest) AS ({feed.entity}, approx_rows)", "total_rows")
        .filter(F.col("approx_rows") >= F.col("total_rows") * threshold)
    )
