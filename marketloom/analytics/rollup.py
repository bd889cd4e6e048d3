"""Rollups of the market facts over the star schema's dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LEVELS = ("source", "asset_type", "year", "quarter")


def volume_rollup(staged: DataFrame, assets: DataFrame) -> DataFrame:
    """Roll up fact counts, asset counts and volume by source, asset type, year and quarter.

    `depth` is the number of grouping levels below source, which distinguishes a subtotal from a
    null asset type. There is no grand total because the sources describe the same trades. Facts
    are pre-aggregated per source, asset and quarter before the join and the rollup.
    """
    quarterly = staged.groupBy(
        "source",
        "symbol",
        F.year("price_date").alias("year"),
        F.quarter("price_date").alias("quarter"),
    ).agg(
        F.expr("count(*) AS facts"),
        F.expr("sum(CAST(volume AS DECIMAL(38, 0))) AS volume"),
    )
    grouping_sets = [list(_LEVELS[: depth + 1]) for depth in range(len(_LEVELS))]
    return (
        quarterly.join(assets.select("symbol", "asset_type"), "symbol")
        .groupingSets(grouping_sets, *_LEVELS)
        .agg(
            F.expr(f"{len(_LEVELS) - 1} - bit_count(grouping_id()) AS depth"),
            F.expr("sum(facts) AS fact_rows"),
            F.expr("count(DISTINCT symbol) AS asset_count"),
            F.expr("sum(volume) AS total_volume"),
        )
        .select(
            "source", "depth", *_LEVELS[1:], "fact_rows", "asset_count", "total_volume"
        )
    )
