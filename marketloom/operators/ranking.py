"""Row numbers and exact medians for groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.session import materialize

# monotonically_increasing_id() stores the row index in these low bits and the partition id above.
_ROW_BITS = 33


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str = "row_no"
) -> DataFrame:
    """Add consecutive row numbers from 1, sorted by the `order_by` columns, which should be unique.

    Each task sorts and numbers one range partition, offset by the sizes of the preceding
    partitions. Only the per-partition row counts are collected to the driver.
    """
    # Range boundaries are sampled, so materialize to give both passes the same partitions.
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("place", F.monotonically_increasing_id())
    )
    partition_sql = f"CAST(shiftright(place, {_ROW_BITS}) AS INT)"
    partition_sizes = dict(sorted_df.groupBy(F.expr(partition_sql)).count().collect())
    offsets = [1]
    for index in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(index, 0))
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_sql}]"
    )
    return sorted_df.selectExpr(
        *df.columns, f"{offset_sql} + (place & {2**_ROW_BITS - 1}) AS {output_col}"
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's `median` of non-null values, averaging the middle two for even counts.

    Spark's built-in median aggregates a whole group in one task. This instead counts each distinct
    value, range-partitions the counts, and derives ranks from the totals of preceding partitions.
    """
    value_counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("n"))
    )
    partitioned = materialize(
        value_counts.repartitionByRange(*keys, value_col).withColumn(
            "part", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    partition_stats = (
        partitioned.groupBy(*keys, "part")
        .agg(F.sum("n").alias("size"))
        .withColumn(
            "below", F.sum("size").over(group_window.orderBy("part")) - F.col("size")
        )
        .withColumn("total", F.sum("size").over(group_window))
    )
    partition_window = Window.partitionBy(*keys, "part").orderBy(value_col)
    return (
        partitioned.join(
            partition_stats.filter("total BETWEEN 2 * below AND 2 * (below + size)"),
            [*keys, "part"],
        )
        .withColumn("up_to", F.col("below") + F.sum("n").over(partition_window))
        .filter("total BETWEEN 2 * (up_to - n) AND 2 * up_to")
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )
