"""Assign global offsets to a corpus's tokens or sequences in a single encoding pass.

Each task writes one range partition with local offsets starting at zero. A separate table stores
each partition's starting offset, and readers add the two to get the global offset.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.llm.corpus import text_or_empty
from marketloom.operators.keys import Lookup

PARTITION_BYTES = 128 * 2**20


def range_partition_documents(
    docs: DataFrame, order: Sequence[Column], partition_bytes: int
) -> DataFrame:
    """Return `doc_id` and `text`, range-partitioned and sorted by `order`.

    Each partition holds up to roughly `partition_bytes` of text. Nulls sort last, and ties are
    broken by text hash. The partition count is rounded up to a multiple of the default parallelism
    so that every wave of tasks uses all cores.
    """
    total_bytes = docs.select(F.sum(F.octet_length(text_or_empty()))).first()[0] or 1
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(
        total_bytes / (partition_bytes * parallelism)
    )
    sort_keys = {
        f"key_{i}": key for i, key in enumerate([*order, F.xxhash64(text_or_empty())])
    }
    sort_cols = [F.asc_nulls_last(name) for name in sort_keys]
    keyed_df = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        *(key.alias(name) for name, key in sort_keys.items()),
    )
    return (
        keyed_df.repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(sort_cols)
        .drop(*sort_keys)
    )


def write_file_offsets(
    df: DataFrame, key_cols: Sequence[str], size_agg: Column, path: str
) -> None:
    """Write each file's starting offset, the total size of all preceding files.

    Files are identified and ordered by `key_cols`, and `size_agg` computes the size of each.
    """
    start_offset = F.sum("size").over(Window.orderBy(*key_cols)) - F.col("size")
    file_sizes = df.groupBy(*key_cols).agg(size_agg.alias("size"))
    file_sizes.select(*key_cols, start_offset.alias("before")).write.parquet(
        f"{path}/starts"
    )


def with_file_offsets(df: DataFrame, key_cols: Sequence[str], path: str) -> DataFrame:
    """Add a `before` column with the starting offsets written by `write_file_offsets`."""
    return Lookup(df.sparkSession.read.parquet(f"{path}/starts")).join(
        df, key_cols, "left"
    )
