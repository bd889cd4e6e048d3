"""Shuffle rows uniformly at random into exactly sized shards, with a single exchange.

First, a communication matrix of row counts per sender and receiver is sampled from the distribution
that a uniform permutation would induce. Each sender then permutes its rows to fill its quotas, and
each receiver permutes its incoming rows. See Gustedt, "Efficient Sampling of Random Permutations"
(2008). A sender is a materialized partition or a block of rows from one file, so it is stable when
executors are added or removed. A receiver is a *segment*, a contiguous range of slots in one shard,
so a shard does not have to fit in a single task.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketloom.session import materialize, shuffle_partitions

# monotonically_increasing_id() stores the row number in these low bits and the partition id above.
_ROW_BITS = 33
# Number of rows per block when permuting a file's rows.
_BLOCK_ROWS = 2**20


def shuffle_into_shards(
    rows: DataFrame, num_shards: int, seed: int = 0, from_files: bool = False
) -> DataFrame:
    """Randomly shuffle rows, assigning each a zero-based `shard` and `slot` within that shard.

    Shard sizes differ by at most one row, with larger shards first. Assignment ignores row values,
    so nulls, long texts and duplicates need no special handling. Existing `shard` and `slot`
    columns are replaced, and empty input produces empty output. The result is deterministic for a
    given seed, set of senders and number of shuffle partitions.

    The input is counted and then read again, so it is materialized first. Set `from_files` to skip
    this for direct Parquet scans. Filtered input and other sources are still materialized.
    """
    indexed_df = _with_senders(rows, from_files)
    sender_stats = (
        indexed_df.groupBy("sender")
        .agg(F.count("*").alias("size"), (F.max("offset") + 1).alias("extent"))
        .orderBy("sender")
        .select(F.xxhash64("sender").alias("key"), "size", "extent")
        .toArrow()
    )
    sender_keys, sender_sizes, extents = (
        column.to_numpy() for column in sender_stats.columns
    )
    if (sender_sizes != extents).any():
        return shuffle_into_shards(rows, num_shards, seed)

    segments_per_shard = math.ceil(shuffle_partitions(rows.sparkSession) / num_shards)
    base_size, remainder = divmod(int(sender_sizes.sum()), num_shards)
    shard_sizes = base_size + (np.arange(num_shards) < remainder)
    segment_sizes = np.diff(
        np.outer(shard_sizes, np.arange(segments_per_shard + 1)) // segments_per_shard
    ).ravel()
    shard_size_sql = f"({base_size}L + int(shard < {remainder}))"
    first_slot = F.expr(
        f"segment % {segments_per_shard} * {shard_size_sql} DIV {segments_per_shard}"
    )

    segment_window = Window.partitionBy("shard", "segment")
    permutation_window = segment_window.orderBy(
        F.xxhash64(F.lit(seed), "place"), "place"
    )
    return (
        indexed_df.select(
            "row",
            _assign_shuffle_positions(
                sender_keys, sender_sizes, segment_sizes, seed
            ).alias("dealt"),
        )
        .select("row", "dealt.*")
        .repartitionById(len(segment_sizes), "segment")
        .withColumn("shard", F.expr(f"int(segment DIV {segments_per_shard})"))
        .withColumn("slot", first_slot + F.row_number().over(permutation_window) - 1)
        .select("row.*", "shard", "slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by `shard`, with one file per segment, and read it back."""
    sharded_df.write.parquet(path, partitionBy="shard", compression="zstd")
    return (
        sharded_df.sparkSession.read.schema(sharded_df.schema)
        .parquet(path)
        .select(sharded_df.columns)
    )


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, num_draws: int
) -> np.ndarray:
    """Draw `num_draws` items without replacement and return the number drawn per category.

    NumPy's multivariate hypergeometric sampler is limited to a billion items. To support any
    population size, this treats each item as having a uniform random key and selects the lowest
    keys using binomial counts below a pivot, as in quickselect.
    """
    sampled = np.zeros_like(counts)
    while num_draws:
        below_pivot = rng.binomial(counts, num_draws / counts.sum())
        if below_pivot.sum() > num_draws:
            counts = below_pivot
        else:
            sampled = sampled + below_pivot
            counts = counts - below_pivot
            num_draws = num_draws - below_pivot.sum()
    return sampled


def communication_matrix_row(
    sender_sizes: np.ndarray, receiver_sizes: np.ndarray, sender: int, seed: int
) -> np.ndarray:
    """Sample one sender's row of the communication matrix with the given row and column sums.

    The senders are repeatedly bisected, sampling each half's share of the receivers' capacity.
    Tasks recompute shared draws from the same seed, so the full matrix is never held in memory.
    """
    low, high = 0, len(sender_sizes)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        lower_counts = sample_hypergeometric(
            rng, receiver_sizes, sender_sizes[low:middle].sum()
        )
        if sender < middle:
            receiver_sizes, high = lower_counts, middle
        else:
            receiver_sizes = receiver_sizes - lower_counts
            low = middle
    return receiver_sizes


def _with_senders(rows: DataFrame, from_files: bool) -> DataFrame:
    """Return each `row` with its `sender` and `offset` within it, both stable across reads.

    Scan partitions are not stable, because Spark splits files by the number of available cores.
    """
    if from_files and (metadata := _file_metadata(rows)) is not None:
        offset = metadata["row_index"] % _BLOCK_ROWS
        sender = F.struct(metadata["file_path"], metadata["row_index"] - offset)
    else:
        rows = materialize(rows)
        sender = F.spark_partition_id()
        offset = F.monotonically_increasing_id() % 2**_ROW_BITS
    row = F.struct(*(rows[f"`{name}`"] for name in rows.drop("shard", "slot").columns))
    return rows.select(row.alias("row"), sender.alias("sender"), offset.alias("offset"))


def _file_metadata(rows: DataFrame) -> Column | None:
    """Return the `_metadata` column, or None if the source does not expose `row_index`."""
    try:
        metadata = rows.metadataColumn("_metadata")
        rows.select(metadata["row_index"])
    except AnalysisException:
        return None
    return metadata


def _assign_shuffle_positions(
    sender_keys: np.ndarray,
    sender_sizes: np.ndarray,
    segment_sizes: np.ndarray,
    seed: int,
) -> Column:
    """Return a struct of each row's target `segment` and unique input position, `place`.

    Only the sender key and offset are sent to Python, not the row data.
    """

    def assign_segments(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        sender, segments = None, None
        for batch in batches:
            row_keys, offsets = (column.to_numpy() for column in batch)
            row_segments = np.empty(len(offsets), np.int32)
            positions = np.empty_like(offsets)
            sender_boundaries = np.flatnonzero(np.diff(row_keys)) + 1
            for start, stop in pairwise([0, *sender_boundaries, len(offsets)]):
                if sender is None or sender_keys[sender] != row_keys[start]:
                    (sender,) = np.flatnonzero(sender_keys == row_keys[start])
                    quotas = communication_matrix_row(
                        sender_sizes, segment_sizes, sender, seed
                    )
                    segments = np.repeat(np.arange(len(quotas), dtype=np.int32), quotas)
                    np.random.default_rng([seed, sender, sender + 1]).shuffle(segments)
                row_segments[start:stop] = segments[offsets[start:stop]]
                positions[start:stop] = sender << _ROW_BITS | offsets[start:stop]
            yield pa.StructArray.from_arrays(
                [row_segments, positions], ["segment", "place"]
            )

    return F.arrow_udf(assign_segments, "segment int, place long")(
        F.xxhash64("sender"), "offset"
    )
