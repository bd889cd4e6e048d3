"""Skew-tolerant joins against lookup tables."""

import math
from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.session import materialize, materialize_with_metric, shuffle_partitions

# Session config key and default for the lookup broadcast threshold, in bytes.
BROADCAST_LIMIT_KEY = "spark.marketloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Keys below this fraction of the rows are never salted, regardless of the partition count.
_MIN_HOT_KEY_SHARE = 1 / 5000

# Per-row hash table overhead, excluding the row's values.
_ENTRY_BYTES = 32

# Maximum number of 64-bit words in the duplicate-key Bloom filter. The false positive rate stays
# low up to ten keys per word.
_FILTER_WORDS = 2**20


class Lookup:
    """A materialized lookup table with a size estimate, for joining to large tables.

    It should have few rows per key.
    """

    def __init__(self, entries: DataFrame):
        size_sql = f"coalesce(sum(octet_length(CAST(struct(*) AS STRING)) + {_ENTRY_BYTES}), 0)"
        self.entries, self.size = materialize_with_metric(entries, F.expr(size_sql))
        self._is_small = self.size <= broadcast_limit(entries.sparkSession)
        # The entries are materialized and immutable, so results are safe to memoize.
        self.distinct_values = cache(partial(distinct_values, self.entries))

    def join(self, rows: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Inner or left join `rows` to the lookup without sending all of a hot key to one task.

        A small lookup is broadcast. Otherwise a top-k sketch finds the hot keys in `rows`, and
        only those keys are salted.
        """
        if self._is_small:
            return rows.join(F.broadcast(self.entries), list(on), how)
        num_salts = _salts_per_key(rows, on)
        # Include the partition id so that identical rows can get different salts.
        salt = F.pmod(F.hash(*rows.columns, F.spark_partition_id()), num_salts)
        replicated_df = self.entries.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        joined_df = rows.withColumn("salt", salt).join(
            replicated_df.hint("merge"), [*on, "salt"], how
        )
        return joined_df.drop("salt")

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match an entry on all lookup columns (left semi join)."""
        return self.join(rows, self.entries.columns, "left_semi").select(rows.columns)

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match no entry (left anti join). Rows with a null key are kept."""
        return self.join(rows, self.entries.columns, "left_anti").select(rows.columns)


class DuplicateKeyFilter:
    """A Bloom filter of duplicate keys, built by shuffling only the key columns.

    The filter is broadcast and bounded in size; each key sets three bits in one word. `is_hot` is
    true when a row's key has more than half the average number of duplicate rows per partition.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        self._hash = F.xxhash64(*key)
        counts_df = (
            rows.groupBy(*key).agg(F.count("*").alias("_rows")).filter("_rows > 1")
        )
        duplicates_df, total_rows = materialize_with_metric(
            counts_df.select(self._hash.alias("hash"), "_rows"), F.sum("_rows")
        )
        positions_df = duplicates_df.select(_bloom_filter_position(F.col("hash")))
        self._words = materialize(
            positions_df.groupBy("_word").agg(F.bit_or("_bits").alias("_set"))
        )
        hot_keys_df = duplicates_df.filter(
            F.col("_rows") * _pieces(rows.sparkSession) > total_rows
        )
        self.is_hot = self._hash.isin([row.hash for row in hot_keys_df.collect()])

    def flag(self, rows: DataFrame, flag_column: str) -> DataFrame:
        """Add a column that is true for all duplicate keys, with occasional false positives."""
        positions_df = rows.select("*", *_bloom_filter_position(self._hash))
        joined_df = positions_df.join(F.broadcast(self._words), "_word", "left")
        return joined_df.select(
            *rows.columns, F.expr("(_set & _bits) <=> _bits").alias(flag_column)
        )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold for `Lookup.size`, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES)))


def distinct_values(rows: DataFrame | Lookup, expression: str) -> frozenset:
    """Collect the distinct values of a low-cardinality SQL expression, such as a bucket number."""
    if isinstance(rows, Lookup):
        return rows.distinct_values(expression)
    return frozenset(
        value for (value,) in rows.selectExpr(expression).distinct().collect()
    )


def has_hot_key(rows: DataFrame, key: Sequence[str]) -> Column:
    """Return a predicate for keys larger than half an average partition (at most 5,000 keys)."""
    return _salts_per_key(rows, key) > 1


def _bloom_filter_position(key_hash: Column) -> list[Column]:
    """Return a key's word index (`_word`) and bitmask (`_bits`) in the Bloom filter."""
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    mask1, mask2, mask3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), n) for n in bit_positions
    )
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(_FILTER_WORDS))
    return [
        word_index.alias("_word"),
        mask1.bitwiseOR(mask2).bitwiseOR(mask3).alias("_bits"),
    ]


def _pieces(spark: SparkSession) -> int:
    """Return the hot-key threshold divisor: twice the shuffle partition count, up to a cap."""
    return min(2 * shuffle_partitions(spark), int(1 / _MIN_HOT_KEY_SHARE))


def _salts_per_key(rows: DataFrame, on: Sequence[str]) -> Column:
    """Return the number of salt buckets per key, so that none exceeds half an average partition."""
    num_buckets = _pieces(rows.sparkSession)
    key_hash = f"xxhash64({', '.join(on)})"
    sketch = f"approx_top_k({key_hash}, {num_buckets}, {20 * num_buckets})"
    top_keys, total_rows = rows.selectExpr(sketch, "count(*)").first()
    hot_keys = [
        (key, math.ceil(n * num_buckets / total_rows))
        for key, n in top_keys
        if n * num_buckets > total_rows
    ]
    when_clauses = " ".join(
        f"WHEN {key}L THEN {num_salts}" for key, num_salts in hot_keys
    )
    return F.expr(f"CASE {key_hash} {when_clauses} ELSE 1 END" if hot_keys else "1")
