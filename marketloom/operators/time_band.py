"""Aggregates over a time band join, computed without materializing the joined pairs.

A key reloaded n times on both sides has up to n * n pairs. The aggregates need only the count,
minimum, maximum and a range count of the right-side values in each left row's time band, which
sorting provides in about n log n steps.
"""

import datetime
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators.keys import Lookup
from marketloom.schemas import BIGINT, extend

# Approximate maximum number of rows per side in a tile, even for a hot key.
TILE_ROWS = 500_000

# Each key's readings are bucketed into time slots of this width, in multiples of the maximum gap.
_SLOT_WIDTH_FACTOR = 32


def aggregate_band_join(
    readings: DataFrame,
    key_cols: Sequence[str],
    max_gap: datetime.timedelta,
    tolerance_divisor: int,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Aggregate, per key, all pairs of left and right readings at most `max_gap` apart.

    `readings` must have `is_left`, a `time` in microseconds and an integer `value`, with no nulls.
    Returns `pairs`, `max_difference` and `mismatches`, the number of pairs that differ by more
    than the absolute left value divided by `tolerance_divisor`.
    """
    gap_us = max_gap // datetime.timedelta(microseconds=1)
    slot_sql = f"{{0}} - pmod({{0}}, {_SLOT_WIDTH_FACTOR * gap_us})".format
    # A right row near a slot boundary can also match left rows in the adjacent slot.
    right_slots_sql = f"array_distinct(array({slot_sql(f'time - {gap_us}')}, {slot_sql(f'time + {gap_us}')}))"
    slotted = readings.selectExpr(
        "*",
        f"explode(IF(is_left, array({slot_sql('time')}), {right_slots_sql})) AS slot",
    )
    tile_key = [*key_cols, "slot", "left_shard", "right_shard"]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, tile_ids in _rebatch_by_group(batches, tile_key):
            yield from _aggregate_left_rows(
                table, tile_ids, key_cols, gap_us, tolerance_divisor
            ).to_batches()

    metric_types = dict(pairs=BIGINT, mismatches=BIGINT, max_difference=BIGINT)
    return (
        _with_shards(slotted, [*key_cols, "slot"], tile_rows)
        .selectExpr(*tile_key, "time - slot AS time", "is_left", "value")
        .repartition(*tile_key)
        .sortWithinPartitions(F.xxhash64(*tile_key), *tile_key, "time")
        .mapInArrow(
            aggregate_partition,
            extend(readings.select(*key_cols).schema, **metric_types),
        )
        .groupBy(*key_cols)
        .agg(
            F.expr("sum(pairs) AS pairs"),
            F.expr("sum(mismatches) AS mismatches"),
            F.expr("max(max_difference) AS max_difference"),
        )
    )


def _with_shards(
    readings: DataFrame, group_cols: Sequence[str], tile_rows: int
) -> DataFrame:
    """Shard both sides of oversized groups, replicating rows to cover every pair of shards."""
    oversized = (
        readings.groupBy(*group_cols)
        .agg(
            F.expr(f"count_if(is_left) DIV {tile_rows} + 1 AS left_shards"),
            F.expr(f"count_if(NOT is_left) DIV {tile_rows} + 1 AS right_shards"),
        )
        .filter("left_shards * right_shards > 1")
    )
    shard_sql = "explode(IF({0}, array(pmod(xxhash64(time, value), {1})), sequence(0, {1} - 1)))"
    return (
        Lookup(oversized)
        .join(readings, group_cols, "left")
        .fillna(1, ["left_shards", "right_shards"])
        .withColumn("left_shard", F.expr(shard_sql.format("is_left", "left_shards")))
        .withColumn(
            "right_shard", F.expr(shard_sql.format("NOT is_left", "right_shards"))
        )
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], group_cols: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Realign sorted batches to group boundaries, yielding each table with its rows' group ids."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        group_ids = _group_numbers(batch, group_cols)
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        if last_group_start:
            complete = pa.Table.from_batches([*buffered, batch[:last_group_start]])
            yield complete, _group_numbers(complete, group_cols)
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        remainder = pa.Table.from_batches(buffered)
        yield remainder, _group_numbers(remainder, group_cols)


def _group_numbers(
    table: pa.Table | pa.RecordBatch, group_cols: Sequence[str]
) -> np.ndarray:
    changes = [
        np.asarray(pc.not_equal(table[name][1:], table[name][:-1]))
        for name in group_cols
    ]
    return np.concatenate([[0], np.any(changes, axis=0).cumsum()])


def _aggregate_left_rows(
    table: pa.Table,
    tile_ids: np.ndarray,
    key_cols: Sequence[str],
    gap_us: int,
    tolerance_divisor: int,
) -> pa.Table:
    """Return metrics for each matched left row, offsetting times so that tiles never overlap."""
    times = np.asarray(table["time"]) + tile_ids * 2 * _SLOT_WIDTH_FACTOR * gap_us
    is_left = np.asarray(table["is_left"])
    values = np.asarray(table["value"])
    start = np.searchsorted(times[~is_left], times[is_left] - gap_us, "left")
    stop = np.searchsorted(times[~is_left], times[is_left] + gap_us, "right")
    left_values = values[is_left]
    matches, max_diff = _scan_ranges(
        values[~is_left],
        start,
        stop,
        left_values,
        np.abs(left_values) // tolerance_divisor,
    )
    keys = {name: table[name].filter(is_left) for name in key_cols}
    metrics = {
        "pairs": stop - start,
        "mismatches": stop - start - matches,
        "max_difference": max_diff,
    }
    return pa.table(keys | metrics).filter(start < stop)


def _scan_ranges(
    values: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    center: np.ndarray,
    tolerance: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each range's count of values within `tolerance` of `center`, and its max difference.

    Each range is decomposed into aligned blocks of 1, 2, 4, ... values, at most two of each size.
    Values are sorted within each block so that it can be queried by binary search.
    """
    distinct, rank = np.unique(values, return_inverse=True)
    low = np.searchsorted(distinct, center - tolerance, "left")
    high = np.searchsorted(distinct, center + tolerance, "right")
    matches = np.zeros_like(center)
    max_diff = np.zeros_like(center)
    level = 0
    while (is_active := start < stop).any():
        sorted_keys = np.sort((np.arange(len(values)) >> level) * len(distinct) + rank)
        for boundary, block in ((start, start), (stop, stop - 1)):
            range_ids = np.flatnonzero(is_active & ((boundary & 1) == 1))
            key_offset = block[range_ids] * len(distinct)
            block_start = block[range_ids] << level
            matches[range_ids] += np.searchsorted(
                sorted_keys, key_offset + high[range_ids]
            )
            matches[range_ids] -= np.searchsorted(
                sorted_keys, key_offset + low[range_ids]
            )
            for extreme_key in (
                sorted_keys[block_start],
                sorted_keys[block_start + (1 << level) - 1],
            ):
                diff = np.abs(distinct[extreme_key - key_offset] - center[range_ids])
                max_diff[range_ids] = np.maximum(max_diff[range_ids], diff)
        start = (start + 1) >> 1
        stop = stop >> 1
        level = level + 1
    return matches, max_diff
