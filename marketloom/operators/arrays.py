"""Convert array columns between Arrow and NumPy, and sum NumPy results across partitions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flatten_values(lists: pa.Array) -> np.ndarray:
    """Flatten an arbitrarily nested Arrow list array into a NumPy array."""
    return pc.list_flatten(lists, recursive=True).to_numpy(zero_copy_only=False)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list."""
    return pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)


def split_lists(lists: pa.Array, *row_shape: int) -> list[np.ndarray]:
    """Convert each list to a NumPy array whose elements have shape `row_shape`."""
    end_offsets = np.cumsum(list_lengths(lists))
    return np.split(flatten_values(lists).reshape(-1, *row_shape), end_offsets)[:-1]


def to_lists(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to Arrow, with one nested list per entry along the first axis."""
    lists = pa.array(values.ravel())
    for width in reversed(values.shape[1:]):
        lists = pa.ListArray.from_arrays(np.arange(0, len(lists) + 1, width), lists)
    return lists


def gram_matrix(df: DataFrame, vector: Column, width: int) -> np.ndarray:
    """Sum the outer product of each row's vector with itself. Intended for short vectors."""

    def compute_partial_gram(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        blocks = (
            flatten_values(batch.column(0)).reshape(-1, width) for batch in batches
        )
        return sum((block.T @ block for block in blocks), np.zeros((width, width)))

    return sum_over_partitions(
        df.select(vector.alias("vector")), compute_partial_gram, (width, width)
    )


def sum_over_partitions(
    df: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `partition_func` to each partition and sum the results element-wise.

    The aggregation runs in Spark, so only the final sum is collected to the driver.
    """

    def emit_nonzero_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = partition_func(batches).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": partial_sum[nonzero_indices]}
        )

    cells = (
        df.mapInArrow(emit_nonzero_cells, "cell bigint, total double")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    return total
