"""Pooled models, fitted once across all assets.

The pooled data is too large for a single machine. Each task reduces its partition to a Gram
matrix or a gradient, and only these small aggregates are collected.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from marketloom.functions.errors import mae, r2, rmse
from marketloom.models import perceptron, ridge, splits
from marketloom.models.design import FEATURES, SPECIFICATIONS, TARGET, feature_indices
from marketloom.operators.arrays import flatten_values, gram_matrix
from marketloom.operators.scaling import Scaling
from marketloom.schemas import BIGINT, DOUBLE, INT, TEXT, struct
from marketloom.session import run_in_parallel, materialize
from marketloom.sources.inputs import create_dataframe
from marketloom.sources.tables import Table

# Each step is a Spark job, so a task needs enough rows to justify its scheduling overhead.
TASK_ROWS = 100_000

# Maximum number of partial sums combined at each node of the tree aggregation.
FAN_IN = 64

_VECTOR = ArrayType(DOUBLE)
_SCALING_FIELDS = {"features": ArrayType(TEXT), "center": _VECTOR, "scale": _VECTOR}

RIDGE_MODELS_SCHEMA = struct(
    specification=TEXT,
    n_train=BIGINT,
    intercept=DOUBLE,
    coefficients=_VECTOR,
    **_SCALING_FIELDS,
)
NETWORK_STATES_SCHEMA = struct(
    training_id=TEXT,
    specification=TEXT,
    step=INT,
    n_train=BIGINT,
    n_test=BIGINT,
    train_rmse=DOUBLE,
    test_rmse=DOUBLE,
    weights=_VECTOR,
    momentum=_VECTOR,
    variance=_VECTOR,
    **_SCALING_FIELDS,
)


@dataclass(frozen=True)
class PooledDataset:
    """Rows for all assets with `split` and `z` columns, plus row counts, checksum and scaling."""

    rows: DataFrame
    n_train: int
    n_test: int
    checksum: int
    scaling: Scaling


def build_pooled_dataset(dataset: DataFrame) -> PooledDataset:
    """Split all assets at the same cutoff month and standardize using the training rows."""
    split_df = splits.split_by_calendar(materialize(dataset))
    checksum_columns = ", ".join(f"float({name})" for name in (*FEATURES, TARGET))
    stats_df = split_df.selectExpr(
        "count_if(split = 'train')",
        "count_if(split = 'test')",
        f"bit_xor(xxhash64(symbol, month_end, {checksum_columns}))",
    )
    stats, scaling = run_in_parallel(
        dataset.sparkSession,
        stats_df.first,
        lambda: Scaling.fit(split_df.filter("split = 'train'"), FEATURES),
    )
    scaled_df = split_df.withColumn("z", F.array(scaling.z_scores())).selectExpr(
        "symbol", "month_end", "split", "z", f"{TARGET} AS actual_return"
    )
    return PooledDataset(scaled_df, *stats, scaling)


def fit_ridge(pooled: PooledDataset) -> DataFrame:
    """Fit one ridge model per specification in a single pass over the training rows."""
    models = []
    if pooled.n_train:
        vector = F.expr("concat(array(1D), z, array(actual_return))")
        gram = gram_matrix(
            pooled.rows.filter("split = 'train'"), vector, ridge.GRAM_WIDTH
        )
        for name in SPECIFICATIONS:
            intercept, *coefficients = ridge.solve(gram[None], name)[0].tolist()
            models.append(
                (
                    name,
                    pooled.n_train,
                    intercept,
                    coefficients,
                    *astuple(pooled.scaling),
                )
            )
    return create_dataframe(pooled.rows.sparkSession, models, RIDGE_MODELS_SCHEMA)


def score_ridge(pooled: PooledDataset, models: DataFrame) -> DataFrame:
    """Compute test metrics for the small set of models returned by `fit_ridge`."""
    model_struct = "struct(specification, n_train, intercept, coefficients)"
    return (
        pooled.rows.filter("split = 'test'")
        .withColumn(
            "models", models.agg(F.expr(f"collect_list({model_struct})")).scalar()
        )
        .selectExpr("z", "actual_return", "inline(models)")
        .withColumn("prediction", ridge.prediction())
        .groupBy("specification", "n_train")
        .agg(F.count("*").alias("n_test"), rmse(), mae(), r2())
    )


def train_network(
    pooled: PooledDataset,
    specification: str,
    start: np.ndarray,
    checkpoints: Table,
    steps: int = perceptron.STEPS,
    save_every: int = 100,
) -> DataFrame:
    """Train one network on all training rows and return its checkpoints.

    The full optimizer state is appended to `checkpoints` every `save_every` steps. A rerun with
    the same data and initial weights resumes from the latest checkpoint.
    """
    run_key = (
        repr((specification, pooled.n_train, pooled.checksum)).encode()
        + start.tobytes()
    )
    training_id = hashlib.sha256(run_key).hexdigest()
    run_filter = (F.col("training_id") == training_id) & (F.col("step") <= steps)
    checkpoint = (
        checkpoints.create().read().filter(run_filter).orderBy(F.desc("step")).first()
    )
    if not pooled.n_train or (checkpoint and checkpoint.step == steps):
        return checkpoints.read().filter(run_filter)

    adam = (
        _restore_optimizer(checkpoint)
        if checkpoint
        else perceptron.Adam.start(start[None])
    )
    sizes = {"train": pooled.n_train, "test": pooled.n_test}
    blocks = {
        split: _matrix_blocks(pooled.rows, split, n, specification)
        for split, n in sizes.items()
    }

    def compute_mean(measure: Callable, split: str) -> np.ndarray:
        return _tree_sum(blocks[split], measure, adam.weights) / sizes[split]

    def save_checkpoint() -> None:
        errors = [
            math.sqrt(compute_mean(perceptron.squared_error, split)[0])
            for split in sizes
        ]
        vectors = [
            vector[0].tolist()
            for vector in (adam.weights, adam.momentum, adam.variance)
        ]
        state = (
            training_id,
            specification,
            adam.step,
            *sizes.values(),
            *errors,
            *vectors,
        )
        checkpoints.append(
            create_dataframe(
                checkpoints.spark,
                [state + astuple(pooled.scaling)],
                NETWORK_STATES_SCHEMA,
            )
        )

    try:
        if not checkpoint:
            save_checkpoint()
        while adam.step < steps:
            adam.advance(compute_mean(perceptron.error_gradient, "train"))
            if adam.step % save_every == 0 or adam.step == steps:
                save_checkpoint()
    finally:
        for cached_rdd in blocks.values():
            cached_rdd.unpersist()
    return checkpoints.read().filter(run_filter)


def _restore_optimizer(checkpoint: Row) -> perceptron.Adam:
    vectors = (
        np.array([checkpoint[name]]) for name in ("weights", "momentum", "variance")
    )
    return perceptron.Adam(*vectors, checkpoint.step)


def _matrix_blocks(rows: DataFrame, split: str, size: int, specification: str) -> RDD:
    """Return one split as cached (inputs, targets) matrices, deterministically ordered by key.

    Uses an RDD because hundreds of steps read it, and a DataFrame would be replanned and
    reconverted for each. Blocks lost with an executor are recomputed from the materialized copy.
    """
    indices = feature_indices(specification)

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = flatten_values(batch["z"]).reshape(-1, len(FEATURES))[:, indices]
            matrix = np.column_stack([z, batch["actual_return"].to_numpy()])
            yield pa.record_batch({"matrix": [matrix.tobytes()]})

    def deserialize_block(row: Row) -> tuple[np.ndarray, np.ndarray]:
        matrix = np.frombuffer(row.matrix).reshape(-1, len(indices) + 1)
        return perceptron.as_inputs(matrix[:, :-1]), matrix[None, :, -1].copy()

    serialized_df = (
        rows.filter(F.col("split") == split)
        .repartition(max(math.ceil(size / TASK_ROWS), 2), "symbol", "month_end")
        .sortWithinPartitions("symbol", "month_end")
        .mapInArrow(serialize_batches, "matrix binary")
    )
    return (
        materialize(serialized_df)
        .rdd.map(deserialize_block)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )


def _tree_sum(blocks: RDD, measure: Callable, weights: np.ndarray) -> np.ndarray:
    """Sum `measure` over all blocks with a fixed-order tree aggregation, so reruns match exactly."""

    def sum_partition(
        index: int, partition: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[tuple]:
        yield index, sum(
            measure(weights, inputs, targets) for inputs, targets in partition
        )

    def sum_in_order(partial_sums: Iterable[tuple]) -> np.ndarray:
        return sum(value for _, value in sorted(partial_sums))

    sums_rdd = blocks.mapPartitionsWithIndex(sum_partition)
    while (num_partitions := sums_rdd.getNumPartitions()) > FAN_IN:
        grouped_rdd = sums_rdd.groupBy(
            lambda pair: pair[0] // FAN_IN, math.ceil(num_partitions / FAN_IN), int
        )
        sums_rdd = grouped_rdd.mapValues(sum_in_order)
    return sum_in_order(sums_rdd.collect())
