"""Spark session setup, checkpointing and parallelism helpers."""

from __future__ import annotations

import gc
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoint_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("marketloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may fall back to a temporary folder: on a cluster, files there would be
    lost with their machine.
    """
    sc = spark.sparkContext
    with _checkpoint_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and not _is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder shared by all executors"
                )
            sc.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="marketloom-")
            )
        return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a unique path under the checkpoint directory."""
    return output_dir or f"{shared_folder(spark)}/job-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that the result survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint `df` and return it with an aggregate metric observed in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(df.observe(observation, metric.alias("measure")))
    return checkpointed_df, observation.get["measure"]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and return it with its row count."""
    return materialize_with_metric(df, F.count("*"))


def trigger_context_cleanup(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark removes unreferenced broadcasts and shuffles.

    The ContextCleaner only removes them after a GC, which it requests every 30 minutes by default.
    """
    gc.collect()
    spark._jvm.System.gc()


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count for work whose cost cannot be estimated from its input size.

    A cluster may scale up, so there the larger of the core and shuffle partition counts is used.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if _is_local(spark) else max(cores, shuffle_partitions(spark))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition `df` if it has too few partitions, to parallelize expensive work on few files."""
    parallelism = get_parallelism(df.sparkSession)
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, waiting for all to finish before raising any error."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))
