"""Tests that operators assigning positional row numbers are deterministic across task retries."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from marketloom.llm import packing, sharding
from marketloom.llm.sharding import shuffle_into_shards
from marketloom.llm.tokens import vocabulary_file
from marketloom.session import using_settings
from tests.support import rows_of


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Documents in three Parquet files with many row groups, allowing different input splits."""
    data_dir = tmp_path_factory.mktemp("files")
    for start in range(0, 600, 200):
        rows = [
            {"doc_id": n, "text": "a " * (n % 9)} for n in range(start, start + 200)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows), data_dir / f"{start}.parquet", row_group_size=20
        )
    return spark.read.parquet(str(data_dir))


def make_stable_and_flaky_docs(docs):
    """Return the documents and a flaky copy that forces task retries.

    Every task that reads the copy's text column fails at the end of its first attempt.
    """

    def fail_once(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return docs, docs.withColumn("text", F.arrow_udf(fail_once, "string")("text"))


def with_cores(spark, num_cores: int):
    """Return a context manager that makes Spark split files as if it had `num_cores` cores."""
    settings = {
        "spark.sql.leafNodeDefaultParallelism": num_cores,
        "spark.sql.files.openCostInBytes": 0,
    }
    return using_settings(spark, settings)


def test_sharding_is_deterministic_across_task_retries(docs):
    stable_df, flaky_df = (
        shuffle_into_shards(df, 4, from_files=True)
        for df in make_stable_and_flaky_docs(docs)
    )
    assert rows_of(flaky_df) == rows_of(stable_df)


def test_sharding_is_deterministic_when_parallelism_drops_after_counting(
    spark, docs, monkeypatch
):
    monkeypatch.setattr(sharding, "_BLOCK_ROWS", 64)
    with with_cores(spark, 9):
        expected = rows_of(shuffle_into_shards(docs, 4, from_files=True))
        sharded_df = shuffle_into_shards(docs, 4, from_files=True)
    with with_cores(spark, 2):
        assert rows_of(sharded_df) == expected
        assert Counter(row.shard for row in sharded_df.collect()) == dict.fromkeys(
            range(4), 150
        )


def test_filtered_input_produces_exact_shard_sizes(docs):
    rows = shuffle_into_shards(
        docs.filter("doc_id % 3 = 0"), 4, from_files=True
    ).collect()
    positions = sorted((row.shard, row.slot) for row in rows)
    assert positions == [(shard, slot) for shard in range(4) for slot in range(50)]


def test_sequence_ids_are_deterministic_across_task_retries(spark, docs, tmp_path):
    results = []
    for i, df in enumerate(make_stable_and_flaky_docs(docs)):
        path = f"{tmp_path}/{i}"
        packing.write_sequences(df, path, vocabulary_file("word_bpe_49k.json"), 1)
        results.append(rows_of(packing.read_sequences(spark, path)))
    assert results[0] == results[1]
