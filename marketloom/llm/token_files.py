"""Read and write a tokenized corpus as ORC files.

Token ids use ORC's run-length integer encoding. Files are range-partitioned by `doc_id` and consist
of independently readable stripes, so Spark can split a file across tasks. Each stripe has a row
index and Bloom filters on `doc_id`, so predicate pushdown can skip files, stripes and row groups.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm.corpus import map_batches, slice_by_bytes
from marketloom.llm.parts import (
    PARTITION_BYTES,
    range_partition_documents,
    with_file_offsets,
    write_file_offsets,
)
from marketloom.llm.tokens import BATCH_BYTES, Encoder, broadcast_vocabulary

_ENCODED_SCHEMA = "doc_id long, start_in_part long, n_tokens long, ids array<int>"


@dataclass(frozen=True)
class OrcLayout:
    """Size settings for ORC files, stripes, row groups (at least 1,000 rows) and Bloom filters."""

    text_bytes_per_file: int = PARTITION_BYTES
    stripe_bytes: int = 16 * 2**20
    rows_per_group: int = 1000
    false_positive_rate: float = 0.01

    def options(self) -> dict:
        """Return the options for Spark's ORC writer."""
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_group,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_group,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.false_positive_rate,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary_path: str,
    end_id: int,
    layout: OrcLayout | None = None,
) -> None:
    """Tokenize each full `text`, append `end_id`, and write to a new directory in `doc_id` order.

    Null or empty text produces only `end_id`. Rows with duplicate ids are all written, ordered by
    text hash, and null ids sort last. Other columns are ignored. Empty input produces a directory
    that reads back as an empty DataFrame.
    """
    layout = layout or OrcLayout()
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value, end_id)
        tokens_written = 0
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], BATCH_BYTES):
                ids = encoder.encode(batch["text"][row_slice])
                offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
                tokens_written = offsets[-1]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "start_in_part": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": ids,
                    }
                )

    partitioned_df = range_partition_documents(
        docs, [F.col("doc_id")], layout.text_bytes_per_file
    )
    (
        map_batches(partitioned_df, encode_batches, _ENCODED_SCHEMA)
        .withColumn("part", F.spark_partition_id())
        .write.options(**layout.options())
        .orc(f"{path}/tokens")
    )
    write_file_offsets(
        _stored(docs.sparkSession, path), ["part"], F.sum("n_tokens"), path
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Filter the result by `doc_id` to read only the row groups that may contain those documents.
    """
    return with_file_offsets(_stored(spark, path), ["part"], path).selectExpr(
        "doc_id", "before + start_in_part AS start", "n_tokens", "ids"
    )


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_ENCODED_SCHEMA}, part int").orc(f"{path}/tokens")
