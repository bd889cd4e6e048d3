"""Split documents into training sequences with power-of-two lengths.

Each document is split into full-length sequences, and the remainder by the binary decomposition of
its length. Pieces of equal length form a bucket, so batches drawn from it need no padding or
cross-document attention masks. See Pouransari et al., "Dataset Decomposition" (2024).
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.llm.corpus import map_batches, slice_by_bytes
from marketloom.llm.parts import (
    PARTITION_BYTES,
    range_partition_documents,
    with_file_offsets,
    write_file_offsets,
)
from marketloom.llm.tokens import BATCH_BYTES, Encoder, broadcast_vocabulary

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, rank_in_part long, ids binary"


def split_power_of_two_pieces(
    doc_sizes: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of every piece, longest first within each document."""
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_sizes[:, None] // lengths
    counts[:, 1:] &= 1
    doc_indices, bucket_indices = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), len(lengths)
    )
    return doc_indices, lengths[bucket_indices]


def write_sequences(
    docs: DataFrame,
    path: str,
    vocabulary_file: str,
    end_id: int,
    max_length: int = 2048,
    order_by: Sequence[Column] | None = None,
) -> None:
    """Tokenize each full `text`, append `end_id`, and write a new dataset partitioned by length.

    Within each length, sequences are sorted by `order_by` (default `doc_id`), with nulls last and
    ties broken by a hash of the text. Null or empty text yields one piece containing only `end_id`.
    Duplicate rows are preserved. Other columns are ignored, and empty input reads back as empty.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value, end_id)
        bucket_sizes = Counter()
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], BATCH_BYTES):
                token_ids = encoder.encode(batch["text"][row_slice])
                yield _pieces(
                    batch["doc_id"][row_slice], token_ids, max_length, bucket_sizes
                )

    partitioned_docs = range_partition_documents(
        docs, order_by or [F.col("doc_id")], PARTITION_BYTES
    )
    (
        map_batches(partitioned_docs, tokenize_and_split, _PIECES_SCHEMA)
        .withColumn("part", F.spark_partition_id())
        .write.parquet(f"{path}/sequences", partitionBy="length", compression="zstd")
    )
    write_file_offsets(
        _stored(docs.sparkSession, path), ["length", "part"], F.count("*"), path
    )


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Read each sequence's `sequence_id`, `length`, `doc_id`, `start`, `doc_tokens` and `ids`.

    `sequence_id` is contiguous from 0, shortest bucket first. `start` is the token offset within
    the document. `ids` holds little-endian unsigned 32-bit integers. Filter by `length` to read one
    bucket.
    """
    return with_file_offsets(_stored(spark, path), ["length", "part"], path).selectExpr(
        "before + rank_in_part AS sequence_id",
        "length",
        "doc_id",
        "start",
        "doc_tokens",
        "ids",
    )


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Return the output of `read_sequences` as document pieces with checksums.

    Each piece fills its entire sequence, so `offset` is always 0.
    """
    return sequences.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "ids",
    )


def _pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, max_length: int, bucket_sizes: Counter
) -> pa.RecordBatch:
    """Split tokenized documents into pieces and update `bucket_sizes` in place."""
    doc_offsets = token_ids.offsets.to_numpy().astype(np.int64)
    doc_sizes = np.diff(doc_offsets)
    doc_indices, lengths = split_power_of_two_pieces(doc_sizes, max_length)
    piece_offsets = np.cumulative_sum(lengths, include_initial=True)
    ranks = np.empty_like(lengths)
    for length, count in zip(*np.unique(lengths, return_counts=True), strict=True):
        ranks[lengths == length] = bucket_sizes[length] + np.arange(count)
        bucket_sizes[length] += count
    values = token_ids.values.to_numpy().astype("<u4")
    buffers = [
        None,
        pa.py_buffer(piece_offsets * values.itemsize),
        pa.py_buffer(values),
    ]
    packed_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": piece_offsets[:-1] - doc_offsets[doc_indices],
            "length": lengths,
            "doc_tokens": doc_sizes[doc_indices],
            "rank_in_part": ranks,
            "ids": packed_ids.cast(pa.binary()),
        }
    )


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_PIECES_SCHEMA}, part int").parquet(f"{path}/sequences")
