"""Corpus table schemas and helpers shared by all corpus operators.

Each row is a separate document, even if its ID is null or duplicated. Null text counts as empty.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.sources.inputs import input_path

TABLES = {
    "documents": {
        "doc_id": "long",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "long",
    },
    "labels": {"doc_id": "long", "toxic": "int"},
    "pages": {"page_id": "long", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "long", "embedding": "array<double>"},
}

WORD = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 * 10**6


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table, selecting and casting the columns in its declared schema."""
    raw_df = spark.read.parquet(input_path(data_dir, table))
    return raw_df.select(
        [F.col(name).cast(dtype) for name, dtype in TABLES[table].items()]
    )


def text_or_empty(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    """Count the words in a text column, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(column), F.lit(WORD)).cast("long")


def source_key(column: str = "source") -> Column:
    """Build a non-null join key that sorts source names by code point, with nulls last."""
    return F.coalesce(F.concat(F.lit("+"), F.col(column)), F.lit("~"))


def batched_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an `arrow_udf`, limiting the session's Arrow batch size to handle large values."""
    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(func, return_type)


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply `mapInArrow`, limiting the session's Arrow batch size to handle large values."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of `texts` of at most `max_bytes` each. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start, offset = 0, 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, offset + max_bytes, side="right")),
        )
        yield slice(start, stop)
        start, offset = stop, end_offsets[stop - 1]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their boundary offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit unless one is already configured.

    Several copies of a batch are held off-heap at once, and text fills Spark's 64 MB default.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _BATCH_BYTES)
