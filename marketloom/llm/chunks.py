"""Document fingerprinting with content-defined chunking.

A rolling gear hash determines chunk boundaries, so an insertion or deletion changes only nearby
chunks. Chunk sizes are normalised as in Xia et al., "FastCDC" (2016): the boundary threshold is
strict below the target chunk size and loose above it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.corpus import batched_arrow_udf

# One hash bit per window byte. A small window lets boundaries resync quickly in short texts.
WINDOW = 16
GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([n])) % 2**WINDOW for n in range(256)], np.uint16
)

# Each fingerprint entry packs the chunk length into these low bits and its digest into the rest.
_LENGTH_BITS = 12
_LENGTH_MASK = 2**_LENGTH_BITS - 1


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in UTF-8 bytes, and the bit shift for the strict and loose thresholds."""

    shortest: int = 8
    normal: int = 32
    longest: int = 256
    normalisation: int = 1

    def __post_init__(self):
        if not 0 < self.shortest <= self.normal <= self.longest <= _LENGTH_MASK:
            raise ValueError(
                f"chunk sizes must ascend from 1 to {_LENGTH_MASK} at most"
            )

    def split(self, data: bytes) -> Iterator[bytes]:
        """Split `data` into chunks. Only the last chunk can be smaller than the minimum size."""
        hashes = gear_hashes(data)
        threshold = 2**WINDOW // self.normal
        find_strict = (hashes < threshold >> self.normalisation).tobytes().find
        find_loose = (hashes < threshold << self.normalisation).tobytes().find
        min_offset = self.shortest - 1
        target_offset = self.normal - 1
        max_size = self.longest
        start, size = 0, len(data)
        while start < size:
            end = (
                find_strict(1, start + min_offset, start + target_offset) + 1
                or find_loose(1, start + target_offset, start + max_size) + 1
                or start + max_size
            )
            yield data[start:end]
            start = end


def gear_hashes(data: bytes) -> np.ndarray:
    """Compute the rolling hash `h = 2 * h + GEAR[byte]` at every byte, using window doubling."""
    hashes = GEAR.take(np.frombuffer(data, np.uint8))
    for step in range(WINDOW.bit_length() - 1):
        width = 1 << step
        hashes[width:] += hashes[:-width] << width
    return hashes


def chunk_fingerprint(text: Column, config: ChunkingConfig | None = None) -> Column:
    """Fingerprint a text as a sorted set of longs, each packing a chunk's digest and length.

    Identical texts have identical fingerprints, and a null or empty text has an empty one. The
    result depends on no other columns or rows, so the expression can be used on any DataFrame.
    """
    split = (config or ChunkingConfig()).split

    def hash_chunks(data: bytes) -> np.ndarray:
        chunks = list(split(data))
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(chunks)
        )
        lengths = np.fromiter(map(len, chunks), np.uint64, len(chunks))
        return np.unique((digests << _LENGTH_BITS | lengths).view(np.int64))

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hash_chunks(item.as_py() or b"") for item in texts], pa.list_(pa.int64())
        )

    return batched_arrow_udf(fingerprint_batch, "array<long>")(text.cast("binary"))


def containment(fingerprint: Column, other: Column) -> Column:
    """Compute the length-weighted fraction of distinct chunks in `fingerprint` also in `other`.

    An empty text scores 1 against another empty text and 0 otherwise.
    """
    overlap = F.try_divide(
        _total_chunk_length(F.array_intersect(fingerprint, other)),
        _total_chunk_length(fingerprint),
    )
    return F.coalesce(overlap, (F.size(other) == 0).cast("double"))


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], config: ChunkingConfig | None = None
) -> DataFrame:
    """Add a `fingerprint` column for `text` and compare it with each of `other_cols`.

    For each column, adds `<name>_fingerprint` and `near_<name>`, the `containment` of `text` in it.
    Existing columns with these names are overwritten. All rows are kept, including duplicates.
    """
    input_cols = {"fingerprint": "text"} | {
        f"{name}_fingerprint": name for name in other_cols
    }
    return df.withColumns(
        {
            name: chunk_fingerprint(F.col(text_col), config)
            for name, text_col in input_cols.items()
        }
    ).withColumns(
        {
            f"near_{name}": containment(
                F.col("fingerprint"), F.col(f"{name}_fingerprint")
            )
            for name in other_cols
        }
    )


def fingerprint_string(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated hexadecimal values."""
    return F.lower(
        F.array_join(F.transform(fingerprint, lambda entry: F.hex(entry)), ",")
    )


def _total_chunk_length(entries: Column) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        entries, zero, lambda total, entry: total + entry.bitwiseAND(_LENGTH_MASK)
    )
