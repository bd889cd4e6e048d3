"""Near-duplicate detection using 64-bit SimHash and multi-index hashing.

Fingerprints are split into segments, each with its own index. Two fingerprints within the Hamming
distance are close in at least one segment, so probing a small Hamming ball there finds every pair.
See Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

import math
from collections.abc import Sequence
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.llm.corpus import batched_arrow_udf, text_or_empty
from marketloom.operators.components import find_connected_components
from marketloom.operators.keys import Lookup
from marketloom.session import materialize, materialize_with_count

BITS = 64
HASH_SEED = 42

# Shingles per batch, small enough that the per-bit counts fit in 16-bit integers.
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a non-null text as a long.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in
    the XXH64 of more than half of the shingles. Text with fewer than `shingle_words` words is
    treated as one shingle, and empty text hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return batched_arrow_udf(compute_fingerprints, "long")(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `fingerprint` and `component_id` for each row.

    `component_id` is the minimum id in the connected component, and is null only if no member has
    an id. Null and empty texts have fingerprint 0 and are matched normally. Duplicate rows and null
    ids are preserved. Other columns are ignored, and empty input produces empty output.
    """
    members = _assign_groups(docs, shingle_words, max_distance)
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to exactly one row per `near_duplicate_groups` group, preserving all columns.

    The row with the minimum id is kept. Ties, including all-null ids, are broken by text hash.
    """
    canonical_keys = (
        _assign_groups(docs, shingle_words, max_distance)
        .filter("doc_id <=> component_id")
        .groupBy("root", "doc_id")
        .agg(F.min("text_hash").alias("text_hash"))
        .select(F.struct("doc_id", "text_hash").alias("identity"))
    )
    keyed_df = docs.select(
        F.struct("*").alias("doc"), F.struct(*_row_key_columns()).alias("identity")
    )
    canonical_df = keyed_df.join(canonical_keys, "identity", "left_semi")
    return canonical_df.dropDuplicates(["identity"]).select("doc.*")


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    num_segments: int = 2,
    max_bucket_size: int | None = None,
) -> DataFrame:
    """Find all pairs (`fingerprint`, `other`) of distinct values within `max_distance` bits.

    A pair may appear more than once. Skewed buckets with more than `max_bucket_size` entries are
    not scanned. Their probes instead enumerate the Hamming ball of the remaining bits and look up
    full fingerprints, which bounds the work per fingerprint. The default limit is the size at which
    enumeration becomes cheaper than scanning.
    """
    layout = _segment_layout(max_distance, num_segments)
    index_keys = [(segment, mask, 0) for segment, (mask, _) in enumerate(layout)]
    probe_keys = [
        (segment, mask, flips)
        for segment, (mask, radius) in enumerate(layout)
        for flips in _hamming_ball(mask, radius)
    ]
    index = _with_bucket_keys(fingerprints, index_keys).selectExpr(
        "segment", "key", "fingerprint AS other"
    )
    probes = _with_bucket_keys(fingerprints, probe_keys)

    if max_bucket_size is None:
        max_bucket_size = sum(
            math.comb(BITS - BITS // num_segments, n) for n in range(max_distance + 1)
        )
    bucket_sizes = index.groupBy("segment", "key").count()
    skewed_buckets, num_skewed = materialize_with_count(
        bucket_sizes.filter(f"count > {max_bucket_size}").drop("count")
    )
    match_condition = f"""bit_count(fingerprint ^ other) <= {max_distance}
        AND (probe != fingerprint OR other < fingerprint)"""

    def scan_buckets(probe_df: DataFrame, index_df: DataFrame) -> DataFrame:
        candidates = probe_df.join(index_df, ["segment", "key"])
        return candidates.filter(match_condition).select("fingerprint", "other")

    if not num_skewed:
        return scan_buckets(probes, index)
    skewed_buckets = Lookup(skewed_buckets)
    remaining_flips = F.array(
        *(_long_array_literal(_hamming_ball(~mask, max_distance)) for mask, _ in layout)
    )
    enumerated_pairs = (
        skewed_buckets.keep(probes)
        .withColumn("flips", F.explode(remaining_flips[F.col("segment")]))
        .withColumn("other", F.expr("probe ^ flips"))
        .filter(match_condition)
        .join(fingerprints.selectExpr("fingerprint AS other"), "other", "left_semi")
    )
    scanned_pairs = scan_buckets(
        skewed_buckets.drop(probes), skewed_buckets.drop(index)
    )
    return scanned_pairs.union(enumerated_pairs.select("fingerprint", "other"))


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's key and fingerprint, with its group's minimum fingerprint and id."""
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    hashed_df = materialize(docs.select(*_row_key_columns(), fingerprint))
    # Exact duplicates share a fingerprint, so they collapse into a single node.
    nodes = materialize(
        hashed_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least"), F.count("*").alias("n")
        )
    )
    edges = materialize(find_hamming_pairs(nodes, max_distance))
    roots = find_connected_components(edges).toDF("fingerprint", "root")
    root = F.coalesce("root", "fingerprint")
    nodes_with_root = materialize(
        nodes.join(roots, "fingerprint", "left").withColumn("root", root)
    )
    # Most documents are in singleton groups, which need no label.
    groups = nodes_with_root.groupBy("root").agg(
        F.min("least").alias("label"), F.sum("n").alias("size")
    )
    labels = Lookup(groups.filter("size > 1").drop("size")).join(
        nodes_with_root.drop("least", "n"), ["root"]
    )
    labelled_df = Lookup(labels).join(hashed_df, ["fingerprint"], "left")
    return labelled_df.withColumns(
        {"root": root, "component_id": F.coalesce("label", "doc_id")}
    )


def _row_key_columns() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")]


def _simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, `lower` and `split` only recognize ASCII letters and whitespace.
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _segment_layout(max_distance: int, num_segments: int) -> list[tuple[int, int]]:
    """Return the bit mask and search radius of each segment that needs an index.

    A pair outside the radius in every segment differs in more than `max_distance` bits.
    """
    radius, remainder = divmod(max_distance, num_segments)
    bounds = [BITS * i // num_segments for i in range(num_segments + 1)]
    layout = [
        (2 ** bounds[i + 1] - 2 ** bounds[i], radius - (i > remainder))
        for i in range(num_segments)
    ]
    return [
        (mask, segment_radius) for mask, segment_radius in layout if segment_radius >= 0
    ]


def _hamming_ball(mask: int, radius: int) -> list[int]:
    """Return every XOR mask that flips at most `radius` of the bits in `mask`."""
    bits = [1 << i for i in range(BITS) if mask >> i & 1]
    return [
        sum(flipped_bits)
        for count in range(radius + 1)
        for flipped_bits in combinations(bits, count)
    ]


def _with_bucket_keys(
    fingerprints: DataFrame, keys: Sequence[tuple[int, int, int]]
) -> DataFrame:
    """Explode each fingerprint into one bucket key per (segment, mask, flips) entry.

    For each pair of nearby keys, only the probe from the higher to the lower is kept.
    """
    segments, masks, flips = zip(*keys, strict=True)
    columns = (
        _long_array_literal(segments).cast("array<int>"),
        _long_array_literal(masks),
        _long_array_literal(flips),
    )
    return (
        fingerprints.select("fingerprint", F.inline(F.arrays_zip(*columns)))
        .toDF("fingerprint", "segment", "mask", "flips")
        .withColumn("probe", F.expr("fingerprint ^ flips"))
        .filter("probe <= fingerprint")
        .selectExpr("segment", "probe & mask AS key", "fingerprint", "probe")
    )


def _long_array_literal(unsigned: Sequence[int]) -> Column:
    signed = (value - (value >> (BITS - 1) << BITS) for value in unsigned)
    return F.expr(f"array({', '.join(f'{value}L' for value in signed)})")
