"""Test content-defined chunking and containment scores against a byte-by-byte reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketloom.llm.chunks import (
    GEAR,
    ChunkingConfig,
    chunk_fingerprint,
    containment,
    fingerprint_string,
)
from tests.llm.corpora import generate_text, table


def reference_chunks(data: bytes) -> list[bytes]:
    chunks, start, rolling_hash = [], 0, 0
    for end, byte in enumerate(data, start=1):
        rolling_hash = (2 * rolling_hash + int(GEAR[byte])) % 2**16
        size = end - start
        zero_bits = 6 if size < 32 else 4
        if (
            size >= 8
            and rolling_hash >> (16 - zero_bits) == 0
            or size == 256
            or end == len(data)
        ):
            chunks.append(data[start:end])
            start = end
    return chunks


def scores(spark, pairs: list[tuple]) -> list[float]:
    left, right = (chunk_fingerprint(F.col(name)) for name in ("one", "other"))
    scores_df = table(spark, pairs, "one string, other string").select(
        containment(left, right)
    )
    return [score for (score,) in scores_df.collect()]


@settings(deadline=None, database=None)
@given(st.binary(max_size=600), st.integers(1, 300))
def test_chunks_match_rolling_hash_reference(data, repeats):
    data += data[:1] * repeats
    assert list(ChunkingConfig().split(data)) == reference_chunks(data)


def test_containment_is_length_weighted_overlap_of_distinct_chunks(spark):
    rng = random.Random(5)
    text = generate_text(rng, 1000)
    filler = generate_text(rng, 1000)
    pairs = [
        (text, "A shift. " + text),
        (text, filler + text + filler),
        (text + filler, text),
        (text * 3, text),
        (text, filler),
    ]
    actual = scores(spark, pairs)
    for (a, b), score in zip(pairs, actual, strict=True):
        chunks_a = set(reference_chunks(a.encode()))
        chunks_b = set(reference_chunks(b.encode()))
        assert score == pytest.approx(
            sum(map(len, chunks_a & chunks_b)) / sum(map(len, chunks_a))
        )
    assert actual == pytest.approx([1, 1, 0.5, 1, 0], abs=0.04)


def test_empty_and_null_texts_match_only_each_other(spark):
    pairs = [(None, ""), ("", None), ("", "a"), ("a", None), ("a", "a")]
    assert scores(spark, pairs) == [1, 1, 0, 0, 1]
    assert scores(spark, []) == []


def test_fingerprint_depends_only_on_text(odd_docs, odd_rows):
    rows = odd_docs.select(
        "text", fingerprint_string(chunk_fingerprint(F.col("text")))
    ).collect()
    pairs = {(text or "", fingerprint) for text, fingerprint in rows}
    assert len(rows) == len(odd_rows)
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


def test_chunk_sizes_must_be_ascending():
    with pytest.raises(ValueError, match="ascend"):
        ChunkingConfig(shortest=64, normal=32)
