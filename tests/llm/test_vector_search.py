"""Tests that top-k vector search returns exact results while pruning most exact-vector reads."""

import math

import numpy as np
import pytest

from marketloom.llm.vector_search import (
    Page,
    TopKSearch,
    quantize_embeddings,
    top_k,
    write_index,
)
from tests.llm.corpora import table, with_clashing_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    hits = []
    for query_id, query in (row for row in valid_rows if row[0] % 5 == 0):
        scored = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in valid_rows
            if n != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], start=1)
        hits += [(query_id, rank, n, -score) for rank, (score, n) in ranked]
    return sorted(hits)


def search(spark, rows: list[tuple], path, k: int = 5, **options) -> list[tuple]:
    embeddings = with_clashing_columns(
        table(spark, rows, EMBEDDINGS_SCHEMA)
    ).repartition(3)
    vectors = quantize_embeddings(embeddings)
    index = write_index(vectors, f"{path}/index", bits=3, page_rows=64)
    return sorted(
        map(
            tuple,
            top_k(index, vectors.filter("vec_id % 5 = 0"), k, **options).collect(),
        )
    )


def test_results_match_brute_force_across_pages_and_query_blocks(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = [(n, rng.normal(0, 0.2, 12).tolist()) for n in range(300)]
    rows += [(n, rows[0][1]) for n in range(300, 450)]
    rows += [rows[10], rows[11], (15, [0.5] * 12), (-5, [0.0] * 12), (None, [9.0] * 12)]
    rows += [
        (500, None),
        (505, [1.0, None]),
        (510, [math.nan]),
        (515, [-math.inf, 1.0]),
    ]
    rows += [(520, []), (525, [0.3, -0.7]), (530, [0.01] * 20), (535, [1e5, -3e5] * 6)]
    assert search(spark, rows, tmp_path, block_bytes=8000) == brute_force_top_k(rows, 5)


def test_high_dimensional_vector_does_not_pad_other_vectors(spark, tmp_path):
    rng = np.random.default_rng(8)
    rows = [
        (n, rng.normal(0, 0.1, 300_000 if n == 5 else 4).tolist()) for n in range(400)
    ]
    assert search(spark, rows, tmp_path) == brute_force_top_k(rows, 5)
    (stored_bytes,) = (
        spark.read.parquet(f"{tmp_path}/index").selectExpr("sum(length(cells))").first()
    )
    assert stored_bytes == sum(len(vector) for _, vector in rows)


@pytest.mark.parametrize(
    ("largest", "size"), [(127, 1), (128, 2), (2**15, 4), (2**31, 8)]
)
def test_pages_use_smallest_integer_dtype(largest, size):
    vectors = np.array([[largest, 0], [-largest, 1], [3, -1]])
    page = Page.from_row(Page.of(np.arange(3), vectors, bits=6).to_row(), 0)
    assert (page.exact == vectors).all() and page.exact.itemsize == size


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_rows_than_k(spark, tmp_path, count):
    rows = [(0, [1.0]), (1, [-1.0]), (2, [-0.001])][:count]
    assert search(spark, rows, tmp_path) == brute_force_top_k(rows, 5)


def test_score_bounds_prune_most_exact_reads():
    vectors = np.random.default_rng(7).integers(-128, 128, (4000, 64))
    ids = np.arange(4000)
    searcher = TopKSearch(ids[:50], vectors[:50], k=5)
    for page_slice in (slice(0, 2000), slice(2000, 4000)):
        searcher.scan(Page.of(ids[page_slice], vectors[page_slice], bits=6))
    scores = vectors[:50] @ vectors.T
    np.fill_diagonal(scores, -(2**40))
    assert (searcher.scores == np.sort(scores)[:, :-6:-1]).all()
    assert searcher.reads < 0.02 * scores.size


def test_raises_when_scores_could_overflow(spark, tmp_path):
    with pytest.raises(Exception, match="too long for 64-bit"):
        search(spark, [(0, [1e30]), (1, [1e30])], tmp_path)
