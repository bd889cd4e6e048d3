"""Exact top-k inner product search using a vector-approximation file (VA-file).

Each vector is quantized to a grid cell. Scanning the cells gives lower and upper bounds on every
score; exact vectors are then read in descending order of upper bound, until no remaining candidate
can beat the kth result. See Weber, Schek and Blott (1998). Distance here is the negated score, so
their lower bound on a distance is an upper bound on a score.

The index is a table of pages, each with its own grid, so it needs no training and any task can
search any page. Queries are broadcast in blocks of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.operators.ranking import add_global_row_number
from marketloom.session import output_folder

_PAGES_SCHEMA = "ids array<long>, marks binary, cells binary, exact binary"
_HITS_SCHEMA = "query_no long, query_id long, vec_id long, score long"

# Brute-force DuckDB equivalent of the default search, used as the reference in tests.
TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors AS q JOIN vectors AS v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 50 = 0
)
QUALIFY rank <= 5
"""

_PAGE_COMPONENTS = 2**19
_QUERY_BATCH_SIZE = 128
_MAX_READ_SIZE = 256
_READ_COMPONENTS = 2**22
_NO_SCORE = np.iinfo(np.int64).min


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and `vector`, quantizing each `embedding` component x to floor(scale * x).

    Rows are dropped if the id or the vector is null, or any component is null or non-finite.
    """
    all_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_df = embeddings.filter(F.col("vec_id").isNotNull() & all_finite)
    return valid_df.select(F.col("vec_id").cast("long"), quantized.alias("vector"))


def write_index(
    vectors: DataFrame, path: str, bits: int = 6, page_rows: int = 4096
) -> DataFrame:
    """Index the output of `quantize_embeddings` in a new directory, with `bits` per cell index.

    Pages of high-dimensional vectors have fewer rows, which keeps memory per page bounded.
    """
    if not 1 <= bits <= 8:
        raise ValueError(f"bits must be from 1 to 8, not {bits}")

    def build_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy().clip(min=1)
            remaining = np.argsort(-lengths, kind="stable")
            while len(remaining):
                count = np.clip(_PAGE_COMPONENTS // lengths[remaining[0]], 1, page_rows)
                rows = batch.take(remaining[:count])
                remaining = remaining[count:]
                yield Page.of(
                    rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"]), bits
                ).to_row()

    pages_df = vectors.select("vec_id", "vector").mapInArrow(build_pages, _PAGES_SCHEMA)
    # Small row groups limit how many index pages a reader holds in memory at once.
    parquet_options = {
        "parquet.block.size": 8 * 2**20,
        "parquet.page.size.row.check.min": 1,
    }
    pages_df.write.options(**parquet_options).parquet(path, compression="zstd")
    return vectors.sparkSession.read.schema(_PAGES_SCHEMA).parquet(path)


def top_k(
    index: DataFrame, queries: DataFrame, k: int, block_bytes: int = 2**24
) -> DataFrame:
    """Return the top `k` matches per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Ties are broken by ascending id, and a query never matches its own id. Neither queries nor
    candidates are deduplicated. Shorter vectors are zero-padded. Vectors whose scores could
    overflow a long raise an error. Other columns are ignored; empty input gives an empty result.
    At most `block_bytes` of query vectors are broadcast at a time.
    """
    spark = index.sparkSession
    sized_df = queries.select("vec_id", "vector", (-F.size("vector")).alias("brevity"))
    numbered_df = add_global_row_number(sized_df, ["brevity", "vec_id"]).drop("brevity")
    rank_window = Window.partitionBy("query_no").orderBy(F.desc("score"), "vec_id")
    results_dir = output_folder(spark, None)
    for first, last in _query_blocks(numbered_df, block_bytes):
        rows = numbered_df.filter(F.col("row_no").between(first, last)).toArrow()
        block = spark.sparkContext.broadcast(rows)
        hits = _search_block(index, block, k).withColumn(
            "rank", F.row_number().over(rank_window)
        )
        hits.filter(F.col("rank") <= k).write.parquet(results_dir, mode="append")
        block.destroy()
    return spark.read.parquet(results_dir).select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class Page:
    """An index page: vectors, per-dimension quantile boundaries (`marks`) and cell indices."""

    ids: np.ndarray
    marks: np.ndarray
    cells: np.ndarray
    exact: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, exact: np.ndarray, bits: int) -> "Page":
        """Build a page from exact vectors. Cell c of a dimension spans marks c to c + 1."""
        # Downcast to the smallest integer type that fits the largest absolute component.
        exact = exact.astype(
            f"<i{np.min_scalar_type(-1 - np.abs(exact).max()).itemsize}"
        )
        ranks = np.linspace(0, len(ids) - 1, min(2**bits, len(ids)) + 1).astype(int)
        marks = np.sort(exact, axis=0)[ranks]
        dimensions = zip(marks[1:-1].T, exact.T, strict=True)
        cells = np.stack(
            [np.searchsorted(edges, values) for edges, values in dimensions], axis=1
        )
        return cls(ids, marks, cells.astype(np.uint8), exact)

    @classmethod
    def from_row(cls, batch: pa.RecordBatch, row: int) -> "Page":
        """Deserialize a page. Its exact vectors are a zero-copy view, accessed only on demand."""
        ids = batch["ids"][row].values.to_numpy()
        cells = np.frombuffer(batch["cells"][row].as_buffer(), np.uint8).reshape(
            len(ids), -1
        )
        dtype = f"<i{batch['exact'][row].as_buffer().size // cells.size}"
        marks, exact = (
            np.frombuffer(batch[name][row].as_buffer(), dtype).reshape(
                -1, cells.shape[1]
            )
            for name in ("marks", "exact")
        )
        return cls(ids, marks, cells, exact)

    def to_row(self) -> pa.RecordBatch:
        """Serialize the page as one row of the index."""
        arrays = {
            name: [getattr(self, name).tobytes()]
            for name in ("marks", "cells", "exact")
        }
        return pa.record_batch({"ids": [self.ids], **arrays})

    def boxes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the centre and half-width of each vector's cell, with a rounding error margin."""
        marks = self.marks.astype(float)
        cells = self.cells.astype(np.intp)
        low, high = (
            np.take_along_axis(marks, cells + offset, axis=0) for offset in (0, 1)
        )
        return (low + high) / 2, (high - low) / 2 + 1e-9 * (np.abs(low) + np.abs(high))


class TopKSearch:
    """Running top-k results for a block of queries, with a count of exact vector reads."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self.scores = np.full((len(queries), k), _NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.reads = 0

    def scan(self, page: Page) -> None:
        """Compute score bounds from a page's cells, then refine the top-k candidates."""
        n_dims = min(self._queries.shape[1], page.cells.shape[1])
        centres, half_widths = (array[:, :n_dims].T for array in page.boxes())
        for start in range(0, len(self._queries), _QUERY_BATCH_SIZE):
            rows = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(self._queries)))
            queries = self._queries[rows, :n_dims].astype(float)
            estimate = queries @ centres
            margin = np.abs(queries) @ half_widths
            estimate[self._query_ids[rows, None] == page.ids] = -np.inf
            lower_bounds = np.hstack(
                [estimate - margin, np.nextafter(self.scores[rows], -np.inf)]
            )
            threshold = np.partition(lower_bounds, -self._k, axis=1)[:, -self._k, None]
            self._refine(page, rows, estimate + margin, threshold, n_dims)

    def _refine(
        self,
        page: Page,
        rows: np.ndarray,
        upper: np.ndarray,
        threshold: np.ndarray,
        n_dims: int,
    ) -> None:
        """Rescore in growing batches by descending bound until no candidate can enter the top k."""
        query_idx, candidates = np.nonzero(upper >= threshold)
        bounds = upper[query_idx, candidates]
        order = np.lexsort((-bounds, query_idx))
        candidates = candidates[order]
        bounds = np.append(bounds[order], -np.inf)
        offsets = np.searchsorted(query_idx, np.arange(len(rows) + 1))
        pos = offsets[:-1]
        end = offsets[1:]
        batch_size = self._k
        max_batch_size = np.clip(
            _READ_COMPONENTS // (len(rows) * n_dims), 1, _MAX_READ_SIZE
        )
        while (is_active := (pos < end) & (bounds[pos] >= self.scores[rows, -1])).any():
            rows = rows[is_active]
            pos = pos[is_active]
            end = end[is_active]
            positions = pos[:, None] + np.arange(batch_size)
            is_valid = positions < end[:, None]
            idx = candidates.take(positions, mode="clip")
            scores = np.einsum(
                "qd,qcd->qc", self._queries[rows, :n_dims], page.exact[idx, :n_dims]
            )
            self._keep_best(rows, np.where(is_valid, scores, _NO_SCORE), page.ids[idx])
            self.reads += int(is_valid.sum())
            pos = np.minimum(pos + batch_size, end)
            batch_size = min(2 * batch_size, max_batch_size)

    def _keep_best(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.hstack([self.scores[rows], scores])
        ids = np.hstack([self.ids[rows], ids])
        top_idx = np.lexsort((ids, ~scores))[:, : self._k]
        self.scores[rows] = np.take_along_axis(scores, top_idx, axis=1)
        self.ids[rows] = np.take_along_axis(ids, top_idx, axis=1)


def _query_blocks(
    numbered_df: DataFrame, block_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield the first and last `row_no` of each block, for queries numbered by descending length.

    Each block is sized by its own longest query, to within a factor of two, so one very long query
    does not shrink all other blocks. One block is yielded even if there are no queries.
    """
    length = F.size("vector")
    buckets_df = numbered_df.groupBy(F.length(F.bin(length))).agg(
        F.max("row_no"), F.max(length)
    )
    first = 1
    for last, n_dims in sorted(row[1:] for row in buckets_df.collect()) or [(1, 0)]:
        block_rows = max(1, block_bytes // (8 * (n_dims + 2)))
        while first <= last:
            yield first, first + block_rows - 1
            first += block_rows


def _search_block(index: DataFrame, block: Broadcast, k: int) -> DataFrame:
    """Return the top `k` matches in each index partition for every query in a broadcast block."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = block.value
        query_ids = queries["vec_id"].to_numpy()
        search = TopKSearch(
            query_ids, _to_padded_matrix(queries["vector"].combine_chunks()), k
        )
        for batch in batches:
            for row in range(len(batch)):
                search.scan(Page.from_row(batch, row))
        query_idx, rank_idx = np.nonzero(search.scores != _NO_SCORE)
        yield pa.record_batch(
            {
                "query_no": queries["row_no"].to_numpy()[query_idx],
                "query_id": query_ids[query_idx],
                "vec_id": search.ids[query_idx, rank_idx],
                "score": search.scores[query_idx, rank_idx],
            }
        )

    return index.mapInArrow(search_partition, _HITS_SCHEMA)


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the maximum length."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), "<i8")
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    if np.square(matrix, dtype=float).sum(axis=1).max(initial=0) >= 2**62:
        raise OverflowError(
            "a vector is too long for 64-bit inner products; lower the scale"
        )
    return matrix
