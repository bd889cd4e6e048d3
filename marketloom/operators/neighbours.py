"""Approximate nearest neighbour search by cosine similarity, using an inverted file (IVF) index.

Centroids are sampled from the vectors at a rate that gives a fixed average cell size. Each vector
is indexed in the cell of its nearest centroid and probes a fixed number of cells. Search within a
cell is exact, and tasks emit only each query's top matches, so the full set of pairs is never
shuffled. Nearest centroids are found recursively until few enough remain to broadcast, so the cost
per vector grows only with the recursion depth.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketloom.operators.arrays import flatten_values
from marketloom.operators.keys import Lookup
from marketloom.session import materialize, materialize_with_count, get_parallelism

_QUERY_BATCH_SIZE = 256
_MATCHES_SCHEMA = "id string, neighbour string, similarity double"


@dataclass(frozen=True)
class IvfConfig:
    """IVF settings: cells searched per query (`probes`) and average cell size (`rows`).

    More `probes` improve recall, but each shuffles another copy of the vectors. Even in a skewed
    cell, a tile holds at most about `tile_rows` indexed vectors and as many queries.
    """

    probes: int = 16
    rows: int = 1024
    tile_rows: int = 8192


def nearest_by_cosine(
    vectors: DataFrame, k: int, config: IvfConfig | None = None
) -> DataFrame:
    """Return `k` approximate nearest neighbours per row, ranked by `rank_no`.

    Rows need a string `id` and a non-zero `vector`. `similarity` is the exact cosine similarity,
    and ties are broken by ascending neighbour id.
    """
    vectors = materialize(vectors.select("id", "vector"))
    # Only the first k + 1 duplicates of a vector can be selected, so the rest are not indexed.
    copy_no = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    targets = vectors.withColumn("copy_no", copy_no).filter(F.col("copy_no") <= k + 1)
    # Fetch one extra candidate, since a vector may match itself.
    matches = _find_candidates(
        vectors, targets.drop("copy_no"), k + 1, config or IvfConfig()
    )
    return _keep_top_k(matches.filter("id != neighbour"), k)


def _keep_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbour")
    ranked = matches.withColumn("rank_no", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank_no") <= k)


def _find_candidates(
    queries: DataFrame, targets: DataFrame, k: int, config: IvfConfig
) -> DataFrame:
    """Return each query's top `k` targets from every cell it probes."""
    targets, target_count = materialize_with_count(targets)
    probes = max(config.probes, k)
    if target_count <= 1.5 * probes * config.rows:
        # Broadcast for a brute-force search, since probing would scan most targets anyway.
        broadcast_targets = targets.sparkSession.sparkContext.broadcast(
            targets.toArrow()
        )

        def search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _match_tile(
                    pa.table(batch), broadcast_targets.value, k
                ).to_batches()

        return queries.mapInArrow(search_all, _MATCHES_SCHEMA)

    centroids = targets.filter(
        F.pmod(F.xxhash64("id", F.lit(target_count)), F.lit(config.rows)) == 0
    )

    def assign_cells(df: DataFrame, num_cells: int, is_target: bool) -> DataFrame:
        nearest = _keep_top_k(
            _find_candidates(df, centroids, num_cells, config), num_cells
        )
        assignments = nearest.groupBy("id").agg(
            F.collect_list("neighbour").alias("cells")
        )
        return df.join(assignments, "id").withColumn("resides", F.lit(is_target))

    def search_tile(tile: pa.Table) -> pa.Table:
        is_target = tile["resides"]
        return _match_tile(tile.filter(pc.invert(is_target)), tile.filter(is_target), k)

    assigned = materialize(
        assign_cells(targets, 1, True).union(assign_cells(queries, probes, False))
    )
    tile_key = ["cell", "resident_shard", "visitor_shard"]
    tiles = _shard_cells(assigned, config.tile_rows).repartition(
        get_parallelism(queries.sparkSession), *tile_key
    )
    return tiles.groupBy(*tile_key).applyInArrow(search_tile, _MATCHES_SCHEMA)


def _shard_cells(assigned: DataFrame, tile_rows: int) -> DataFrame:
    """Shard each cell's targets and queries, replicating rows to cover every pair of shards."""
    exploded = assigned.selectExpr("id", "vector", "resides", "explode(cells) AS cell")
    shard_counts = exploded.groupBy("cell").agg(
        F.expr(f"ceil(count_if(resides) / {tile_rows}) AS resident_shards"),
        F.expr(f"ceil(count_if(NOT resides) / {tile_rows}) AS visitor_shards"),
    )
    shard_sql = (
        "explode(IF({0}, array(pmod(xxhash64(id), {1})), sequence(0, {1} - 1)))".format
    )
    return (
        Lookup(shard_counts.filter("least(resident_shards, visitor_shards) > 0"))
        .join(exploded, ["cell"])
        .withColumn("resident_shard", F.expr(shard_sql("resides", "resident_shards")))
        .withColumn("visitor_shard", F.expr(shard_sql("NOT resides", "visitor_shards")))
    )


def _match_tile(queries: pa.Table, targets: pa.Table, k: int) -> pa.Table:
    targets = targets.sort_by("id")
    indices, similarity = _top_k_by_cosine(
        _normalize_vectors(queries["vector"]), _normalize_vectors(targets["vector"]), k
    )
    return pa.table(
        {
            "id": queries["id"].take(np.arange(len(queries)).repeat(indices.shape[1])),
            "neighbour": targets["id"].take(indices.ravel()),
            "similarity": similarity.ravel(),
        }
    )


def _top_k_by_cosine(
    queries: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `k` indices and similarities, best first, breaking ties by index."""
    k = min(k, len(targets))
    indices = np.empty((len(queries), k), dtype=np.int64)
    similarity = np.empty((len(queries), k))
    for start in range(0, len(queries) if k else 0, _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        # Round so that duplicate vectors tie exactly, regardless of their position in the matrix.
        cosines = (queries[batch] @ targets.T).round(12)
        rows = np.arange(len(cosines))
        for rank in range(k):
            best = cosines.argmax(axis=1)
            indices[batch, rank], similarity[batch, rank] = best, cosines[rows, best]
            cosines[rows, best] = -np.inf
    return indices, similarity


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if not len(vectors):
        return np.empty((0, 0))
    matrix = flatten_values(vectors).reshape(len(vectors), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
