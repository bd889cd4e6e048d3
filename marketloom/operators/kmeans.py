"""Deterministic k-means that never returns empty clusters.

MLlib's initialization depends on how rows are partitioned, and it may return fewer clusters than
requested. This implementation adds centers one at a time using farthest-point initialization, then
refines them with Lloyd's algorithm.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

Centers = list[list[float]]


def assign_clusters(
    points: DataFrame,
    coordinates: Sequence[str],
    num_clusters: int,
    tolerance: float = 0.0,
) -> DataFrame:
    """Add each point's `cluster` and its `distance` from that cluster's mean.

    Produces `num_clusters` clusters, or one per distinct point if that is fewer. Iteration stops
    once the fraction of points closer to another cluster's mean is at most `tolerance`. Each
    iteration runs one aggregation over `points`, which should be materialized, and collects one
    row per cluster.
    """
    # `means` holds the means of the clusters assigned to `centers`. While clusters are still being
    # added or have become empty, the two do not align, so `centers` is None to prevent convergence.
    centers, means = None, [[0.0] * len(coordinates)]
    seen_centers = []
    while True:
        summaries = _summarize_clusters(points, coordinates, means, centers or means)
        num_reassigned = sum(row.moved for row in summaries)
        num_points = sum(row.size for row in summaries)
        # Centers can only repeat when rounding makes a tied point oscillate between clusters.
        if not summaries or (
            centers
            and (num_reassigned <= tolerance * num_points or centers in seen_centers)
        ):
            distance = F.sqrt(
                F.expr(
                    _squared_distance_sql(
                        coordinates, f"{_centers_to_sql(means)}[cluster]"
                    )
                )
            )
            cluster = _nearest_center(coordinates, centers or means)["cluster"]
            return points.withColumn("cluster", cluster).withColumn(
                "distance", distance
            )
        seen_centers.append(centers)
        centers = means if len(summaries) == len(means) else None
        means = [row.mean for row in summaries]
        farthest_points = [
            row.farthest for row in summaries if row.least != row.greatest
        ]
        if len(means) < num_clusters and farthest_points:
            centers = None
            means = [*means, max(farthest_points).point]


def _summarize_clusters(
    points: DataFrame,
    coordinates: Sequence[str],
    centers: Centers,
    previous_centers: Centers,
) -> list[Row]:
    """Summarize each non-empty cluster, counting points that `moved` since `previous_centers`."""
    point_sql = f"array({', '.join(coordinates)})"
    # Clamp each mean to its points' range, or rounding could make near-duplicates inseparable.
    mean_exprs = [
        f"greatest(min({name}), least(max({name}), avg({name})))"
        for name in coordinates
    ]
    return sorted(
        points.withColumn("nearest", _nearest_center(coordinates, centers))
        .withColumn("before", _nearest_center(coordinates, previous_centers))
        .groupBy("nearest.cluster")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("count_if(nearest.cluster != before.cluster) AS moved"),
            F.expr(f"array({', '.join(mean_exprs)}) AS mean"),
            F.expr(f"min({point_sql}) AS least"),
            F.expr(f"max({point_sql}) AS greatest"),
            F.expr(f"max(struct(nearest.square, {point_sql} AS point)) AS farthest"),
        )
        .collect()
    )


def _nearest_center(coordinates: Sequence[str], centers: Centers) -> Column:
    candidate = f"struct({_squared_distance_sql(coordinates, 'center')} AS square, i AS cluster)"
    return F.expr(
        f"array_min(transform({_centers_to_sql(centers)}, (center, i) -> {candidate}))"
    )


def _squared_distance_sql(coordinates: Sequence[str], center: str) -> str:
    return " + ".join(
        f"pow({name} - {center}[{axis}], 2)" for axis, name in enumerate(coordinates)
    )


def _centers_to_sql(centers: Centers) -> str:
    rows = (", ".join(f"{value!r}D" for value in center) for center in centers)
    return f"array({', '.join(f'array({row})' for row in rows)})"
