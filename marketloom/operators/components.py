"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.operators.keys import Lookup
from marketloom.session import materialize_with_metric


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component.

    Root nodes do not get their own output row.
    """
    edges = (
        edge_list.toDF("one", "other")
        .filter("one != other")
        .selectExpr("greatest(one, other) AS node", "least(one, other) AS root")
    )
    while True:
        edges, changed = materialize_with_metric(
            _small_star(_large_star(edges)), F.bool_or("moved")
        )
        edges = edges.drop("moved")
        if not changed:
            return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = Lookup(root_neighbours).join(edges, ["root"], "left")
    return joined_df.selectExpr(
        "node", "coalesce(lowest, root) AS root", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return (
        Lookup(_min_neighbours(edges))
        .join(edges, ["node"])
        .selectExpr(
            "IF(root = lowest, node, root) AS node",
            "lowest AS root",
            "moved OR root != lowest AS moved",
        )
        .groupBy("node", "root")
        .agg(F.bool_or("moved").alias("moved"))
    )
