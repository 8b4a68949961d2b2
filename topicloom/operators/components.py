"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never increases the
edge count, and a chain of any length converges in a logarithmic number of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.operators.skew import find_hot_keys, salted_join
from topicloom.session import checkpoint_and_clean_shuffles


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node id in its component. Roots get no row of their own.

    ``edges`` has two columns of comparable node ids and is treated as undirected.
    """
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    while True:
        edges = checkpoint_and_clean_shuffles(edges.distinct())
        adjacency = edges.selectExpr(
            "stack(2, node, root, root, node) AS (node, other)"
        )
        # In a converged star, a node with a smaller neighbour has no other neighbour.
        unconverged = (
            adjacency.groupBy("node")
            .agg(F.expr("count(*) > 1 AND min(other) < node AS open"))
            .filter("open")
        )
        if unconverged.isEmpty():
            return edges
        hot_keys = find_hot_keys(adjacency, "node")
        large_star = (
            _with_min_neighbour(adjacency, hot_keys)
            .filter("other > node")
            .selectExpr("other AS node", "lowest AS other")
        )
        small_star = _with_min_neighbour(large_star, hot_keys).selectExpr(
            "explode(array(node, other)) AS node", "lowest AS root"
        )
        edges = small_star.filter("node != root")


def _with_min_neighbour(neighbours: DataFrame, hot_keys: list[int]) -> DataFrame:
    min_neighbours = neighbours.groupBy("node").agg(
        F.expr("least(min(other), node) AS lowest")
    )
    return salted_join(neighbours, min_neighbours, "node", "inner", ["other"], hot_keys)
