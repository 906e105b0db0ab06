"""Connected components by alternating large-star and small-star steps.

Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond", 2014. The number of iterations grows with the logarithm of a component's size rather than
with its diameter, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from innstar.operators.skew import lookup_join
from innstar.sources.scratch import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its connected component.

    ``edges`` has two columns of the same type and is treated as undirected.
    """
    current_edges = materialize(
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
        .distinct()
    )
    while True:
        adjacency = current_edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        neighbours = adjacency.groupBy("node").agg(
            expr("min(other) AS lowest"), expr("max(other) AS highest")
        )
        # Converged once every node with a smaller neighbour has no other neighbours.
        if neighbours.filter("lowest < node AND lowest < highest").isEmpty():
            return current_edges.selectExpr("node", "other AS root")
        current_edges = materialize(_small_star(_large_star(current_edges, neighbours)))


def _large_star(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    targets = neighbours.selectExpr("node AS other", "least(node, lowest) AS target")
    return lookup_join(edges, targets, ["other"]).selectExpr("node", "target AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    targets = edges.groupBy("node").agg(expr("min(other) AS target"))
    return (
        lookup_join(edges, targets, ["node"])
        .selectExpr("if(other = target, node, other) AS node", "target AS other")
        .distinct()
    )
