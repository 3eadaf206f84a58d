"""Distributed connected components using alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The steps never
increase the edge count, and even long chains converge in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from mensario.llm.skew import salted_join
from mensario.storage.scratch import stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given edges with endpoints ``a`` and ``b``.

    The component ID is its smallest node, which is itself omitted from the output. Duplicate
    edges, self-loops and edges with a null endpoint are ignored.
    """
    oriented = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = stage(oriented.distinct(), "edges")
    while True:
        adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
        nodes = adjacency.groupBy("node").agg(
            F.min("other").alias("lowest"), expr("count(*) AS count")
        )
        nodes = stage(nodes, "nodes")
        if nodes.filter("lowest < node AND count > 1").count() == 0:
            return edges.selectExpr("high AS node", "low AS component")
        edges = stage(_small_star(stage(_large_star(edges, nodes), "edges")), "edges")


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    min_by_low = nodes.selectExpr(
        "node AS low", "least(node, lowest) AS lowest", "count"
    )
    joined = salted_join(
        edges, min_by_low.drop("count"), "low", ["high"], counts=min_by_low
    )
    return joined.selectExpr("high", "lowest AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_by_high = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = salted_join(edges, min_by_high, "high", ["low"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
