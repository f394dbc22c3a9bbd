"""Compute the connected components of an edge list by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond". Each node's minimum neighbour is
computed with a two-stage aggregation, so a high-degree node's edges are never shuffled to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from riskframe.operators.joins import with_group_totals
from riskframe.runtime import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    neighbours = with_group_totals(
        _symmetrize_edges(edges), ["node"], "root", least=(F.min, least("node", "root"))
    )
    return (
        neighbours.where("root > node")
        .selectExpr("root AS node", "least AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    neighbours = with_group_totals(edges, ["node"], "root", least=(F.min, "root"))
    return neighbours.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("root").alias("least"))
    )
    return stats.where("least < node AND degree > 1").isEmpty()


def component_roots(edges: DataFrame) -> DataFrame:
    """Given undirected edges (node, root), map each non-root node to the smallest node in its component."""
    oriented_edges = edges.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    edges = materialize(oriented_edges.where("node != root").distinct(), "edges")
    step, next_step = _large_star, _small_star
    while not _has_converged(edges):
        edges = materialize(step(edges), "edges")
        step, next_step = next_step, step
    return edges
