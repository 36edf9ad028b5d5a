"""Compute the connected components of a graph from its edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.operators.skew import ROWS_PER_SLICE, salted_lookup
from readloom.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for ``edges`` (node, other). A component's minimum node is its ID and gets no row.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond").
    These halve long chains without increasing the edge count, so few iterations are needed and no component is
    collected into a single task.
    """
    current_edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    current_edges = materialize(
        current_edges.filter("node != other").distinct(), "links"
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)), "links")
    return current_edges.withColumnRenamed("other", "component")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``smallest``, the minimum of each node and its neighbours. High-degree nodes are salted to avoid skew."""
    nodes = edges.groupBy("node").agg(
        F.expr("least(node, min(other)) AS smallest"), F.count("*").alias("weight")
    )
    nodes = materialize(nodes, "neighbourhoods")
    high_degree_nodes = nodes.filter(F.col("weight") > ROWS_PER_SLICE).drop("smallest")
    return salted_lookup(edges, nodes.drop("weight"), high_degree_nodes, "other")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    return (
        _with_min_neighbour(symmetric_edges)
        .filter("other > node")
        .selectExpr("other AS node", "smallest AS other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    new_edges = _with_min_neighbour(edges).selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node that points to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(points) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
