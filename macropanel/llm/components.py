"""Connected components for graphs whose edges may not fit on one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.staging import materialize_with_metrics
from macropanel.operators.lookups import lookup

MAX_BROADCAST_EDGES = 1_000_000


def spanning_forest_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to at most one per node, preserving connectivity."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = parent != np.arange(len(nodes))
    return nodes[has_parent], nodes[parent[has_parent]]


def find_component_roots(
    edges: DataFrame, max_broadcast_edges: int = MAX_BROADCAST_EDGES
) -> DataFrame:
    """Map each ``node`` in ``edges (node, other)`` to the smallest node in its component, as ``root``.

    Root nodes get no output row. Each iteration picks a node's smallest neighbour as its parent, redirects
    the parent edge to the grandparent, and moves every other edge to the parents of its endpoints. The edge
    count never grows, path lengths halve, and iteration stops when every component is a star. Parents are
    broadcast when there are at most ``max_broadcast_edges`` edges; otherwise a skew-aware shuffle join is used.
    """

    def materialize_edges(pairs: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        endpoints = F.greatest("node", "other").alias("node"), F.least(
            "node", "other"
        ).alias("other")
        deduplicated = (
            pairs.filter("node != other")
            .groupBy(*endpoints)
            .agg(F.max("moved").alias("moved"))
        )
        return materialize_with_metrics(
            deduplicated, "links", links=F.count("*"), moved=F.count_if("moved")
        )

    def with_parent(df: DataFrame, endpoint_col: str) -> DataFrame:
        parent_lookup = parents.toDF(endpoint_col, f"{endpoint_col}_parent")
        if metrics["links"] <= max_broadcast_edges:
            return df.join(F.broadcast(parent_lookup), endpoint_col, "left")
        return lookup(df, parent_lookup, [endpoint_col])

    edges, metrics = materialize_edges(
        edges.select("node", "other", F.lit(True).alias("moved"))
    )
    while metrics["moved"]:
        parents = edges.groupBy("node").agg(F.min("other"))
        is_parent_edge = F.col("other") == F.col("node_parent")
        edges, metrics = materialize_edges(
            with_parent(with_parent(edges, "node"), "other").select(
                F.when(is_parent_edge, F.col("node"))
                .otherwise(F.col("node_parent"))
                .alias("node"),
                F.coalesce("other_parent", "other").alias("other"),
                (~is_parent_edge | F.col("other_parent").isNotNull()).alias("moved"),
            )
        )
    return edges.select("node", F.col("other").alias("root"))
