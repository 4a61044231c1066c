"""Connected components, computed in memory within a task or distributed over an edge DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.frames import materialise, materialised


def min_reachable_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each id's component, given edge endpoints ``left`` and ``right`` as array indices."""
    unique_ids, rank = np.unique(ids, return_inverse=True)
    parent = np.arange(len(unique_ids))
    left = rank[left]
    right = rank[right]
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    return unique_ids[parent[rank]]


def _orient_edges(links: DataFrame) -> DataFrame:
    """Orient each edge from its larger node to its smaller, dropping duplicates and self-loops."""
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return materialise(
        links.filter("node != other")
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )


@materialised
def connected_components(links: DataFrame) -> DataFrame:
    """Reduce edges ``(node, other)`` to one edge from each node to the smallest node in its component.

    The smallest node itself has no row. In each iteration, a node takes its smallest neighbour as its parent. The
    edge to the parent is redirected to the grandparent, and every other edge to the parents of its endpoints
    (based on Liu and Tarjan, 2019). Path lengths halve per iteration, and adjacency lists are never collected.
    """
    edges_df = _orient_edges(links.withColumn("moved", F.lit(True)))
    while edges_df.filter("moved").count():
        parents_df = materialise(
            edges_df.groupBy("node").agg(F.min("other").alias("parent"))
        )
        edges_df = _orient_edges(
            edges_df.join(parents_df, "node")
            .join(parents_df.toDF("other", "beyond"), "other", "left")
            .selectExpr(
                "if(other = parent, node, parent) AS node",
                "coalesce(beyond, other) AS other",
                "other != parent OR beyond IS NOT NULL AS moved",
            )
        )
    return edges_df.select("node", "other")
