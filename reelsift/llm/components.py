"""Connected components of the near-duplicate graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsift.workspace import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component_id``, the smallest node in its component.

    ``pairs`` holds the edges as ``node`` and ``other``. Each component's smallest node is omitted
    from the result. Every iteration points a node at its smallest neighbor's smallest neighbor and
    reattaches its other smaller neighbors to its smallest one. This pointer jumping halves path
    lengths until only star graphs remain. Iterations use partial aggregations and joins on
    materialized tables, so no component is ever collected into a single task.
    """
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("parent")
    edges = materialize(
        pairs.where(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )
    while True:
        edges = materialize(_compress_paths(edges))
        if edges.where("moved").isEmpty():
            return edges.select("node", F.col("parent").alias("component_id"))


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph of 0-based ids."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _compress_paths(edges: DataFrame) -> DataFrame:
    min_parents = materialize(edges.groupBy("node").agg(F.min("parent").alias("hook")))
    grandparents = min_parents.select(
        F.col("node").alias("hook"), F.col("hook").alias("above")
    )
    shortcut_edges = min_parents.join(grandparents, "hook", "left").select(
        "node",
        F.coalesce("above", "hook").alias("parent"),
        F.col("above").isNotNull().alias("moved"),
    )
    remaining_edges = edges.join(min_parents, "node").where(
        F.col("parent") != F.col("hook")
    )
    return shortcut_edges.union(
        remaining_edges.select("parent", "hook", F.lit(True))
    ).distinct()
