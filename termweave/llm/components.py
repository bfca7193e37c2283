"""Connected components, both distributed over an edge DataFrame and in memory within a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators.joins import skew_aware_join
from termweave.operators.measured import checkpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the ``(node, other)`` edges with the smallest node in its component as ``root``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which converge in few iterations even on
    long chains and never increase the edge count. Adjacency lists are never collected, and joins on high-degree
    nodes are split to handle skew.
    """
    while True:
        oriented = edges.select(
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("other"),
        )
        high_to_low = checkpoint(oriented.filter("node != other").distinct())
        low_to_high = high_to_low.select(
            F.col("other").alias("node"), F.col("node").alias("other")
        )
        neighbour_stats = (
            high_to_low.union(low_to_high)
            .groupBy("node")
            .agg(F.min("other").alias("root"), F.count("*").alias("degree"))
        )
        roots = materialize(
            neighbour_stats.withColumn("root", F.least("node", "root")),
            unsettled=F.count_if(F.expr("root < node AND degree > 1")),
        )
        if not roots.totals["unsettled"]:
            return roots.rows.select("node", "root")

        large_star = skew_aware_join(low_to_high, roots, ["node"]).select(
            F.col("other").alias("node"), F.col("root").alias("other")
        )
        large_star = checkpoint(large_star)
        with_roots = skew_aware_join(
            large_star,
            materialize(large_star.groupBy("node").agg(F.min("other").alias("root"))),
            ["node"],
        )
        edges = with_roots.select(
            F.expr("if(other = root, node, other)").alias("node"),
            F.col("root").alias("other"),
        )


def local_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each zero-based node, given edges ``(left[i], right[i])``."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root
