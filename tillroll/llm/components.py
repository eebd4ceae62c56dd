"""Distributed connected components using alternating small-star and large-star steps (Kiveris et al. 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_materialized_lookup
from tillroll.storage.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges between the columns `node` and `other`, return each non-root `node` with its `root`, which is the
    smallest node in its component.

    Every step is a partial aggregation or a join that salts hot keys, and the number of steps is logarithmic in the
    length of the longest path. Adjacency lists are never collected.
    """
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("parent")
    edges = materialize(
        input_edges.filter("node != other").select(*endpoints).distinct()
    )
    while True:
        # Per node: its minimum parent (`lowest`), if any, its parent count, and its child count (`row_count`).
        as_child = edges.select("node", "parent", F.lit(0).alias("children"))
        as_parent = edges.select(
            F.col("parent").alias("node"),
            F.lit(None).alias("parent"),
            F.lit(1).alias("children"),
        )
        counts = F.count("parent").alias("parents"), F.sum("children").alias(
            "row_count"
        )
        node_stats = (
            as_child.union(as_parent)
            .groupBy("node")
            .agg(F.min("parent").alias("lowest"), *counts)
        )
        unconverged_nodes = materialize(
            node_stats.filter("parents > 1 OR (parents = 1 AND row_count > 0)")
        )
        if unconverged_nodes.isEmpty():
            return edges.withColumnRenamed("parent", "root")
        edges = materialize(_small_star(_large_star(edges, unconverged_nodes)))


def _large_star(edges: DataFrame, unconverged_nodes: DataFrame) -> DataFrame:
    """Reattach each child to its parent's minimum parent, if there is one."""
    grandparents = unconverged_nodes.withColumnRenamed("node", "parent")
    joined = join_materialized_lookup(
        edges, grandparents.select("parent", "lowest"), ["parent"], "left", grandparents
    )
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and all of its other parents to its minimum parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        edges.join(min_parents, "node")
        .select(child.alias("node"), F.col("lowest").alias("parent"))
        .distinct()
    )


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each `left`/`right` pair in memory within one task, and return the smallest member of each item's set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
