"""Find connected components in an edge table of any size, including skewed graphs with high-degree nodes."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.operators.skew import find_hot_keys, salted_join
from chartloom.runtime.workspace import IterationStager


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Each edge points from a ``child`` to a smaller ``parent``. In each iteration, a node's edge to its smallest parent
    is redirected to that parent's smallest parent, and its other edges are moved up to its parents. This halves path
    lengths until only stars remain. Each iteration is staged in the shared directory, replacing the previous one.
    """
    stager = IterationStager("links")
    edges = stager.stage(edges.select("child", "parent").distinct())
    while not _is_star_forest(edges):
        edges = stager.stage(_compress_paths(edges))
    return edges.select(F.col("child").alias("node"), F.col("parent").alias("root"))


def build_spanning_forest(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return child and parent arrays with the same connectivity as the 2 x N array ``pairs``, one edge per child."""
    nodes, node_indices = np.unique(pairs, return_inverse=True)
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    is_child = nodes[roots] != nodes
    return nodes[is_child], nodes[roots[is_child]]


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every child has exactly one parent and is not itself a parent."""
    nodes = edges.select("child").union(edges.select("parent").distinct())
    return nodes.groupBy("child").count().filter(F.col("count") > 1).isEmpty()


def _compress_paths(edges: DataFrame) -> DataFrame:
    min_parents = edges.groupBy("child").agg(F.min("parent"))
    joined = edges
    for join_key, salt_col in (("child", "parent"), ("parent", "child")):
        parent_lookup = min_parents.toDF(join_key, f"above_{join_key}")
        joined = salted_join(
            joined,
            parent_lookup,
            join_key,
            by=salt_col,
            how="left",
            hot=find_hot_keys(edges, join_key),
        )
    src = F.when(F.col("parent") == F.col("above_child"), F.col("child")).otherwise(
        F.col("above_child")
    )
    dst = F.coalesce("above_parent", "parent")
    new_edges = joined.filter(src != dst).select(
        F.greatest(src, dst).alias("child"), F.least(src, dst).alias("parent")
    )
    return new_edges.distinct()
