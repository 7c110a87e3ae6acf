"""Connected components for distributed graphs and for small in-memory graphs within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from pulsegrid.operators.skew import salted_join
from pulsegrid.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce (``node``, ``leader``) edges to one edge from each node to its component's minimum.

    The minimum node itself has no row. Alternates the small-star and large-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond", materializing each pass to shared storage.
    """
    endpoint_cols = ("node", "leader")
    oriented_edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("leader")
    )
    edges = materialize(oriented_edges.filter("node != leader").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))).distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that each node has at most one parent (``leader``) and that every parent is a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, leader, 0) AS (member, follows)")
    degrees = endpoints.groupBy("member").agg(
        F.sum("follows").alias("led"), count("*").alias("n")
    )
    return degrees.filter("led > 0 AND n > 1").isEmpty()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    with_min_parent = edges.withColumn(
        "least", F.min("leader").over(Window.partitionBy("node"))
    )
    child = when(col("leader") == col("least"), col("node")).otherwise(col("leader"))
    return with_min_parent.select(child.alias("node"), col("least").alias("leader"))


def _large_star(edges: DataFrame) -> DataFrame:
    grandparents = edges.groupBy(col("node").alias("leader")).agg(
        F.min("leader").alias("above")
    )
    joined = salted_join(edges, grandparents, "leader", "node", "left")
    return joined.select("node", coalesce("above", "leader").alias("leader"))


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node in the component of each node from 0 to ``n_nodes - 1``."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return parents
