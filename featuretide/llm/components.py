"""Distributed connected components using hooking and pointer jumping (Liu and Tarjan, 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretide.llm.groups import aggregate_by_key, join_skewed
from featuretide.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots have no row of their own. The iteration count is logarithmic in the longest path, and each iteration is
    materialized to the shared folder. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("smaller"),
    )
    edges = materialize(edges.filter("node > smaller").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_shortcut_edges(edges))
    return edges.withColumnRenamed("smaller", "root")


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller non-parent neighbours to its grandparent. Its parent is its smallest neighbour."""
    parents = aggregate_by_key(edges, "node", parent=F.min("smaller"))
    node = F.when(F.col("smaller") == F.col("parent"), F.col("node")).otherwise(
        F.col("smaller")
    )
    hooked_edges = join_skewed(edges, parents, "node").select(
        node.alias("node"), "parent"
    )
    with_grandparents = join_skewed(
        hooked_edges, parents.toDF("parent", "grandparent"), "parent", "left"
    )
    return with_grandparents.select(
        "node", F.coalesce("grandparent", "parent").alias("smaller")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either the centre of a star or a leaf of degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("smaller", "node")).alias("is_leaf", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("degree")
    )
    return degrees.filter("is_leaf = 1 AND degree > 1").isEmpty()
