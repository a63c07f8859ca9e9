"""Compute the connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, nvl, when

from patronlake.workspace import pin


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum id in its component.

    Root nodes have no row of their own. In each iteration, a node takes its smallest neighbour as
    its parent. The edge to the parent is redirected to the grandparent (pointer jumping), and every
    other edge is redirected to the parents of its endpoints. Path lengths halve each time, so long
    chains converge in few iterations. Adjacency lists are never materialised: minima are partially
    aggregated, and Spark splits skewed join partitions at high-degree nodes.
    """
    edges_df = _canonicalise_edges(
        pairs_df.toDF("first", "second").withColumn("moved", lit(True))
    )
    while not edges_df.filter("moved").isEmpty():
        parents_df = pin(edges_df.groupBy("node").agg(F.min("root").alias("parent")))
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("root", "beyond"), "root", "left"
        )
        is_parent_edge = col("root") == col("parent")
        edges_df = _canonicalise_edges(
            joined_df.select(
                when(is_parent_edge, col("node"))
                .otherwise(col("parent"))
                .alias("first"),
                nvl("beyond", "root").alias("second"),
                (~is_parent_edge | col("beyond").isNotNull()).alias("moved"),
            )
        )
    return edges_df.drop("moved")


def _canonicalise_edges(edges_df: DataFrame) -> DataFrame:
    """Orient edges from the larger id to the smaller, dropping duplicates and self-loops."""
    endpoints = greatest("first", "second").alias("node"), least(
        "first", "second"
    ).alias("root")
    return pin(
        edges_df.filter("first != second")
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )
