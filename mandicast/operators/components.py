"""Compute the connected components of a graph from its edge list.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). They collapse even long chains in a few iterations, never increase the edge
count, and use only min aggregations and joins, so no task has to hold a whole component in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from mandicast.operators.frames import skew_join
from mandicast.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    src, dst = edges.columns
    directed_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    directed_edges = _deduplicate_and_checkpoint(directed_edges)
    while not _is_star_forest(directed_edges):
        directed_edges = _deduplicate_and_checkpoint(
            _small_star(_deduplicate_and_checkpoint(_large_star(directed_edges)))
        )
    return directed_edges


def _deduplicate_and_checkpoint(edges: DataFrame) -> DataFrame:
    return checkpointed(edges.filter(col("node") != col("root")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees.filter((col("points") == 1) & (col("links") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    joined = skew_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return (
        skew_join(edges, min_neighbours, ["node"])
        .select(source_node, "smallest")
        .toDF("node", "root")
    )
