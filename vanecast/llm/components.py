"""Distributed connected components, implemented with DataFrame operations only."""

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

from vanecast.llm.execution import checkpoint_and_release, skew_aware_join


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return `node, component` for every node that `input_edges` (`left, right`) connects to another node.

    The component id is its smallest node. Edges are undirected and may contain duplicates. Self-loops and
    edges with a null endpoint are ignored.

    Uses the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and a path graph converges in a logarithmic
    number of iterations. High-degree nodes are safe because a node's neighbours are only combined in a
    minimum with partial aggregation and in a join whose skewed partitions Spark can split.
    """
    oriented = input_edges.select(
        greatest("left", "right").alias("high"), least("left", "right").alias("low")
    )
    edges = checkpoint_and_release(
        oriented.filter(col("high") != col("low")).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint_and_release(_small_star(_large_star(edges)))
    leaves = edges.select(col("high").alias("node"), col("low").alias("component"))
    return leaves.unionByName(
        leaves.select("component").distinct().withColumn("node", col("component"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_aware_join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = skew_aware_join(edges, _min_neighbours(edges), "high")
    return joined.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()
