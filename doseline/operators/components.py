"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter, and the edge count never increases.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from doseline.operators.skew import lookup
from doseline.scratch import checkpoint, materialize


def star_edges(rows: DataFrame, keys: Sequence[str], node: str) -> DataFrame:
    """Build (``node``, ``root``) edges from each node to the minimum node with the same key, instead of all pairs."""
    node_ranges = rows.groupBy(*keys).agg(
        F.min(node).alias("_smallest"), F.max(node).alias("_largest")
    )
    shared_keys = node_ranges.filter(col("_smallest") != col("_largest")).drop(
        "_largest"
    )
    non_roots = lookup(rows, shared_keys, keys, "inner").filter(
        col(node) != col("_smallest")
    )
    return non_roots.select(col(node).alias("node"), col("_smallest").alias("root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) rows mapping each node to the minimum node in its component.

    ``edges`` has two columns, the endpoints of an undirected edge. Root nodes have no row of their own.
    """
    src, dst = edges.columns
    oriented_edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    graph = materialize(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(graph):
        # A checkpoint would keep Spark's size estimate, which every self-join squares until query planning stalls.
        graph = materialize(_small_star(checkpoint(_large_star(graph))))
    return graph


def _min_neighbours(graph: DataFrame) -> DataFrame:
    return graph.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(graph: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(
        graph, _min_neighbours(graph).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(graph: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    src = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    joined = lookup(graph, _min_neighbours(graph), ["node"])
    return joined.select(src.alias("node"), col("smallest").alias("root")).distinct()


def _is_star_forest(graph: DataFrame) -> bool:
    """Check whether every node is either a root or has exactly one edge, which points to its root."""
    endpoints = graph.select("node", lit(True).alias("has_root")).union(
        graph.select("root", lit(False))
    )
    nodes = endpoints.groupBy("node").agg(
        bool_or("has_root").alias("has_root"), count("*").alias("degree")
    )
    return nodes.filter("has_root AND degree > 1").isEmpty()


def with_clusters(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add ``cluster_id`` (the component's minimum node) and ``cluster_size``. Expects one row per ``node``."""
    roots = connected_components(edges)
    sizes = roots.groupBy("root").agg((count("*") + 1).alias("size"))
    members = lookup(roots, sizes, ["root"]).unionByName(
        sizes.withColumn("node", col("root"))
    )
    return nodes.join(members.withColumnRenamed("node", node), node, "left").select(
        *nodes.columns,
        coalesce("root", node).alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )
