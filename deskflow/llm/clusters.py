"""Task-local and distributed connected components, each identified by its smallest member.

Each task reduces its edges to one per row, so a group of duplicates never expands into all of its
pairs. The result is mostly star graphs, on which ``component_ids`` converges in a few iterations.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from deskflow.llm.workspace import Store


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into ``roots``, the union-find array mapping each row to its component's first."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _with_parents(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and add each node's smallest peer as ``parent``.

    In a star graph, the hub is the ``peer`` of every edge.
    """
    distinct = (
        edges.repartition("node")
        .groupBy("node", "peer")
        .agg(F.max("moved").alias("moved"))
    )
    return distinct.withColumn("parent", F.min("peer").over(Window.partitionBy("node")))


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Point each node at its grandparent and reassign its other edges to its parent."""
    parents = edges.filter("peer = parent").selectExpr(
        "node AS peer", "parent AS peer_parent"
    )
    src = when(col("peer") == col("parent"), col("node")).otherwise(col("parent"))
    dst = coalesce("peer_parent", "peer")
    return (
        edges.join(parents, "peer", "left")
        .select(
            greatest(src, dst).alias("node"),
            least(src, dst).alias("peer"),
            ((src != col("node")) | (dst != col("peer"))).alias("moved"),
        )
        .filter("node <> peer")
    )


def component_ids(edges: DataFrame, store: Store) -> DataFrame:
    """Return ``(node, component_id)`` for every node connected to a smaller one by ``edges``.

    ``edges`` is a materialized table of ``(node, peer)`` with ``peer <= node``. Each iteration
    attaches nodes to their smallest neighbour and halves all paths (Liu and Tarjan, 2019), so even
    a long chain converges in a few iterations.
    """
    edges = store(
        _with_parents(edges.filter("peer < node").withColumn("moved", lit(True)))
    )
    while not edges.filter("moved").isEmpty():
        edges = store(_with_parents(_compress_paths(edges)))
    return edges.select("node", col("peer").alias("component_id"))
