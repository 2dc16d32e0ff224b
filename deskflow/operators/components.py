"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from deskflow.runtime import checkpoint_dataframe


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the node with the lowest hash among it and its neighbours."""
    node, peer = (
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("id"))
        for endpoint in ("node", "peer")
    )
    return edges.groupBy("node").agg(F.min(least(node, peer))["id"].alias("component"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    return (
        edges.join(leaders, "node")
        .join(leaders.toDF("peer", "peer_component"), "peer")
        .selectExpr("component AS node", "peer_component AS peer")
        .filter("node <> peer")
        .distinct()
    )


def _propagate_components(
    later_labels: DataFrame, earlier_labels: DataFrame
) -> DataFrame:
    """Assign each node from an earlier iteration to its leader's final component."""
    joined = earlier_labels.join(
        later_labels.toDF("component", "final"), "component", "left"
    )
    return joined.select("node", coalesce("final", "component").alias("component"))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node in the undirected ``(node, peer)`` edges with a member of its component.

    Every iteration merges each node into a local leader, which shrinks the graph by a constant
    factor on average, so even a long chain takes a logarithmic number of iterations. Both sides of
    every join are checkpointed, which lets AQE split partitions skewed by high-degree nodes.
    """
    edges = checkpoint_dataframe(
        input_edges.selectExpr("stack(2, node, peer, peer, node) AS (node, peer)")
    )
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(
            checkpoint_dataframe(_choose_leaders(edges, seed=len(leader_mappings)))
        )
        edges = checkpoint_dataframe(_contract_edges(edges, leader_mappings[-1]))
    return reduce(_propagate_components, reversed(leader_mappings))
