"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from roadpulse.operators.generic.keyed import join_lookup
from roadpulse.operators.generic.passes import ScratchTable
from roadpulse.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the undirected ``(node, other)`` edges.

    Each component is identified by one of its nodes. Each iteration re-ranks the nodes by hash
    and merges every node into the lowest-ranked one within two hops. This removes a constant
    fraction of the nodes regardless of topology, so even a long chain converges in a
    logarithmic number of iterations, each on a smaller graph.
    """
    scratch = ScratchTable(edges.sparkSession)
    leader_mappings: list[DataFrame] = []
    edges = scratch.store(edges.select("node", "other"))
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(
            materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        )
        edges = scratch.store(_contract_edges(edges, leader_mappings[-1]))
    scratch.clear()

    components = leader_mappings.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(leader_mappings):
        merged = join_lookup(
            leaders, components.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        components = merged.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def link_to_min_node(
    members: DataFrame, group_keys: list[str], node_col: str
) -> DataFrame:
    """Link each node to its group's minimum node, giving one edge per member instead of per pair."""
    min_nodes = members.groupBy(*group_keys).agg(F.min(node_col).alias("other"))
    return (
        join_lookup(members, min_nodes, group_keys)
        .select(col(node_col).alias("node"), "other")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's ``leader`` within two hops, so a star contracts in one iteration."""
    # Build adjacency pairs in both directions, including self-loops.
    endpoints = edges.select(array("node", "other").alias("ends"))
    adjacency = endpoints.withColumn("node", explode("ends")).select(
        "node", explode("ends").alias("to")
    )
    rank_key = struct(xxhash64("to", lit(seed)), col("to").alias("id"))
    one_hop_min = (
        adjacency.groupBy("node")
        .agg(F.min(rank_key).alias("best"))
        .withColumnRenamed("node", "to")
    )
    return (
        join_lookup(adjacency, one_hop_min, ["to"])
        .groupBy("node")
        .agg(F.min("best")["id"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("node", "other"):
        edges = join_lookup(
            edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
    without_self_loops = edges.filter(col("node") != col("other"))
    return without_self_loops.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    ).distinct()
