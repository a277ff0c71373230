"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tilth.operators.joins import broadcast_if_small, lookup_join
from tilth.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    drop_size_estimate,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint, ``a`` or ``b``, of the undirected edges.

    Each iteration contracts the graph by merging every node into its neighbour with the smallest hash.
    This removes a constant fraction of the nodes regardless of topology, so a long chain needs no more
    iterations than a dense graph. Each component is identified by one of its nodes.
    """
    edges = checkpoint(edges.select("a", "b"))
    leader_mappings = []
    while True:
        edges = drop_size_estimate(edges)
        leaders = broadcast_if_small(_choose_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges, metrics = checkpoint_with_metrics(
            _contract_edges(edges, leaders), edges=count("*")
        )
        if not metrics["edges"]:
            break

    components = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        components = merge_components(leaders, components)
    return components


def merge_components(members: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel each member's ``component`` using a ``node`` to ``component`` mapping. Unmatched labels are kept."""
    lookup = mapping.select(
        col("node").alias("component"), col("component").alias("merged_into")
    )
    relabelled = lookup_join(members, lookup, ["component"]).withColumn(
        "component", coalesce("merged_into", "component")
    )
    return relabelled.drop("merged_into")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, leaders.toDF(endpoint, f"new_{endpoint}"), [endpoint]
        )
    cross_edges = edges.filter(col("new_a") != col("new_b"))
    return cross_edges.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    ).distinct()
