"""Connected components using randomized graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected ``(a, b)`` edges, following paths of any length.

    Returns every ``node`` that has an edge to another node, with the representative node that identifies
    its ``component``.

    Each iteration merges every node into the member of its neighbourhood with the lowest hash. This
    removes a constant fraction of the nodes regardless of graph shape, so the iteration count is logarithmic
    in the size of the largest component and each iteration is cheaper than the last. Neighbours are only
    aggregated, never collected or paired, so there is no limit on node degree.
    """
    remaining_edges = stage(edges.select("a", "b").filter("a != b"))
    merges: list[DataFrame] = []
    while not merges or not remaining_edges.isEmpty():
        merges.append(stage(_choose_merge_targets(remaining_edges, seed=len(merges))))
        remaining_edges = stage(_contract_edges(remaining_edges, merges[-1]))

    # Resolve the merges in reverse order so that the smallest tables are joined first.
    labels_df = merges.pop()
    for merge_df in reversed(merges):
        joined_df = merge_df.join(labels_df.toDF("target", "final"), "target", "left")
        labels_df = joined_df.select(
            "node", F.coalesce("final", "target").alias("target")
        )
    return labels_df.toDF("node", "component")


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return the merge ``target`` for each ``node``, which may be the node itself."""

    def hash_node(node: Column | str) -> Column:
        return F.xxhash64(node, F.lit(seed))

    node = F.col("node")
    neighbour = F.col("neighbour")
    candidate = F.when(hash_node(node) <= hash_node(neighbour), node).otherwise(
        neighbour
    )
    # A leaf node uses its only neighbour's target, so a star of any size contracts in one iteration.
    leader = F.when(F.min(neighbour) == F.max(neighbour), F.min(neighbour)).otherwise(
        node
    )
    symmetric_edges = (
        edges.select("a", "b").union(edges.select("b", "a")).toDF("node", "neighbour")
    )
    targets_df = stage(
        symmetric_edges.groupBy("node").agg(
            F.min_by(candidate, hash_node(candidate)).alias("target"),
            leader.alias("leader"),
        )
    )
    resolved_df = targets_df.select("node", "leader").join(
        targets_df.select(node.alias("leader"), "target"), "leader"
    )
    return resolved_df.select("node", "target")


def _contract_edges(edges: DataFrame, targets_df: DataFrame) -> DataFrame:
    mapped_edges = edges.join(targets_df.toDF("a", "to_a"), "a").join(
        targets_df.toDF("b", "to_b"), "b"
    )
    return (
        mapped_edges.filter("to_a != to_b")
        .selectExpr("least(to_a, to_b) AS a", "greatest(to_a, to_b) AS b")
        .distinct()
    )
