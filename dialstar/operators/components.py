"""Connected components by randomized contraction.

In each iteration, every node picks the node with the smallest hash among itself and its neighbours
as its leader, and the graph is contracted to those leaders. This removes a constant fraction of
the nodes on average, so even a long chain needs only O(log n) iterations, each on less data
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from dialstar.functions.columns import explode_rows
from dialstar.operators.skew import lookup_join
from dialstar.sources.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its connected ``component``.

    A component's id is the id of one of its nodes.
    """
    remaining_edges = materialize(_symmetrize_edges(edges, src_col, dst_col))
    leader_mappings = []
    for iteration in count():
        leader_mappings.append(materialize(_choose_leaders(remaining_edges, iteration)))
        remaining_edges = materialize(
            _contract_edges(remaining_edges, leader_mappings[-1])
        )
        if remaining_edges.isEmpty():
            break

    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        final_labels = labels.toDF("leader", "final")
        joined = lookup_join(leaders, final_labels, ["leader"], ["node"], "left")
        labels = materialize(
            joined.select("node", coalesce("final", "leader").alias("leader"))
        )
    return labels.withColumnRenamed("leader", "component")


def _symmetrize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each distinct edge in both directions, excluding self-loops."""
    src, dst = col(src_col), col(dst_col)
    both_directions = explode_rows(
        {"node": src, "neighbour": dst}, {"node": dst, "neighbour": src}
    )
    return edges.filter(src != dst).select(both_directions).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.select(
        "node", explode(array("node", "neighbour")).alias("candidate")
    )
    candidate_hash = xxhash64(lit(seed), "candidate")
    return candidates.groupBy("node").agg(
        min_by("candidate", candidate_hash).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace edge endpoints with their leaders, using skew-aware joins for high-degree nodes."""
    endpoints = ["node", "neighbour"]
    relabelled = edges.filter(col("node") < col("neighbour"))
    for name in endpoints:
        relabelled = lookup_join(
            relabelled, leaders.toDF(name, f"{name}_leader"), [name], endpoints
        )
    return _symmetrize_edges(relabelled, "node_leader", "neighbour_leader")
