"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each pass, every node merges into the node with the lowest hash among itself and its neighbours. This removes a
constant fraction of the nodes on average, so even a long chain takes only a logarithmic number of passes over a
shrinking edge set. The first pass ranks by id instead, which immediately resolves any component whose nodes are all
adjacent to its lowest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from ordermill.operators.frames import repeated_keys
from ordermill.sources.scratch import materialise


def with_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, prefix: str
) -> DataFrame:
    """Add `<prefix>_id`, the lowest node id in each node's component, and `<prefix>_size`.

    `edges` is an undirected edge list with two columns of node ids. An isolated node forms a component of size one.
    """
    labels = materialise(_label_components(edges.toDF("a", "b")), "component-labels")
    members = labels.join(repeated_keys(labels, ["label"], "node"), "label")
    return nodes.join(
        members.select(col("node").alias(node_col), "earliest", "members"),
        node_col,
        "left",
    ).select(
        *nodes.columns,
        coalesce("earliest", node_col).alias(f"{prefix}_id"),
        coalesce("members", lit(1)).alias(f"{prefix}_size"),
    )


def _label_components(edges: DataFrame) -> DataFrame:
    """Return (node, label) for every node with an edge. Nodes share a label if and only if they are connected."""
    edges = materialise(edges, "edges")
    merges = []
    while not merges or not edges.isEmpty():
        merges.append(
            materialise(_find_merge_targets(edges, step=len(merges)), "merges")
        )
        edges = materialise(_contract_edges(edges, merges[-1]), "edges")
    labels = merges.pop()
    for merge_targets in reversed(merges):
        joined = merge_targets.join(labels.toDF("label", "final"), "label", "left")
        labels = joined.select("node", coalesce("final", "label").alias("label"))
    return labels


def _find_merge_targets(edges: DataFrame, step: int) -> DataFrame:
    rank_a, rank_b = (
        xxhash64(lit(step), endpoint) if step else col(endpoint) for endpoint in "ab"
    )
    min_rank_endpoint = when(rank_a < rank_b, col("a")).otherwise(col("b"))
    return (
        edges.withColumn("node", explode(array("a", "b")))
        .groupBy("node")
        .agg(min_by(min_rank_endpoint, least(rank_a, rank_b)).alias("label"))
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    return (
        edges.join(merge_targets.toDF("a", "new_a"), "a")
        .join(merge_targets.toDF("b", "new_b"), "b")
        .filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
