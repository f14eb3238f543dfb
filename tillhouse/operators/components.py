"""Connected components by iterative graph contraction.

Each task runs union-find on its local edges. When tasks assign different roots to a node, those
roots are linked to form the next, smaller graph. Roots are chosen in hash order, so even a long
chain shrinks by a constant factor and converges in a logarithmic number of iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import prepare_skew_join
from tillhouse.session import materialize

EDGES_PER_MERGE = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Label each node of an undirected graph with its connected component.

    ``edges`` has two non-null 64-bit id columns. The result has one row per ``node`` on an edge;
    ``component`` is the id of a representative node, shared by all nodes in that component.
    """
    edges = edges.toDF("node", "neighbour")
    levels: list[DataFrame] = []
    while True:
        local_roots = materialize(
            _merge_local_components(edges, len(levels), edges_per_merge)
        )
        roots = local_roots.groupBy("node").agg(F.min("centre").alias("component"))
        levels.append(roots)
        edges = materialize(
            local_roots.join(prepare_skew_join(roots, "node"), "node")
            .filter(F.col("centre") != F.col("component"))
            .select(
                F.col("centre").alias("node"), F.col("component").alias("neighbour")
            )
            .distinct()
        )
        if edges.isEmpty():
            break
    labels = levels.pop()
    for roots in reversed(levels):
        parent_labels = prepare_skew_join(
            labels.toDF("component", "merged_into"), "component"
        )
        labels = roots.join(parent_labels, "component", "left").select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels


def _merge_local_components(
    edges: DataFrame, seed: int, edges_per_merge: int
) -> DataFrame:
    """Map each ``node`` to its root (``centre``) within batches of about ``edges_per_merge`` edges.

    The result is correct for any partitioning, so Spark may split the edges of a high-degree node.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def merge_partition(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        def find_roots(buffer: list) -> pa.RecordBatch:
            table = pa.Table.from_batches(buffer)
            endpoints = np.concatenate([table["node"], table["neighbour"]])
            ranks = np.concatenate([table["node_rank"], table["neighbour_rank"]])
            nodes, first_index, inverse = np.unique(
                endpoints, return_index=True, return_inverse=True
            )
            rank_order = np.argsort(ranks[first_index], kind="stable")
            left, right = np.split(np.argsort(rank_order)[inverse], 2)
            nodes, parent = nodes[rank_order], np.arange(len(nodes))
            while (unmerged := parent[left] != parent[right]).any():
                left = parent[left[unmerged]]
                right = parent[right[unmerged]]
                np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            return pa.record_batch({"node": nodes, "centre": nodes[parent]})

        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(batch)
            edge_count += batch.num_rows
            if edge_count >= edges_per_merge:
                yield find_roots(buffer)
                buffer, edge_count = [], 0
        if buffer:
            yield find_roots(buffer)

    bidirectional_edges = F.array(
        F.struct("node", "neighbour"),
        F.struct(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")),
    )
    return (
        edges.select(F.inline(bidirectional_edges))
        .hint("rebalance", "node")
        .sortWithinPartitions("node")
        .withColumns(
            {f"{name}_rank": F.xxhash64(F.lit(seed), name) for name in edges.columns}
        )
        .mapInArrow(merge_partition, "node long, centre long")
    )
