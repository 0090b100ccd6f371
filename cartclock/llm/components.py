"""Connected components of a graph of any size, by repeated local contraction."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartclock.llm.batches import coalesce_batches
from cartclock.llm.minhash import mix_bits
from cartclock.operators.skew import join_lookup
from cartclock.session import get_max_task_rows
from cartclock.workspace import stage, stage_small_table


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Label each ``node`` of materialized ``edges`` (``a``, ``b``) with its ``component``, a representative node id.

    Each task runs union-find on the edges in its own partition, so high-degree nodes don't cause task
    skew. Every node is then merged into the first of its local roots, in a pseudorandom order that differs
    per level. The edges between merged nodes form a smaller graph, which is solved recursively. Each
    level removes a constant fraction of the nodes in expectation, regardless of graph topology.
    """
    max_task_rows = get_max_task_rows(edges.sparkSession)

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, max_task_rows):
            yield _find_local_roots(chunk["a"].to_numpy(), chunk["b"].to_numpy(), level)

    local_roots = stage(
        edges.select("a", "b").mapInArrow(
            contract_partition, "node long, root long, precedence long"
        )
    )
    labels = stage_small_table(
        local_roots.groupBy("node").agg(
            F.min_by("root", "precedence").alias("component")
        )
    )
    contracted = join_lookup(
        local_roots.filter(F.col("node") != F.col("root")),
        labels.toDF("node", "a"),
        ["node"],
    )
    contracted = join_lookup(contracted, labels.toDF("root", "b"), ["root"]).filter(
        F.col("a") != F.col("b")
    )
    if contracted.isEmpty():
        return labels
    remaining_edges = stage_small_table(
        contracted.select(F.least("a", "b"), F.greatest("a", "b"))
        .toDF("a", "b")
        .distinct()
    )
    next_level_labels = connected_components(
        remaining_edges.coalesce(math.ceil(remaining_edges.count() / max_task_rows)),
        level + 1,
    )
    joined_labels = join_lookup(
        labels, next_level_labels.toDF("component", "final"), ["component"]
    )
    return stage(
        joined_labels.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    )


def _find_local_roots(src: np.ndarray, dst: np.ndarray, level: int) -> pa.RecordBatch:
    endpoints = np.concatenate([src, dst])
    hashes = mix_bits(mix_bits(endpoints.view(np.uint64)) + np.uint64(level)).view(
        np.int64
    )
    precedence, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    root = np.arange(len(precedence))
    left = node_indices[: len(src)]
    right = node_indices[len(src) :]
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return pa.record_batch(
        {"node": nodes, "root": nodes[root], "precedence": precedence[root]}
    )
