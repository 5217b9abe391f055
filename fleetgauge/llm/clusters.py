"""Cluster near-duplicates using connected components over locally contracted edges."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetgauge.operators.components import connected_components
from fleetgauge.sources.scratch import materialize_with_count, release

EDGE_SCHEMA = "a bigint, b bigint"


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to at most one per node, pointing to its component's smallest node. Preserves connectivity."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    parent = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def find_component_roots(edges: DataFrame, task_links: int = 1_000_000) -> DataFrame:
    """Map each `node` in the edges `(a, b)` to `root`, the smallest node in its component. Root nodes are omitted.

    Each task first contracts about `task_links` edges in memory, reducing the number of distributed iterations.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            table = pa.Table.from_batches(partition_batches)
            yield pa.record_batch(
                list(contract_to_stars(table["a"].to_numpy(), table["b"].to_numpy())),
                ["a", "b"],
            )

    distinct_edges, edge_count = materialize_with_count(edges.distinct())
    num_partitions = max(1, math.ceil(edge_count / task_links))
    roots = connected_components(
        distinct_edges.repartition(num_partitions).mapInArrow(
            contract_partition, EDGE_SCHEMA
        )
    )
    release(distinct_edges)
    return roots
