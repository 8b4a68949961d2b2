"""Connected components: union-find within each partition, then star contraction across partitions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicloom.llm.arrays import batch_by_size
from topicloom.operators.components import find_connected_components
from topicloom.session import checkpoint_and_clean_shuffles

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Each task first contracts its local edges into stars, which removes most of the work from the shuffle stages.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _to_star_edges(pa.concat_batches(batch_group))
            for batch_group in batch_by_size(batches, edges_per_task)
        )

    edges = checkpoint_and_clean_shuffles(
        edges.toDF("node", "root").filter("node != root").distinct()
    )
    return find_connected_components(
        edges.coalesce(edges.count() // edges_per_task + 1).mapInArrow(
            contract_partition, edges.schema
        )
    )


def merge_components(labels: np.ndarray, members: np.ndarray | list[int]) -> None:
    """Merge the components of ``members`` in place. ``labels`` maps each row to its component's representative row."""
    member_labels = labels[members]
    if (min_label := member_labels.min()) != member_labels.max():
        should_merge = np.zeros(len(labels), bool)
        should_merge[member_labels] = True
        labels[should_merge[labels]] = min_label


def connect(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge ``edges`` of shape ``(2, n)`` into ``roots``, and return the smallest row in each row's component."""
    while edges.size:
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(np.concatenate(edges.columns), return_inverse=True)
    return pa.record_batch(
        {
            "node": nodes,
            "root": nodes[connect(np.arange(len(nodes)), endpoints.reshape(2, -1))],
        }
    )
