"""Group taxonomy topics with near-duplicate embeddings."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.text import topic_label
from topicloom.operators.batches import slice_batches, vector_matrix
from topicloom.operators.cells import find_candidate_cells
from topicloom.operators.components import find_connected_components
from topicloom.operators.cosine import VectorBlock, find_nonzero_indices
from topicloom.operators.indexing import fit_centroids
from topicloom.operators.skew import salted_join
from topicloom.operators.taxonomy import filter_valid_topics
from topicloom.operators.tiles import map_tiles
from topicloom.session import checkpoint_and_clean_shuffles

TILE_ROWS = 16_384

_ROWS_PER_STEP = 128
_CELLS_PER_TILE = 2


def topic_synonym_groups(
    topics: DataFrame, dims: int, min_cosine: float = 0.9, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Group valid topics into connected components, linking pairs with cosine similarity of at least ``min_cosine``."""
    valid_topics = filter_valid_topics(topics, dims)
    grouped = _assign_topic_groups(
        valid_topics, _build_similarity_edges(valid_topics, dims, min_cosine, tile_rows)
    )
    return grouped.select("topic_id", "group_id", "group_topic", "group_size")


def synonym_label_map(
    topics: DataFrame, dims: int, min_cosine: float = 0.9
) -> DataFrame:
    """Map each non-empty ``label`` to its canonical ``surviving_label``, taken from its group's lowest topic id.

    Topics with the same label are also grouped together, so each label maps to exactly one canonical label.
    """
    valid_topics = (
        filter_valid_topics(topics, dims)
        .withColumn("label", topic_label("topic"))
        .filter("label != ''")
    )
    label_roots = valid_topics.groupBy("label").agg(F.expr("min(topic_id) AS root"))
    same_label_edges = salted_join(
        valid_topics, label_roots, "label", "inner", ["topic_id"]
    ).select("topic_id", "root")
    grouped = _assign_topic_groups(
        valid_topics,
        same_label_edges.union(
            _build_similarity_edges(valid_topics, dims, min_cosine, TILE_ROWS)
        ),
    )
    return grouped.select(
        "label", topic_label("group_topic").alias("surviving_label")
    ).distinct()


def assign_topics_to_cells(
    valid_topics: DataFrame, dims: int, min_cosine: float, cells: int
) -> DataFrame:
    """Assign each topic a ``cell`` (of up to ``cells``); ``visits`` lists later cells that may contain a synonym."""
    broadcast_centroids = valid_topics.sparkSession.sparkContext.broadcast(
        fit_centroids(valid_topics, dims, cells)
    )

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = VectorBlock(broadcast_centroids.value)
        for batch in slice_batches(batches, _ROWS_PER_STEP):
            cell_ids, is_candidate = find_candidate_cells(
                VectorBlock(vector_matrix(batch["topic_emb"], dims)),
                centroids,
                min_cosine,
            )
            rows, probe_cells = find_nonzero_indices(
                is_candidate & (np.arange(is_candidate.shape[1]) > cell_ids[:, None])
            )
            probe_lists = pa.ListArray.from_arrays(
                np.searchsorted(rows, np.arange(len(batch) + 1)), probe_cells
            )
            yield batch.append_column("cell", pa.array(cell_ids)).append_column(
                "visits", probe_lists
            )

    vectors = valid_topics.select("topic_id", "topic_emb")
    return checkpoint_and_clean_shuffles(
        vectors.mapInArrow(
            assign_cells, f"{vectors.schema.toDDL()}, cell long, visits array<long>"
        )
    )


def _build_similarity_edges(
    valid_topics: DataFrame, dims: int, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Build a sparse edge list with the same connected components as the full similarity graph.

    Each topic is compared within its own cell and against higher-numbered candidate cells, so no pair of cells is
    compared twice and distant cells are pruned. Each tile emits one edge per connected topic rather than every similar
    pair, so the edge count stays linear for large groups of near-duplicates.
    """

    def find_spanning_edges(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, nodes = np.unique(
            np.concatenate([left["topic_id"], right["topic_id"]]), return_inverse=True
        )
        left_block, right_block = (
            VectorBlock(vector_matrix(side["topic_emb"], dims))
            for side in (left, right)
        )
        roots = np.arange(len(ids))
        for start in range(0, len(left), _ROWS_PER_STEP):
            approx_cosines = (
                left_block.units[start : start + _ROWS_PER_STEP] @ right_block.units.T
            )
            rows, columns = find_nonzero_indices(
                approx_cosines >= min_cosine - left_block.slack
            )
            is_match = approx_cosines[rows, columns] >= min_cosine + left_block.slack
            borderline = np.flatnonzero(~is_match)
            is_match[borderline] = (
                left_block.cosines(
                    start + rows[borderline], right_block, columns[borderline]
                )
                >= min_cosine
            )
            _union_components(
                roots,
                nodes[start + rows[is_match]],
                nodes[len(left) + columns[is_match]],
            )
        return pa.table({"topic_id": ids, "root": ids[roots]}).filter(ids != ids[roots])

    assigned = assign_topics_to_cells(
        valid_topics,
        dims,
        min_cosine,
        math.ceil(_CELLS_PER_TILE * valid_topics.count() / tile_rows),
    )
    members = assigned.drop("visits")
    probes = assigned.selectExpr("topic_id", "topic_emb", "explode(visits) AS cell")
    intra_cell_edges, cross_cell_edges = (
        map_tiles(
            side,
            "topic_id",
            members,
            "topic_id",
            tile_rows,
            find_spanning_edges,
            "topic_id bigint, root bigint",
        )
        for side in (members, probes)
    )
    return intra_cell_edges.union(cross_cell_edges)


def _assign_topic_groups(topics: DataFrame, edges: DataFrame) -> DataFrame:
    topics_with_roots = topics.join(
        find_connected_components(edges).toDF("topic_id", "root"), "topic_id", "left"
    )
    members = topics_with_roots.withColumn("group_id", F.coalesce("root", "topic_id"))
    groups = members.groupBy("group_id").agg(
        F.expr("min_by(topic, topic_id) AS group_topic"),
        F.expr("count(*) AS group_size"),
    )
    return salted_join(members, groups, "group_id", "inner", ["topic_id"])


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Update ``roots`` in place so that both endpoints of every edge point to their component's smallest node."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src, dst = src[roots_differ], dst[roots_differ]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
