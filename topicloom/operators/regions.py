"""Group index cells into a few regions, so that a vector is shuffled once per region instead of once per cell.

A vector probes more cells as the taxonomy grows, but those cells are close together. Within a region it is still
scored only against the cells that it probes, so regions don't affect the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from topicloom.operators.batches import vector_matrix
from topicloom.operators.cosine import ScoreBand, TopK, Selection, TopicBlock

_SPLIT_PASSES = 12
_VISITS_PER_BATCH = 1 << 17


def assign_cell_regions(
    centroids: np.ndarray, sizes: np.ndarray, count: int
) -> np.ndarray:
    """Assign each cell to one of ``count`` regions of neighbouring cells, roughly balanced by the cell ``sizes``."""
    regions = np.zeros(len(centroids), np.int32)
    if count > 1 and len(centroids) > 1:
        # Bisect the cells along their first principal component, found by power iteration.
        centred = np.float64(centroids) - centroids.mean(axis=0)
        projections = centred @ centred[0]
        for _ in range(_SPLIT_PASSES):
            projections = centred @ (projections @ centred) / len(centroids)
        order = np.argsort(projections, kind="stable")
        half = count // 2
        midpoints = np.cumsum(sizes[order]) - sizes[order] / 2
        low, high = np.split(
            order, [np.searchsorted(midpoints, sizes.sum() * half / count)]
        )
        regions[low] = assign_cell_regions(centroids[low], sizes[low], half)
        regions[high] = half + assign_cell_regions(
            centroids[high], sizes[high], count - half
        )
    return regions


def group_visits_by_region(probe_mask: np.ndarray, regions: np.ndarray) -> pa.ListArray:
    """For each vector (a column of ``probe_mask``), group the cells it probes into (``region``, ``visits``) structs."""
    region_order = np.argsort(regions, kind="stable").astype(np.int32)
    rows, positions = np.nonzero(probe_mask[region_order].T)
    cells = region_order[positions]
    starts = np.flatnonzero(np.diff(rows << 32 | regions[cells], prepend=-1))
    visits = pa.ListArray.from_arrays(np.append(starts, len(cells)), cells)
    region_visits = pa.StructArray.from_arrays(
        [regions[cells[starts]], visits], ["region", "visits"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows[starts], np.arange(probe_mask.shape[1] + 1)), region_visits
    )


def score_region(
    vectors: pa.Table, topics: pa.Table, dims: int, selection: Selection
) -> Iterator[pa.Table]:
    """Score each ``_vector`` against topics whose ``home`` is in its ``visits``, yielding one ``part`` per ``_row``."""
    topics_by_cell = _group_indices_by_value(np.asarray(topics["home"]))
    topics = topics.combine_chunks()
    visit_count = sum(len(chunk.flatten()) for chunk in vectors["visits"].chunks)
    batch_size = max(len(vectors) * _VISITS_PER_BATCH // visit_count, 1)
    for start in range(0, len(vectors), batch_size):
        batch = vectors.slice(start, batch_size)
        rows = []
        scores = []
        matrix = vector_matrix(batch["_vector"], dims)
        visits = batch["visits"].combine_chunks()
        thresholds = (
            np.asarray(batch["threshold"]) if isinstance(selection, ScoreBand) else None
        )
        vector_indices = np.asarray(visits.value_parent_indices())
        for cell, positions in _group_indices_by_value(
            np.asarray(visits.flatten())
        ).items():
            if cell in topics_by_cell:
                block = TopicBlock(topics.take(topics_by_cell[cell]), dims, selection)
                for indices in np.array_split(
                    vector_indices[positions], -(-len(positions) // block.batch_rows)
                ):
                    rows.append(indices)
                    scores.append(
                        block.score(
                            matrix[indices],
                            None if thresholds is None else thresholds[indices],
                        )
                    )
        if rows:
            scored_rows, vector_indices = np.unique(
                np.concatenate(rows), return_inverse=True
            )
            merged = _merge_scores(pa.concat_arrays(scores), vector_indices, selection)
            yield pa.table({"_row": batch["_row"].take(scored_rows), "part": merged})


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def _merge_scores(
    scores: pa.StructArray, vector_indices: np.ndarray, selection: Selection
) -> pa.StructArray:
    """Merge per-cell scores into one ``SCORES_TYPE`` value per vector. ``vector_indices`` are zero-based."""
    num_vectors, stats = vector_indices.max() + 1, {}
    for name, reducer in (
        ("length", np.fmax),
        ("min_score", np.fmin),
        ("max_score", np.fmax),
    ):
        stats[name] = np.full(num_vectors, np.nan)
        reducer.at(stats[name], vector_indices, np.asarray(scores.field(name)))
    matches = scores.field("matches")
    candidates = matches.flatten()
    vector_indices = vector_indices[np.asarray(matches.value_parent_indices())]
    order = np.lexsort(
        (
            np.asarray(candidates.field("topic_id")),
            -np.asarray(candidates.field("score")),
            vector_indices,
        )
    )
    if isinstance(selection, TopK):
        starts = np.searchsorted(vector_indices[order], np.arange(num_vectors))
        order = order[
            np.arange(len(order)) - starts[vector_indices[order]] < selection.count
        ]
    selected = pa.ListArray.from_arrays(
        np.searchsorted(vector_indices[order], np.arange(num_vectors + 1)),
        candidates.take(order),
    )
    return pa.StructArray.from_arrays([*stats.values(), selected], [*stats, "matches"])
