"""An inverted-file (IVF) index over topic vectors, for approximate matching.

Topics are partitioned into cells by nearest centroid. A vector probes only its nearest cells, which contain the topics
in its score band, and its few farthest cells, which provide the low end of its score range.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa

from topicloom.operators.cosine import (
    ScoreBand,
    Selection,
    TopicBlock,
    VectorBlock,
    find_nonzero_indices,
)

_ROWS_PER_STEP = 4096
_SCORES_PER_BATCH = 1 << 24
_ROUNDING_TOLERANCE = 1e-6


class TopicIndex(Protocol):
    """An index that assigns topics to the nearest of ``centres``. A vector probes at most ``most_visits`` cells."""

    centres: np.ndarray
    most_visits: int

    def visitors(self, unit_vectors: np.ndarray, selection: Selection) -> np.ndarray:
        """Return a boolean mask of shape (cells, vectors) marking the cells that each vector probes."""


@dataclass(frozen=True, eq=False)
class CellIndex:
    """Cell centroids and the number of nearest and farthest cells to probe per vector."""

    centres: np.ndarray
    near: int
    far: int

    @property
    def most_visits(self) -> int:
        return self.near + self.far

    def visitors(self, unit_vectors: np.ndarray, selection: Selection) -> np.ndarray:
        by_distance = np.argsort(-(unit_vectors @ self.centres.T), axis=1)
        probed_cells = np.hstack(
            [
                by_distance[:, : self.near],
                by_distance[:, len(self.centres) - self.far :],
            ]
        )
        probe_mask = np.zeros((len(self.centres), len(unit_vectors)), bool)
        np.put_along_axis(probe_mask, probed_cells.T, True, axis=0)
        return probe_mask


def find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the index of the nearest centroid for each unit vector."""
    chunks = np.array_split(unit_vectors, len(unit_vectors) // _ROWS_PER_STEP + 1)
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def find_candidate_cells(
    vectors: VectorBlock, centroids: VectorBlock, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's assigned cell and a mask of the cells that could hold a match of at least ``min_cosine``.

    All members of another cell lie beyond the hyperplane that bisects the two centroids. If a vector's angle to that
    hyperplane is wider than the threshold allows, it cannot match any of them, so pruning causes no false negatives.
    """
    unit_vectors, unit_centroids = (
        block.values / block.lengths[:, None] for block in (vectors, centroids)
    )
    scores = unit_vectors @ unit_centroids.T
    assignments = scores.argmax(axis=1)
    distances = np.sqrt(
        np.maximum(2 - 2 * unit_centroids[assignments] @ unit_centroids.T, 0)
    )
    sine = math.sqrt(1 - min(max(min_cosine, 0), 1) ** 2)
    return (
        assignments,
        scores.max(axis=1, keepdims=True) - scores
        <= sine * distances + _ROUNDING_TOLERANCE,
    )


class IndexedTopicBlock(TopicBlock):
    """A topic block for a whole taxonomy that scores each vector only against the cells it probes."""

    def __init__(self, topics: pa.Table, dims: int, band: ScoreBand, index: TopicIndex):
        super().__init__(topics, dims, band)
        assignments = find_nearest_centroids(self.topics.units, index.centres)
        self.index = index
        self.members = {
            cell: np.flatnonzero(assignments == cell) for cell in np.unique(assignments)
        }
        # Large batches give each cell enough query vectors for matrix multiplication to be efficient.
        topics_per_vector = math.ceil(
            len(topics) * index.most_visits / len(index.centres)
        )
        self.batch_rows = min(
            max(_SCORES_PER_BATCH // topics_per_vector, 1), _ROWS_PER_STEP
        )

    def shortlist(
        self, vectors: VectorBlock, thresholds: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        probe_mask = self.index.visitors(vectors.units, self.selection)
        # Fall back to probing every cell if all of a vector's selected cells are empty.
        probe_mask[:, ~probe_mask[list(self.members)].any(axis=0)] = True

        low, high = (
            np.full(len(vectors.units), bound, np.float32)
            for bound in (np.inf, -np.inf)
        )
        scored_cells = []
        for cell, columns in self.members.items():
            rows = np.flatnonzero(probe_mask[cell])
            if not rows.size:
                continue
            approx_scores = self.topics.units[columns] @ vectors.units[rows].T
            low[rows] = np.minimum(low[rows], approx_scores.min(axis=0))
            high[rows] = np.maximum(high[rows], approx_scores.max(axis=0))
            scored_cells.append((rows, columns, approx_scores))

        cutoffs = (
            self.selection.threshold(low, high) if thresholds is None else thresholds
        ) - vectors.slack
        pairs = [np.zeros(0, int)]
        for rows, columns, approx_scores in scored_cells:
            topic_idx, vector_idx = find_nonzero_indices(
                (approx_scores >= cutoffs[rows])
                | (approx_scores <= low[rows] + vectors.slack)
            )
            pairs.append(rows[vector_idx] * len(self.ids) + columns[topic_idx])
        return np.divmod(np.sort(np.concatenate(pairs)), len(self.ids))
