"""A cone tree over topic vectors, which finds a vector's exact score band without scoring every topic.

Each cone has a topic as its axis and an angle that covers all topics in its subtree. The axis gives a query vector one
actual score, and the angle gives upper and lower bounds on the rest. A band depends on both the minimum and maximum
score, so a cone is expanded if it could contain the minimum, or a score above the lower bound on the band's threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from topicloom.operators.cells import find_nearest_centroids
from topicloom.operators.cosine import ScoreBand, Selection, find_nonzero_indices

_BRANCHING_FACTOR = 8
_TOP_CONES = 64


class ConeLevel(NamedTuple):
    """One level of the tree: unit ``axes``, their ``angles``, and each cone's parent on the level above."""

    axes: np.ndarray
    angles: np.ndarray
    parents: np.ndarray


@dataclass(frozen=True, eq=False)
class ConeTree:
    """Cone ``levels`` from widest to narrowest. The leaves are cells; each topic is in the cell of its nearest axis."""

    levels: list[ConeLevel]

    @classmethod
    def above(cls, axes: np.ndarray, min_cosines: np.ndarray) -> ConeTree:
        """Build the tree bottom-up from each cell's axis and its minimum cosine similarity to a member topic."""
        tolerance = get_rounding_tolerance(axes)
        levels = []
        angles = _cosines_to_angles(min_cosines - tolerance)
        while len(axes) > _TOP_CONES:
            parent_axes = sample_farthest_points(
                axes, max(len(axes) // _BRANCHING_FACTOR, _TOP_CONES)
            )
            levels.insert(
                0,
                ConeLevel(
                    axes, angles, parents := find_nearest_centroids(axes, parent_axes)
                ),
            )
            angle_bounds = angles + _cosines_to_angles(
                np.einsum("ij,ij->i", axes, parent_axes[parents]) - tolerance
            )
            axes = parent_axes
            angles = np.zeros(len(parent_axes), np.float32)
            np.maximum.at(angles, parents, angle_bounds)
        return cls([ConeLevel(axes, angles, np.zeros(len(axes), int)), *levels])

    @property
    def centres(self) -> np.ndarray:
        return self.levels[-1].axes

    @property
    def most_visits(self) -> int:
        return len(self.centres)

    def visitors(self, unit_vectors: np.ndarray, selection: Selection) -> np.ndarray:
        """Return a (cell, vector) mask of the cells that may contain a selected topic or the min or max score."""
        band = (
            selection
            if isinstance(selection, ScoreBand)
            else ScoreBand(0 if selection.count == 1 else 100)
        )
        tolerance = get_rounding_tolerance(unit_vectors)
        expanded = np.ones((1, len(unit_vectors)), bool)
        high, low = (np.full(len(unit_vectors), bound, np.float32) for bound in (-1, 1))
        for level in self.levels:
            rows, nodes, scores = _score_children(level, expanded, unit_vectors)
            np.maximum.at(high, rows, scores - tolerance)
            np.minimum.at(low, rows, scores + tolerance)
            upper = (
                np.cos(
                    np.maximum(
                        _cosines_to_angles(scores + tolerance) - level.angles[nodes], 0
                    )
                )
                + tolerance
            )
            lower = (
                np.cos(
                    np.minimum(
                        _cosines_to_angles(scores - tolerance) + level.angles[nodes],
                        np.pi,
                    )
                )
                - tolerance
            )
            min_lower = low.copy()
            np.minimum.at(min_lower, rows, lower)
            expanded = np.zeros((len(level.axes), len(unit_vectors)), bool)
            expanded[nodes, rows] = (upper >= band.threshold(min_lower, high)[rows]) | (
                lower <= low[rows]
            )
        return expanded


def get_rounding_tolerance(unit_vectors: np.ndarray) -> np.float32:
    """Return an upper bound on the rounding error of a single-precision cosine for vectors of this dimension."""
    return np.float32(4 * (unit_vectors.shape[1] + 8) * 2.0**-24)


def _score_children(
    level: ConeLevel, expanded: np.ndarray, unit_vectors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Score each vector against the child axes of its expanded cones, returning (row, child, cosine) arrays."""
    parents, vector_indices = find_nonzero_indices(expanded)
    results = []
    for parent, (start, stop) in enumerate(
        pairwise(np.searchsorted(parents, np.arange(len(expanded) + 1)))
    ):
        rows = vector_indices[start:stop]
        children = np.flatnonzero(level.parents == parent)
        scores = unit_vectors[rows] @ level.axes[children].T
        results.append(
            (
                np.repeat(rows, len(children)),
                np.tile(children, len(rows)),
                scores.ravel(),
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def sample_farthest_points(unit_vectors: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` vectors by farthest-point sampling, which keeps the maximum cone angle small."""
    selected = []
    max_similarity = np.full(len(unit_vectors), -np.inf, np.float32)
    for _ in range(count):
        selected.append(max_similarity.argmin())
        np.maximum(
            max_similarity,
            unit_vectors @ unit_vectors[selected[-1]],
            out=max_similarity,
        )
    return unit_vectors[np.unique(selected)]


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
