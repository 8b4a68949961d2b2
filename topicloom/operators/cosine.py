"""The arithmetic that one task does to score a batch of vectors against a block of topics.

A single-precision matrix product finds the few topics that can matter for each vector. Only those pairs are then
scored in double precision, each on its own, so a score never depends on how the rows were batched.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa

from topicloom.operators.batches import to_list_array, vector_matrix, scatter_with_nulls

Value = TypeVar("Value")

SCORES_TYPE = (
    "struct<length: double, min_score: double, max_score: double, "
    "matches: array<struct<topic_id: bigint, label: string, score: double>>>"
)

# Intermediate matrices are kept to about this many values, so that they stay in the processor's cache.
_WORKING_VALUES = 1 << 19


@dataclass(frozen=True)
class ScoreBand:
    """Keep the topics that score strictly above ``max - (max - min) * percent / 100``.

    With ``distinct_labels``, only the best topic of each label is kept.
    """

    percent: float = 10
    distinct_labels: bool = True

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError(f"percent must lie between 0 and 100, not {self.percent}.")

    def threshold(self, low: Value, high: Value) -> Value:
        """The cut-off for a score range, for arrays and for columns alike."""
        return high - (high - low) * self.percent / 100


@dataclass(frozen=True)
class TopK:
    """Keep the ``count`` best topics, however low they score."""

    count: int = 1

    def __post_init__(self) -> None:
        if self.count < 1:
            raise ValueError(f"count must be at least 1, not {self.count}.")


Selection = ScoreBand | TopK


def _row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


class VectorBlock:
    """The usable rows of a matrix, with their lengths and a single-precision copy scaled to length 1."""

    def __init__(self, matrix: np.ndarray):
        matrix = matrix.astype(np.float64, copy=False)
        lengths = np.sqrt(_row_dots(matrix, matrix))
        self.usable = np.isfinite(lengths) & (lengths > 0)
        self.values = matrix if self.usable.all() else matrix[self.usable]
        self.lengths = lengths[self.usable]
        self.units = np.multiply(
            self.values,
            1 / self.lengths[:, None],
            out=np.empty(self.values.shape, np.float32),
        )
        # Twice the most by which the difference of two products of ``units`` can be wrong.
        self.slack = 4 * (matrix.shape[1] + 2) * 2.0**-24

    def cosines(
        self, rows: np.ndarray, other: VectorBlock, columns: np.ndarray
    ) -> np.ndarray:
        """The double-precision cosine of each pair of a row here and a row of ``other``."""
        dots = np.empty(len(rows))
        step = max(_WORKING_VALUES // 32 // self.values.shape[1], 1)
        for start in range(0, len(rows), step):
            part = slice(start, start + step)
            dots[part] = _row_dots(self.values[rows[part]], other.values[columns[part]])
        return dots / (self.lengths[rows] * other.lengths[columns])


def find_nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows and columns at which a matrix is true; several times faster than ``np.nonzero``."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


class TopicBlock:
    """A non-empty table of ``topic_id``, ``label`` and usable ``topic_emb``, ready to score vectors."""

    def __init__(self, topics: pa.Table, dims: int, selection: Selection):
        topics = topics.sort_by("topic_id")
        self.ids = topics["topic_id"].combine_chunks()
        self.labels = topics["label"].combine_chunks()
        self.label_codes = np.asarray(self.labels.dictionary_encode().indices)
        self.topics = VectorBlock(vector_matrix(topics["topic_emb"], dims))
        self.selection = selection
        self.batch_rows = max(_WORKING_VALUES // max(len(topics), dims), 32)

    def score(
        self, matrix: np.ndarray, thresholds: np.ndarray | None = None
    ) -> pa.StructArray:
        """One ``SCORES_TYPE`` value per row, null for unusable rows. Matches are ordered by score, then topic.

        A block that is only a part of its taxonomy can't work out a band, and is given the usable rows' ``thresholds``.
        """
        vectors = VectorBlock(matrix)
        rows, columns = self.shortlist(vectors, thresholds)
        scores = vectors.cosines(rows, self.topics, columns)
        # The sorts are stable, so equal scores stay in topic order. Short integers sort in linear time.
        order = np.argsort(-scores, kind="stable")
        order = order[
            np.argsort(
                rows[order].astype(np.min_scalar_type(len(matrix))), kind="stable"
            )
        ]
        rows = rows[order]
        columns = columns[order]
        scores = scores[order]

        every_row = np.arange(len(vectors.units) + 1)
        starts = np.searchsorted(rows, every_row)
        high = scores[starts[:-1]]
        low = scores[starts[1:] - 1]
        if isinstance(self.selection, TopK):
            kept = np.flatnonzero(
                np.arange(len(rows)) - starts[rows] < self.selection.count
            )
        else:
            thresholds = (
                self.selection.threshold(low, high)
                if thresholds is None
                else thresholds
            )
            kept = np.flatnonzero(scores > thresholds[rows])
            if self.selection.distinct_labels:
                row_labels = (
                    rows[kept] * len(self.ids) + self.label_codes[columns[kept]]
                )
                kept = kept[np.sort(np.unique(row_labels, return_index=True)[1])]

        matches = pa.StructArray.from_arrays(
            [
                self.ids.take(columns[kept]),
                self.labels.take(columns[kept]),
                scores[kept],
            ],
            ["topic_id", "label", "score"],
        )
        results = pa.StructArray.from_arrays(
            [
                vectors.lengths,
                low,
                high,
                pa.ListArray.from_arrays(
                    np.searchsorted(rows[kept], every_row), matches
                ),
            ],
            ["length", "min_score", "max_score", "matches"],
        )
        return scatter_with_nulls(results, vectors.usable)

    def count_labels(
        self, matrix: np.ndarray, bands: Sequence[ScoreBand]
    ) -> pa.ListArray:
        """Each row's number of distinct labels in each of several bands; null for unusable rows."""
        vectors = VectorBlock(matrix)
        scores = vectors.values @ self.topics.values.T
        scores /= np.outer(vectors.lengths, self.topics.lengths)
        low, high = scores.min(axis=1), scores.max(axis=1)
        thresholds = np.stack([band.threshold(low, high) for band in bands])
        rows, columns = find_nonzero_indices(scores > thresholds.min(axis=0)[:, None])
        # Each label's best score is gathered in a cell of its own.
        best = np.full(scores.size, -np.inf)
        np.maximum.at(
            best,
            rows * len(self.ids) + self.label_codes[columns],
            scores[rows, columns],
        )
        cells = np.flatnonzero(best > -np.inf)
        rows, best = cells // len(self.ids), best[cells]
        counts = [
            np.bincount(rows[best > limits[rows]], minlength=len(low))
            for limits in thresholds
        ]
        return scatter_with_nulls(
            to_list_array(np.stack(counts, axis=1, dtype=np.int32)), vectors.usable
        )

    def shortlist(
        self, vectors: VectorBlock, thresholds: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The (vector, topic) pairs, in that order, that may be selected or that hold a vector's lowest score."""
        rough = vectors.units @ self.topics.units.T
        low, high = rough.min(axis=1), rough.max(axis=1)
        if isinstance(self.selection, ScoreBand):
            floor = (
                self.selection.threshold(low, high)
                if thresholds is None
                else thresholds.astype(np.float32)
            )
        else:
            count = min(self.selection.count, len(self.ids))
            floor = (
                high if count == 1 else np.partition(rough, -count, axis=1)[:, -count]
            )
        listed = rough >= (floor - vectors.slack)[:, None]
        listed[
            np.arange(len(rough)),
            self._lowest(vectors, rough <= (low + vectors.slack)[:, None]),
        ] = True
        return find_nonzero_indices(listed)

    def _lowest(self, vectors: VectorBlock, contenders: np.ndarray) -> np.ndarray:
        """Each vector's lowest-scoring topic. Sparse vectors have hundreds of contenders, so one product decides."""
        lowest = contenders.argmax(axis=1)
        contenders[np.arange(len(lowest)), lowest] = False
        unclear = contenders.any(axis=1)
        columns = np.union1d(np.flatnonzero(contenders.any(axis=0)), lowest[unclear])
        if len(columns):
            products = vectors.values[unclear] @ self.topics.values[columns].T
            lowest[unclear] = columns[
                (products / self.topics.lengths[columns]).argmin(axis=1)
            ]
        return lowest
