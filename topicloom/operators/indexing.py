"""Build an approximate or exact index for a taxonomy, fitted to all its topics on the executors."""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.vectors import is_valid_vector
from topicloom.operators.batches import slice_batches, vector_matrix
from topicloom.operators.cells import CellIndex, find_nearest_centroids
from topicloom.operators.cones import (
    ConeTree,
    sample_farthest_points,
    get_rounding_tolerance,
)
from topicloom.operators.cosine import ScoreBand, Selection, VectorBlock
from topicloom.operators.matching import match_vectors
from topicloom.operators.taxonomy import MAX_BROADCAST_BYTES, Taxonomy
from topicloom.session import checkpoint_and_clean_shuffles

_KMEANS_ITERATIONS = 5
_GROWTH_FACTOR = 1.4
_CANDIDATES_PER_AXIS = 8
_VECTORS_PER_BATCH = 1_024


def build_approximate_index(
    taxonomy: Taxonomy,
    vectors: DataFrame,
    selection: Selection = ScoreBand(),
    accuracy: float = 0.97,
    trials: int = 2_000,
) -> Taxonomy:
    """Return a copy of the taxonomy with an approximate index that avoids scoring most (vector, topic) pairs.

    A sample of about ``trials`` ``vectors`` is matched exactly against the whole taxonomy as ground truth. The number
    of probed cells then grows until label precision and recall both reach ``accuracy``. The speedup depends on how
    well the topics cluster.
    """
    indexed = copy.copy(taxonomy)
    if taxonomy.is_empty:
        return indexed
    sampled = vectors.select("embedding").sample(
        trials / max(vectors.count(), trials), seed=0
    )
    valid_vectors = sampled.filter(is_valid_vector("embedding", taxonomy.dims))
    queries = checkpoint_and_clean_shuffles(
        valid_vectors.withColumn("vector_id", F.monotonically_increasing_id())
    )
    exact = checkpoint_and_clean_shuffles(match_vectors(queries, taxonomy, selection))
    centres = fit_centroids(
        taxonomy.topics, taxonomy.dims, math.ceil(2 * math.sqrt(taxonomy.size))
    )
    num_near = math.ceil(math.sqrt(len(centres)))
    while True:
        num_far = (
            min(math.ceil(num_near / 4), len(centres) - num_near)
            if isinstance(selection, ScoreBand)
            else 0
        )
        indexed.index = CellIndex(centres, num_near, num_far)
        if (
            num_near + num_far == len(centres)
            or _min_precision_recall(match_vectors(queries, indexed, selection), exact)
            >= accuracy
        ):
            return indexed
        num_near = min(math.ceil(_GROWTH_FACTOR * num_near), len(centres))


def with_cone_tree(taxonomy: Taxonomy, cells: int | None = None) -> Taxonomy:
    """Return a copy of the taxonomy with a cone tree index, which prunes cells while keeping matches exact.

    ``cells`` defaults to four times the square root of the topic count. The cell axes come from a bounded sample, which
    affects only speed, since the angles are then computed over all topics. The tree pays off if topics cluster tightly.
    """
    indexed = copy.copy(taxonomy)
    if taxonomy.is_empty:
        return indexed
    cells = cells or math.ceil(4 * math.sqrt(taxonomy.size))
    topics = taxonomy.topics.select("topic_emb")
    sample_size = min(
        _CANDIDATES_PER_AXIS * cells, MAX_BROADCAST_BYTES // (8 * taxonomy.dims)
    )
    sample = (
        topics.distinct()
        .orderBy(F.xxhash64("topic_emb"))
        .limit(sample_size)
        .toArrow()["topic_emb"]
    )
    axes = sample_farthest_points(
        VectorBlock(vector_matrix(sample, taxonomy.dims)).units, min(cells, len(sample))
    )
    min_cosines = (
        topics.mapInArrow(
            partial(_compute_min_cosines, axes), "cell long, cosine float"
        )
        .groupBy("cell")
        .min("cosine")
    )
    indexed.index = ConeTree.above(
        axes, np.asarray(min_cosines.toArrow().sort_by("cell")[1])
    )
    return indexed


def compute_pruning_ratio(
    vectors: DataFrame, indexed: Taxonomy, selection: Selection = ScoreBand()
) -> float:
    """Return the fraction of all (valid ``embedding``, topic) pairs that the index prunes."""
    index = indexed.index

    def count_by_cell(
        df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(index.centres) + 1, int)
            for unit_vectors in _iter_unit_vectors(batches, index.centres.shape[1]):
                counts += np.append(count_fn(unit_vectors), len(unit_vectors))
            yield pa.record_batch({"cell": np.arange(len(counts)), "count": counts})

        sums = (
            df.mapInArrow(count_partition, "cell long, count long")
            .groupBy("cell")
            .sum("count")
        )
        return np.asarray(sums.toArrow().sort_by("cell")[1], float)

    *probe_counts, vector_count = count_by_cell(
        vectors.select("embedding"),
        lambda batch: index.visitors(batch, selection).sum(1),
    )
    *cell_sizes, topic_count = count_by_cell(
        indexed.topics.select("topic_emb"),
        lambda batch: np.bincount(
            find_nearest_centroids(batch, index.centres), minlength=len(index.centres)
        ),
    )
    return float(
        1 - np.dot(probe_counts, cell_sizes) / max(vector_count * topic_count, 1)
    )


def _compute_min_cosines(
    axes: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the minimum cosine between each axis and its member topics in one partition.

    A topic counts as a member for every axis that could be its nearest within the rounding tolerance.
    """
    min_cosines = np.ones(len(axes), np.float32)
    for unit_vectors in _iter_unit_vectors(batches, axes.shape[1]):
        scores = unit_vectors @ axes.T
        candidate_mask = scores >= scores.max(
            axis=1, keepdims=True
        ) - get_rounding_tolerance(unit_vectors)
        np.minimum(
            min_cosines,
            scores.min(axis=0, where=candidate_mask, initial=1),
            out=min_cosines,
        )
    yield pa.record_batch({"cell": np.arange(len(axes)), "cosine": min_cosines})


def _iter_unit_vectors(
    batches: Iterable[pa.RecordBatch], dims: int
) -> Iterator[np.ndarray]:
    chunks = slice_batches((batch[0] for batch in batches), _VECTORS_PER_BATCH)
    return (VectorBlock(vector_matrix(vectors, dims)).units for vectors in chunks)


def _min_precision_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the minimum of precision and recall, measured against the exact matches."""
    joined = approximate.alias("found").join(
        exact.alias("exact"), ["vector_id", "label"], "full"
    )
    ratio_expr = "try_divide(count(found.rank + exact.rank), greatest(count(found.rank), count(exact.rank)))"
    return joined.selectExpr(f"ifnull({ratio_expr}, 0)").first()[0]


def fit_centroids(topics: DataFrame, dims: int, cells: int) -> np.ndarray:
    """Fit up to ``cells`` centroids to all valid ``topic_emb`` by spherical k-means, within the broadcast size limit."""
    topics = checkpoint_and_clean_shuffles(topics.select("topic_emb").distinct())
    seeds = (
        topics.orderBy(F.xxhash64("topic_emb"))
        .limit(min(cells, MAX_BROADCAST_BYTES // (8 * dims)))
        .toArrow()
    )
    centres = VectorBlock(vector_matrix(seeds["topic_emb"], dims)).units
    # A single cell contains every topic regardless of its centroid, so it needs no iterations.
    for _ in range(_KMEANS_ITERATIONS if len(centres) > 1 else 0):
        sums = (
            topics.mapInArrow(
                partial(_sum_vectors_by_cell, centres), "at long, sum double"
            )
            .groupBy("at")
            .sum("sum")
        )
        new_centres = VectorBlock(
            np.asarray(sums.toArrow().sort_by("at")[1]).reshape(centres.shape)
        )
        centres[new_centres.usable] = new_centres.units
    return centres


def _sum_vectors_by_cell(
    centres: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(centres.shape)
    for batch in batches:
        unit_vectors = VectorBlock(
            vector_matrix(batch["topic_emb"], centres.shape[1])
        ).units
        np.add.at(sums, find_nearest_centroids(unit_vectors, centres), unit_vectors)
    yield pa.record_batch({"at": np.arange(sums.size), "sum": sums.ravel()})
