"""Tests for cone tree matching against brute-force scoring of every topic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.results import assert_rows_equal, rows_of
from topicloom.operators.batches import to_list_array
from topicloom.operators.cells import find_nearest_centroids
from topicloom.operators.cones import ConeTree, sample_farthest_points
from topicloom.operators.cosine import ScoreBand, TopK, VectorBlock
from topicloom.operators.indexing import compute_pruning_ratio, with_cone_tree
from topicloom.operators.matching import match_vectors
from topicloom.operators.taxonomy import Taxonomy

DIMS = 64


@pytest.fixture(scope="module")
def clustered(spark, tmp_path_factory):
    """Return 20,000 topics in 200 clusters, with some exact duplicates, and near-cluster, random and zero vectors."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(200, DIMS))
    topics = np.float32(
        centroids[np.arange(20_000) % 200] + 0.1 * rng.normal(size=(20_000, DIMS))
    )
    topics[-500:] = topics[:500]
    vectors = np.float32(
        [
            *(centroids + 0.5 * rng.normal(size=centroids.shape)),
            *rng.normal(size=(50, DIMS)),
            [0] * DIMS,
        ]
    )
    labels = [str(topic_id % 7_000) for topic_id in range(20_000)]
    paths = [str(tmp_path_factory.mktemp("cones") / "table.parquet") for _ in range(2)]
    pq.write_table(
        pa.table(
            {
                "topic_id": range(20_000),
                "label": labels,
                "topic_emb": to_list_array(topics),
            }
        ),
        paths[0],
    )
    pq.write_table(
        pa.table(
            {"vector_id": range(len(vectors)), "embedding": to_list_array(vectors)}
        ),
        paths[1],
    )
    return [spark.read.parquet(path) for path in paths]


def test_prunes_most_pairs_of_clustered_taxonomy_without_changing_matches(clustered):
    topics_df, vectors_df = clustered
    indexed = with_cone_tree(unindexed := Taxonomy(topics_df, DIMS))
    for selection in (
        ScoreBand(),
        ScoreBand(30, distinct_labels=False),
        TopK(1),
        TopK(150),
    ):
        assert_rows_equal(
            *(
                rows_of(match_vectors(vectors_df, taxonomy, selection))
                for taxonomy in (indexed, unindexed)
            )
        )
    assert compute_pruning_ratio(vectors_df, indexed) > 0.8


def test_per_cell_matching_is_exact_when_taxonomy_exceeds_broadcast_limit(clustered):
    topics_df, vectors_df = clustered
    tiled = with_cone_tree(
        Taxonomy(topics_df, DIMS, max_broadcast_bytes=1 << 20), cells=300
    )
    assert tiled.broadcast is None
    assert_rows_equal(
        *(
            rows_of(match_vectors(vectors_df, taxonomy))
            for taxonomy in (tiled, Taxonomy(topics_df, DIMS))
        )
    )


@settings(deadline=None, max_examples=40)
@given(
    st.integers(0, 1_000), st.integers(2, 6), st.integers(1, 700), st.integers(0, 100)
)
def test_never_prunes_cells_with_in_band_or_minimum_scores(
    seed, dims, num_cells, percent
):
    rng = np.random.default_rng(seed)
    topics, vectors = (
        VectorBlock(rng.integers(-9, 10, (count, dims))) for count in (900, 40)
    )
    axes = sample_farthest_points(topics.units, num_cells)
    min_cosines = np.ones(num_cells, np.float32)
    cell_ids = find_nearest_centroids(topics.units, axes)
    np.minimum.at(
        min_cosines, cell_ids, np.einsum("ij,ij->i", topics.units, axes[cell_ids])
    )
    candidate_mask = ConeTree.above(axes, min_cosines[: len(axes)]).visitors(
        vectors.units, ScoreBand(percent)
    )
    scores = (
        topics.values @ vectors.values.T / np.outer(topics.lengths, vectors.lengths)
    )
    min_scores = scores.min(axis=0)
    max_scores = scores.max(axis=0)
    assert candidate_mask[cell_ids][
        (scores >= ScoreBand(percent).threshold(min_scores, max_scores))
        | (scores == min_scores)
    ].all()
