"""Tests for matching on Spark: score band rules, broadcast and tiled strategies, and their physical plans."""

import numpy as np
import pytest

from tests.results import assert_rows_equal, get_executed_plan, rows_of
from topicloom.models.embedders import DigestEmbedder
from topicloom.operators import tiled_matching
from topicloom.operators.cells import CellIndex, find_nearest_centroids
from topicloom.operators.cosine import ScoreBand, TopK, VectorBlock
from topicloom.operators.indexing import build_approximate_index
from topicloom.operators.matching import (
    compute_band_sizes,
    match_vectors,
    unusable_vectors,
)
from topicloom.operators.taxonomy import Taxonomy
from topicloom.operators.tiles import map_tiles
from topicloom.plans.classify import Classifier
from topicloom.queries.matching import top_entries_per_label
from topicloom.reports.bands import label_changes, score_thresholds
from topicloom.schemas import ENTRIES, ENTRY_VECTORS, TOPICS
from topicloom.sources.tables import read_table

TOPIC_VECTORS_2D = {
    "A:alpha": (1, 0),
    "B:alpha": (24, 7),
    "C: beta:x": (12, 5),
    "gamma": (4, 3),
    "delta": (0, 1),
    "omega": (-1, 0),
}
LOW_BROADCAST_LIMIT = 20 * 4 * 64


def make_taxonomy(spark, topics, **options):
    rows = [
        (topic_id, topic, [float(x) for x in vector])
        for topic_id, (topic, vector) in enumerate(topics.items(), 1)
    ]
    topics_df = spark.createDataFrame(
        rows, "topic_id bigint, topic string, topic_emb array<float>"
    )
    return Taxonomy.from_topics(topics_df, len(rows[0][2]), **options)


def make_vectors_df(spark, *vectors):
    rows = [
        (vector_id, [float(x) for x in vector])
        for vector_id, vector in enumerate(vectors)
    ]
    return spark.createDataFrame(rows, "vector_id bigint, embedding array<float>")


@pytest.fixture(scope="module")
def compass(spark):
    return make_taxonomy(spark, TOPIC_VECTORS_2D)


@pytest.fixture(scope="module")
def both_taxonomies(spark, awkward_dir):
    topics_df = read_table(spark, awkward_dir, TOPICS)
    broadcast = Taxonomy.from_topics(topics_df, 64)
    tiled = Taxonomy.from_topics(topics_df, 64, LOW_BROADCAST_LIMIT)
    assert broadcast.broadcast is not None and tiled.broadcast is None
    return broadcast, tiled


@pytest.mark.parametrize(
    ("vector", "percent", "labels"),
    [
        ((1, 0), 10, ["alpha", " beta"]),
        ((1, 0), 50, ["alpha", " beta", "gamma"]),
        ((1, 0), 0, []),
        ((0, 1), 10, ["delta"]),
        ((0, 1), 100, ["delta", "gamma", " beta", "alpha"]),
    ],
)
def test_band_threshold_is_exclusive_and_relative_to_vector_score_range(
    spark, compass, vector, percent, labels
):
    matches_df = match_vectors(
        make_vectors_df(spark, vector), compass, ScoreBand(percent)
    )
    assert rows_of(matches_df, "rank", "label") == list(enumerate(labels, 1))


def test_band_is_empty_when_all_scores_are_equal(spark):
    taxonomy = make_taxonomy(spark, {"a": (1, 1), "b": (1, -1)})
    assert rows_of(
        score_thresholds(make_vectors_df(spark, (1, 0)), taxonomy), "band_topics"
    ) == [(0,)]


def test_empty_taxonomy_returns_no_matches_and_fails_validation(spark, compass):
    empty_taxonomy = make_taxonomy(spark, {"zero": (0, 0), None: (1, 0)})
    vectors_df = make_vectors_df(spark, (0, 1))
    assert (
        match_vectors(
            vectors_df, build_approximate_index(empty_taxonomy, vectors_df)
        ).isEmpty()
        and score_thresholds(vectors_df, empty_taxonomy).isEmpty()
    )
    assert rows_of(
        compute_band_sizes(
            make_vectors_df(spark, (0, 1), (0, 0)), empty_taxonomy, [ScoreBand()]
        ),
        "vector_id",
        "sizes",
    ) == [(0, [0])]
    assert rows_of(label_changes(vectors_df, empty_taxonomy, compass)) == [
        (0, "delta", "gained", 1.0)
    ]
    with pytest.raises(ValueError, match="No topic can be scored"):
        empty_taxonomy.require_topics()


def test_every_vector_is_scored_or_reported_as_invalid(
    spark, awkward_dir, both_taxonomies
):
    vectors_df = read_table(spark, awkward_dir, ENTRY_VECTORS)
    invalid_reasons = dict(
        rows_of(unusable_vectors(vectors_df, 64), "vector_id", "reason")
    )
    scored_ids = [
        vector_id
        for (vector_id,) in rows_of(
            score_thresholds(vectors_df, both_taxonomies[0]), "vector_id"
        )
    ]
    assert sorted([*invalid_reasons, *scored_ids]) == list(range(vectors_df.count()))
    assert set(invalid_reasons.values()) == {
        "missing",
        "wrong_length",
        "not_finite",
        "zero",
    }


@pytest.mark.parametrize(
    "selection", [ScoreBand(), ScoreBand(60, distinct_labels=False), TopK(5)], ids=str
)
def test_tiled_and_broadcast_matches_are_equal(
    spark, awkward_dir, both_taxonomies, selection
):
    vectors_df = read_table(spark, awkward_dir, ENTRY_VECTORS)
    broadcast, tiled = (
        rows_of(match_vectors(vectors_df, taxonomy, selection))
        for taxonomy in both_taxonomies
    )
    assert tiled == broadcast != []


def test_tiled_and_broadcast_band_sizes_are_equal(spark, awkward_dir, both_taxonomies):
    vectors_df = read_table(spark, awkward_dir, ENTRY_VECTORS)
    bands = [ScoreBand(50), ScoreBand(5)]
    broadcast, tiled = (
        rows_of(compute_band_sizes(vectors_df, taxonomy, bands), "vector_id", "sizes")
        for taxonomy in both_taxonomies
    )
    assert tiled == broadcast


def test_tiled_and_broadcast_predictions_are_equal(spark, awkward_dir):
    entries_df = read_table(spark, awkward_dir, ENTRIES)
    topics_df = read_table(spark, awkward_dir, TOPICS)
    classifier = Classifier(DigestEmbedder(64))
    tiled = Taxonomy.embedded(topics_df, classifier.model, LOW_BROADCAST_LIMIT)
    expected = rows_of(classifier.predict(entries_df, classifier.taxonomy(topics_df)))
    assert (
        tiled.broadcast is None
        and rows_of(classifier.predict(entries_df, tiled)) == expected
    )


def test_cell_index_has_high_recall_while_probing_few_cells(spark):
    rng = np.random.default_rng(0)
    topic_vectors = rng.normal(size=(60, 32)).repeat(50, axis=0) + 0.6 * rng.normal(
        size=(3000, 32)
    )
    topics = {f"topic {i}": vector for i, vector in enumerate(topic_vectors)}
    vectors_df = make_vectors_df(
        spark, *(topic_vectors[::10] + 0.5 * rng.normal(size=(300, 32)))
    )
    taxonomy = make_taxonomy(spark, topics)
    exact = {
        row[:2]: row
        for row in rows_of(match_vectors(vectors_df, taxonomy).drop("rank"))
    }

    for indexed in (
        build_approximate_index(taxonomy, vectors_df),
        build_approximate_index(
            make_taxonomy(spark, topics, max_broadcast_bytes=100_000), vectors_df
        ),
    ):
        assert indexed.index.near + indexed.index.far < len(indexed.index.centres) / 3
        approx = rows_of(match_vectors(vectors_df, indexed).drop("rank"))
        true_positives = [row for row in approx if row[:2] in exact]
        assert len(true_positives) >= 0.95 * max(len(exact), len(approx))
        assert_rows_equal(true_positives, [exact[row[:2]] for row in true_positives])


def test_cell_index_is_accurate_on_unclustered_topics(spark):
    rng = np.random.default_rng(0)
    taxonomy = make_taxonomy(
        spark, {str(i): vector for i, vector in enumerate(rng.normal(size=(500, 64)))}
    )
    vectors_df = make_vectors_df(spark, *rng.normal(size=(3000, 64)))
    exact, approx = (
        set(rows_of(match_vectors(vectors_df, variant), "vector_id", "label"))
        for variant in (taxonomy, build_approximate_index(taxonomy, vectors_df))
    )
    assert len(approx & exact) >= 0.95 * max(len(exact), len(approx))


def test_cell_index_is_accurate_on_large_taxonomy_and_unseen_vectors(spark):
    def random_vector_sql(seed):
        return f"array({', '.join(f'float(randn({seed + 100 * dim}))' for dim in range(24))})"

    topics_df = spark.range(60_000).selectExpr(
        "id AS topic_id", "string(id) AS label", f"{random_vector_sql(0)} AS topic_emb"
    )
    vectors_df = spark.range(3_000).selectExpr(
        "id AS vector_id", f"{random_vector_sql(50)} AS embedding"
    )
    taxonomy = Taxonomy(topics_df, 24)
    indexed = build_approximate_index(taxonomy, vectors_df, trials=300)
    exact, approx = (
        set(rows_of(match_vectors(vectors_df, variant), "vector_id", "label"))
        for variant in (taxonomy, indexed)
    )
    assert len(approx & exact) >= 0.93 * max(len(exact), len(approx))
    assert indexed.index.near + indexed.index.far < len(indexed.index.centres) / 2


def test_vectors_are_shuffled_once_per_region_and_scored_only_against_probed_cells(
    spark, monkeypatch
):
    def spy_map_tiles(left_df, *args):
        shuffle_row_counts.append(left_df.count())
        return map_tiles(left_df, *args)

    rng = np.random.default_rng(1)
    shuffle_row_counts = []
    topic_vectors, vectors, centroids = (
        VectorBlock(rng.normal(size=(count, 32))).units for count in (900, 100, 200)
    )
    taxonomy = make_taxonomy(
        spark, {str(i): vector for i, vector in enumerate(topic_vectors)}
    )
    taxonomy.index = CellIndex(centroids, near=50, far=0)
    monkeypatch.setattr(tiled_matching, "map_tiles", spy_map_tiles)
    actual = rows_of(
        match_vectors(make_vectors_df(spark, *vectors), taxonomy, TopK(5)),
        "vector_id",
        "rank",
        "topic_id",
    )
    candidate_mask = taxonomy.index.visitors(vectors, TopK(5))[
        find_nearest_centroids(topic_vectors, centroids)
    ].T
    top_k = np.argsort(
        np.where(candidate_mask, -np.float64(vectors) @ topic_vectors.T, np.inf), axis=1
    )[:, :5]
    assert actual == [
        (vector_id, rank + 1, topic_idx + 1)
        for (vector_id, rank), topic_idx in np.ndenumerate(top_k)
    ]
    assert sum(shuffle_row_counts) <= 16 * len(vectors)


def test_matching_plan_prunes_columns_and_scores_once_without_shuffle(
    spark, awkward_dir, both_taxonomies
):
    plan = get_executed_plan(
        match_vectors(read_table(spark, awkward_dir, ENTRY_VECTORS), both_taxonomies[0])
    )
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "Join" not in plan
    )
    assert "ReadSchema: struct<vector_id:bigint,embedding:array<float>>" in plan


def test_classifier_plan_cleans_and_scores_once_without_shuffle(spark, awkward_dir):
    classifier = Classifier(DigestEmbedder())
    taxonomy = classifier.taxonomy(read_table(spark, awkward_dir, TOPICS))
    plan = get_executed_plan(
        classifier.predict(read_table(spark, awkward_dir, ENTRIES), taxonomy)
    )
    assert (
        plan.count("ArrowEvalPython") == 2
        and plan.count("FileScan") == 1
        and "Exchange" not in plan
    )


def test_top_entries_per_label_applies_partial_limit_before_shuffle(spark, awkward_dir):
    assert "row_number(), 20, Partial" in get_executed_plan(
        top_entries_per_label(spark, awkward_dir)
    )
