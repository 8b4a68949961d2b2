"""Tests that evaluate the fitted models on held-out rows against simple baselines."""

import json
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.doubles import create_df, scored_row
from tests.results import assert_rows_equal, rows_of, run_sql
from topicloom.learning import calibration, tag_classifier, title_classifier
from topicloom.learning.missing_topics import cluster_low_score_vectors
from topicloom.learning.refine import refine_topic_vectors
from topicloom.operators.matching import match_vectors
from topicloom.operators.taxonomy import Taxonomy
from topicloom.queries import learning, learning_sql
from topicloom.schemas import ENTRY_VECTORS, SCORED_ROWS, TITLE, TOPICS
from topicloom.sources.tables import read_table

HELD_OUT_FROM = learning.HELD_OUT_FROM.replace(tzinfo=None)


def units(vectors):
    matrix = np.array(vectors, np.float64)
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def test_tag_classifier_is_at_least_as_accurate_as_nearest_centroid(spark, data_dir):
    vectors_by_tag, held_out = defaultdict(list), {}
    for entry_id, created_at, tag, vector in rows_of(
        run_sql(learning_sql.TITLE_EXAMPLES, data_dir)
    ):
        if created_at is None or created_at >= HELD_OUT_FROM:
            held_out[entry_id] = (tag, vector)
        elif tag:
            vectors_by_tag[tag].append(vector)
    tags = list(vectors_by_tag)
    centroids = units([np.mean(vectors, axis=0) for vectors in vectors_by_tag.values()])

    predictions = rows_of(learning.learn_tag_classifier(spark, data_dir))
    assert [row[0] for row in predictions] == sorted(held_out)
    assert all(
        tag in vectors_by_tag and 0 <= confidence <= 1
        for _, tag, confidence in predictions
    )
    baseline = sum(
        tag == tags[np.argmax(centroids @ vector)] for tag, vector in held_out.values()
    )
    assert (
        sum(tag == held_out[entry_id][0] for entry_id, tag, _ in predictions)
        >= baseline
    )


@pytest.mark.parametrize(
    ("tables", "margin"), [("sample_dir", 0.0), ("large_sample_dir", 0.25)]
)
def test_title_classifier_beats_majority_baseline_on_unseen_titles(
    spark, request, tables, margin
):
    data_dir = request.getfixturevalue(tables)
    train_pairs = set()
    held_out = defaultdict(set)
    for title, labels_json, created_at in rows_of(
        read_table(spark, data_dir, SCORED_ROWS),
        "feed_title",
        TITLE.labels,
        "created_at",
    ):
        try:
            target = json.loads(labels_json)[0]
        except (TypeError, ValueError, IndexError):
            continue
        if title is None or not target:
            continue
        if created_at < HELD_OUT_FROM.date():
            train_pairs.add((title, target))
        else:
            held_out[title].add(target)
    target_counts = Counter(target for _, target in train_pairs)

    predictions = rows_of(learning.distill_title_classifier(spark, data_dir))
    assert [title for title, _ in predictions] == sorted(
        held_out.keys() - {title for title, _ in train_pairs}
    )
    assert all(label in target_counts for _, label in predictions)
    baseline = np.mean(
        [
            target_counts.most_common(1)[0][0] in held_out[title]
            for title, _ in predictions
        ]
    )
    assert (
        np.mean([label in held_out[title] for title, label in predictions])
        >= baseline + margin
    )


def test_out_of_vocabulary_titles_fall_back_to_most_frequent_label(spark):
    rows = [
        scored_row("cats purr", labels='["cat"]'),
        scored_row("dogs", labels='["dog"]'),
        scored_row("bark", labels='["dog"]'),
    ]
    model = title_classifier.fit_title_model(
        title_classifier.staged_targets(create_df(spark, SCORED_ROWS, *rows))
    )
    titles_df = spark.createDataFrame(
        [("CATS!",), ("",), ("unheard",)], "feed_title string"
    )
    assert rows_of(title_classifier.predict_labels(titles_df, model)) == [
        ("", "dog"),
        ("CATS!", "cat"),
        ("unheard", "dog"),
    ]
    assert title_classifier.predict_labels(titles_df, model.limit(0)).isEmpty()


@pytest.mark.parametrize("strong_vote", [0.0, 0.1, 1.0])
def test_all_votes_count_regardless_of_strong_vote_threshold(spark, strong_vote):
    rng = np.random.default_rng(5)
    words = [first + second for first in "abcde" for second in "fghi"]
    labels = list("pqrstuvw")
    percents = np.where(
        rng.random((20, 8)) < 0.1,
        rng.integers(10, 20, (20, 8)),
        rng.integers(1, 10, (20, 8)),
    )
    votes = [
        (words[i], labels[j], int(percent) / 100)
        for (i, j), percent in np.ndenumerate(percents)
    ]
    model = spark.createDataFrame(
        [*votes, (None, "p", 0.0)], "word string, label string, vote double"
    )
    samples = [rng.choice(20, rng.integers(1, 7), replace=False) for _ in range(300)]
    expected = {
        " ".join(words[i] for i in sample): labels[
            percents[sample].sum(axis=0).argmax()
        ]
        for sample in samples
    }
    titles_df = spark.createDataFrame(
        [(title,) for title in expected], "feed_title string"
    )
    assert rows_of(
        title_classifier.predict_labels(titles_df, model, strong_vote)
    ) == sorted(expected.items())


def test_title_model_keeps_votes_for_rare_labels(spark):
    targets_df = spark.range(30).selectExpr(
        "concat('news ', id) AS feed_title", "string(id) AS target"
    )
    assert (
        title_classifier.fit_title_model(targets_df).filter("word = 'news'").count()
        == 30
    )


def test_tag_with_zero_centroid_is_still_predicted(spark):
    examples_df = spark.createDataFrame(
        [(1, "a", [1.0, 0.0]), (2, "a", [-1.0, 0.0])],
        "entry_id bigint, tag string, embedding array<float>",
    )
    model = tag_classifier.fit_tag_model(examples_df, 2)
    assert (
        rows_of(
            tag_classifier.predict_tags(examples_df, model, 2),
            "predicted_tag",
            "confidence",
        )
        == [("a", 0.0)] * 2
    )
    assert tag_classifier.predict_tags(examples_df, model.limit(0), 2).isEmpty()


@pytest.mark.parametrize("tile_rows", [tag_classifier.TILE_ROWS, 7])
def test_confidence_is_a_softmax_over_all_tags(spark, tile_rows):
    vectors = units(1 + 0.2 * np.random.default_rng(0).normal(size=(40, 4)))
    rows = [(i, str(i), vector) for i, vector in enumerate(vectors.tolist())]
    examples_df = spark.createDataFrame(
        rows, "entry_id bigint, tag string, embedding array<double>"
    )
    predictions_df = tag_classifier.predict_tags(
        examples_df, tag_classifier.fit_tag_model(examples_df, 4), 4, tile_rows
    )
    exp_logits = np.exp(vectors @ vectors.T / 0.05)
    expected = [(i, str(i), row.max() / row.sum()) for i, row in enumerate(exp_logits)]
    assert_rows_equal(
        rows_of(predictions_df, "entry_id", "predicted_tag", "confidence"), expected
    )


def spherical_k_means_score(points, seed):
    centroids = points[
        np.random.default_rng(seed).choice(len(points), 12, replace=False)
    ]
    for _ in range(50):
        assignments = np.argmax(points @ centroids.T, axis=1)
        centroids = units(
            [
                points[assignments == cluster].sum(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return np.max(points @ centroids.T, axis=1).mean()


def test_low_score_clustering_is_comparable_to_k_means_baseline(spark, data_dir):
    actual = rows_of(learning.discover_missing_topics(spark, data_dir))
    best_scores = rows_of(
        run_sql(learning_sql.BEST_TOPICS, data_dir), "vector_id", "score"
    )
    assert_rows_equal(
        [row[:2] for row in actual], [row for row in best_scores if row[1] < 0.5]
    )

    vectors_by_id = dict(
        rows_of(read_table(spark, data_dir, ENTRY_VECTORS), "vector_id", "embedding")
    )
    vector_ids, _, clusters, scores = map(np.array, zip(*actual))
    points = units([vectors_by_id[vector_id] for vector_id in vector_ids])
    assert set(clusters) <= set(range(12))
    assert len(
        {(point.tobytes(), cluster) for point, cluster in zip(points, clusters)}
    ) == len(np.unique(points, axis=0))
    assert scores == pytest.approx(
        [
            point @ units(points[clusters == cluster].mean(axis=0))
            for point, cluster in zip(points, clusters)
        ]
    )
    assert scores.mean() >= 0.95 * np.median(
        [spherical_k_means_score(points, seed) for seed in range(15)]
    )


def test_no_clusters_without_low_scores_and_refined_taxonomy_supports_matching(spark):
    topics_df = create_df(
        spark,
        TOPICS,
        {"topic_id": 1, "topic": "x", "topic_emb": [1.0, 0.0]},
        {"topic_id": 2, "topic": "y", "topic_emb": [0.0, 1.0]},
    )
    vectors_df = create_df(
        spark, ENTRY_VECTORS, {"vector_id": 1, "embedding": [4.0, 3.0]}
    )
    assert cluster_low_score_vectors(
        vectors_df, Taxonomy.from_topics(topics_df, 2)
    ).isEmpty()
    refined_taxonomy = Taxonomy.from_topics(
        refine_topic_vectors(vectors_df, topics_df, 2, passes=1), 2
    )
    assert rows_of(match_vectors(vectors_df, refined_taxonomy), "label", "score") == [
        ("x", pytest.approx(0.9**0.5))
    ]


def test_calibration_covers_scores_between_and_outside_fitted_buckets(spark):
    calibration_df = spark.createDataFrame(
        [("t", 10, 0.2), ("t", 30, 0.9)],
        "content_type string, score_bucket int, probability double",
    )
    matches_df = spark.createDataFrame(
        [("t", -1.0), ("t", 0.5), ("t", 0.6), ("t", 1.0), ("u", 0.5)],
        "content_type string, score double",
    )
    assert [
        row[2]
        for row in rows_of(calibration.with_probability(matches_df, calibration_df))
    ] == [0.2, 0.2, 0.9, 0.9, None]
