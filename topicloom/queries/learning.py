"""Queries that fit a model, save it to ``save_to`` or a scratch folder, and apply the saved model."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.learning import (
    calibration,
    missing_topics,
    refine,
    tag_classifier,
    term_weights,
    title_classifier,
)
from topicloom.operators.cosine import TopK
from topicloom.operators.matching import explode_matches, score_vectors
from topicloom.queries.inputs import RECORDED_DIMS, read_recorded_taxonomy
from topicloom.schemas import ENTRIES, ENTRY_VECTORS, SCORED_ROWS, TOPICS
from topicloom.session import checkpoint_and_clean_shuffles
from topicloom.sources.folders import Folder, output_folder
from topicloom.sources.tables import read_table

logger = logging.getLogger(__name__)

HELD_OUT_FROM = datetime(2024, 6, 1, tzinfo=UTC)


def _report_accuracy(accuracy: DataFrame, folder: Folder) -> None:
    evaluated_count, accuracy_score = (folder / "accuracy").store(accuracy).first()
    logger.info(
        "Accuracy on %d held-out rows: %s. The model and this report are in %s",
        evaluated_count,
        accuracy_score,
        folder.path,
    )


def learn_tag_classifier(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Train on the title vectors of entries before June 2024, and predict the primary publisher tag for the rest."""
    entries = read_table(spark, data_dir, ENTRIES)
    vectors = read_table(spark, data_dir, ENTRY_VECTORS)
    examples = checkpoint_and_clean_shuffles(
        tag_classifier.title_examples(entries, vectors, RECORDED_DIMS)
    )
    is_training = F.coalesce(F.col("created_at") < HELD_OUT_FROM, F.lit(False))
    folder = output_folder(spark, "tag_classifier", save_to)
    model = (folder / "model").store(
        tag_classifier.fit_tag_model(examples.filter(is_training), RECORDED_DIMS)
    )
    predicted_tags = tag_classifier.predict_tags(
        examples.filter(~is_training), model, RECORDED_DIMS
    )
    predictions = (folder / "predictions").store(predicted_tags)
    _report_accuracy(tag_classifier.tag_accuracy(predictions), folder)
    return predictions.select("entry_id", "predicted_tag", "confidence")


def distill_title_classifier(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Train a word-based model on results staged before June 2024, and predict labels for titles first seen later."""
    targets = title_classifier.staged_targets(read_table(spark, data_dir, SCORED_ROWS))
    is_training = F.col("created_at") < HELD_OUT_FROM.date()
    train_df = targets.filter(is_training)
    holdout_df = targets.filter(~is_training)
    new_titles = (
        targets.groupBy("feed_title")
        .agg(F.min("created_at").alias("created_at"))
        .filter(~is_training)
    )
    folder = output_folder(spark, "title_classifier", save_to)
    model = (folder / "model").store(title_classifier.fit_title_model(train_df))
    predictions = (folder / "predictions").store(
        title_classifier.predict_labels(new_titles, model)
    )
    _report_accuracy(title_classifier.label_accuracy(predictions, holdout_df), folder)
    return predictions


def discover_missing_topics(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Cluster vectors with low similarity to every topic, and save each cluster as a proposed topic."""
    vectors = read_table(spark, data_dir, ENTRY_VECTORS)
    clustered = missing_topics.cluster_low_score_vectors(
        vectors, read_recorded_taxonomy(spark, data_dir)
    )
    folder = output_folder(spark, "proposed_topics", save_to)
    proposals = folder.store(missing_topics.proposed_topics(clustered, RECORDED_DIMS))
    return missing_topics.with_centroid_scores(clustered, proposals)


def calibrate_match_scores(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Fit and save a score-to-probability calibration for top matches, using publisher tags as ground truth."""
    vectors = read_table(spark, data_dir, ENTRY_VECTORS)
    entries = read_table(spark, data_dir, ENTRIES)
    model = calibration.fit_calibration(
        vectors, entries, read_recorded_taxonomy(spark, data_dir)
    )
    return output_folder(spark, "calibration", save_to).store(model)


def calibrated_best_labels(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Return each vector's top label with its calibrated probability, including for untagged entries."""
    scored = score_vectors(
        read_table(spark, data_dir, ENTRY_VECTORS),
        read_recorded_taxonomy(spark, data_dir),
        TopK(1),
    )
    top_matches = explode_matches(scored, "vector_id", "content_type").drop(
        "topic_id", "rank"
    )
    return calibration.with_probability(
        top_matches, calibrate_match_scores(spark, data_dir, save_to)
    )


def refine_topic_vectors(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Refit topic vectors to their entries, save a topics table, and report cosine similarity to the originals."""
    vectors = read_table(spark, data_dir, ENTRY_VECTORS)
    topics = read_table(spark, data_dir, TOPICS)
    folder = output_folder(spark, "refined_topics", save_to)
    refined_topics = folder.store(
        refine.refine_topic_vectors(vectors, topics, RECORDED_DIMS)
    )
    return refined_topics.select("topic_id", "members", "cosine_to_original")


def classify_by_term_weights(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Fit and save term weights on the entries, then match entries to topics by TF-IDF similarity."""
    entries = read_table(spark, data_dir, ENTRIES)
    weights = output_folder(spark, "word_weights", save_to).store(
        term_weights.fit_word_weights(entries)
    )
    return term_weights.match_by_word_weights(
        entries, read_table(spark, data_dir, TOPICS), weights
    )
