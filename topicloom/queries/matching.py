"""Queries that match precomputed embeddings against the taxonomy and report on the resulting labels."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.operators.cosine import ScoreBand, TopK
from topicloom.operators.indexing import build_approximate_index, with_cone_tree
from topicloom.operators.matching import entry_labels, match_vectors, unusable_vectors
from topicloom.operators.taxonomy import Taxonomy
from topicloom.queries.inputs import (
    RECORDED_DIMS,
    compute_recorded_labels,
    read_recorded_taxonomy,
)
from topicloom.reports import bands, labels, related, synonyms
from topicloom.schemas import ENTRIES, ENTRY_VECTORS, TOPICS
from topicloom.session import run_concurrently
from topicloom.sources.folders import scratch_folder
from topicloom.sources.tables import read_table

logger = logging.getLogger(__name__)

SWEEP_PERCENTS = (1, 2, 5, 10, 20, 50)
ACCURACY_PERCENTS = (1, 2, 5, 10, 15, 20)
TAXONOMY_CHANGED_AT = datetime(2024, 4, 1, tzinfo=UTC)


def match_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct labels in the top 10% of each vector's score range, and report invalid vectors."""
    vectors = read_table(spark, data_dir, ENTRY_VECTORS)
    invalid_vectors = unusable_vectors(vectors, RECORDED_DIMS).select(
        "vector_id", "entry_id", "reason"
    )
    taxonomy, report_path = run_concurrently(
        spark,
        lambda: read_recorded_taxonomy(spark, data_dir).require_topics(),
        lambda: scratch_folder(spark, "unusable_vectors").set_aside(invalid_vectors),
    )
    logger.info("The vectors that can't be scored are listed in %s", report_path)
    return match_vectors(vectors, taxonomy)


def approx_match_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``match_topics`` with a cell index that scores a subset of topics and misses about 3% of labels."""
    vectors = read_table(spark, data_dir, ENTRY_VECTORS)
    return match_vectors(
        vectors,
        build_approximate_index(read_recorded_taxonomy(spark, data_dir), vectors),
    ).drop("rank")


def match_topics_by_cones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as ``match_topics``, using a cone tree to prune topics that can't affect a score band."""
    taxonomy = with_cone_tree(read_recorded_taxonomy(spark, data_dir).require_topics())
    return match_vectors(read_table(spark, data_dir, ENTRY_VECTORS), taxonomy)


def rank_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five topics for each vector, regardless of its score band."""
    top_matches = match_vectors(
        read_table(spark, data_dir, ENTRY_VECTORS),
        read_recorded_taxonomy(spark, data_dir),
        TopK(5),
    )
    return top_matches.select("vector_id", "rank", "topic_id", "label", "score")


def score_band_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every topic in each vector's score band, without deduplicating by label."""
    band = ScoreBand(distinct_labels=False)
    return match_vectors(
        read_table(spark, data_dir, ENTRY_VECTORS),
        read_recorded_taxonomy(spark, data_dir),
        band,
    )


def score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's score range, threshold and band size, to explain why its topics were selected."""
    return bands.score_thresholds(
        read_table(spark, data_dir, ENTRY_VECTORS),
        read_recorded_taxonomy(spark, data_dir),
    )


def band_percent_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched labels at several band widths, to help tune the width."""
    vectors = read_table(spark, data_dir, ENTRY_VECTORS)
    return bands.band_percent_sweep(
        vectors, read_recorded_taxonomy(spark, data_dir), SWEEP_PERCENTS
    )


def reclassify_after_taxonomy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels each vector gains or loses because of topics added since April 2024."""
    topics = read_table(spark, data_dir, TOPICS)
    old_topics = topics.filter(
        F.isnull("added_at") | (F.col("added_at") < TAXONOMY_CHANGED_AT)
    )
    old_taxonomy, new_taxonomy = (
        Taxonomy.from_topics(version, RECORDED_DIMS) for version in (old_topics, topics)
    )
    return bands.label_changes(
        read_table(spark, data_dir, ENTRY_VECTORS), old_taxonomy, new_taxonomy
    )


def taxonomy_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up entry counts by label, by category and for the whole taxonomy, including unused topics."""
    vectors = read_table(spark, data_dir, ENTRY_VECTORS)
    topics = read_table(spark, data_dir, TOPICS)
    return labels.taxonomy_coverage(vectors, topics, RECORDED_DIMS)


def top_entries_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring entries for each label."""
    vectors = read_table(spark, data_dir, ENTRY_VECTORS)
    entries = read_table(spark, data_dir, ENTRIES)
    return labels.top_entries_per_label(
        vectors, entries, read_recorded_taxonomy(spark, data_dir)
    )


def weekly_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each label's weekly entry count with its previous four-week average, to detect trending topics."""
    return labels.weekly_topic_trends(
        compute_recorded_labels(spark, data_dir), read_table(spark, data_dir, ENTRIES)
    )


def feed_topic_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent labels for each feed."""
    return labels.feed_topic_profiles(
        compute_recorded_labels(spark, data_dir), read_table(spark, data_dir, ENTRIES)
    )


def evaluate_against_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per label, using publisher tags as ground truth."""
    taxonomy = read_recorded_taxonomy(spark, data_dir)
    predicted_labels = entry_labels(
        read_table(spark, data_dir, ENTRY_VECTORS), taxonomy
    )
    return labels.evaluate_against_tags(
        predicted_labels, read_table(spark, data_dir, ENTRIES), taxonomy
    )


def band_accuracy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 against publisher tags at several band widths, to help tune the width."""
    vectors = read_table(spark, data_dir, ENTRY_VECTORS)
    entries = read_table(spark, data_dir, ENTRIES)
    return labels.band_accuracy_sweep(
        vectors, entries, read_recorded_taxonomy(spark, data_dir), ACCURACY_PERCENTS
    )


def label_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report top labels that differ from the publisher's main tag, to reveal overlapping or poorly named topics."""
    vectors = read_table(spark, data_dir, ENTRY_VECTORS)
    entries = read_table(spark, data_dir, ENTRIES)
    return labels.label_confusions(
        vectors, entries, read_recorded_taxonomy(spark, data_dir)
    )


def topic_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every topic into its category and label, and count the entries that publishers tagged with that label."""
    return labels.tagged_entries_per_topic(
        read_table(spark, data_dir, TOPICS), read_table(spark, data_dir, ENTRIES)
    )


def topic_synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group topics with near-duplicate embeddings as candidates for merging."""
    return synonyms.topic_synonym_groups(
        read_table(spark, data_dir, TOPICS), RECORDED_DIMS
    )


def related_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five related entries per entry. About 95% are among its exact five nearest neighbours."""
    entries = read_table(spark, data_dir, ENTRIES)
    vectors = read_table(spark, data_dir, ENTRY_VECTORS)
    return related.related_entries(entries, vectors, RECORDED_DIMS)
