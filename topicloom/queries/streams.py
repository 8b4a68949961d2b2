"""Streaming jobs, backfilled by replaying the input tables in several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.models.embedders import DigestEmbedder, Embedder
from topicloom.operators.facts import ROUTES
from topicloom.plans.classify import Classifier, explode_staged_labels
from topicloom.plans.tagging import LanguageModel
from topicloom.queries.inputs import (
    read_recorded_taxonomy,
    create_warehouse_with_registry,
)
from topicloom.queries.tagging import STAND_IN_MODEL
from topicloom.reports.vault import link_counts
from topicloom.schemas import (
    ALGORITHM_CALLS,
    COMPLETIONS,
    ENTRIES,
    ENTRY_TEXTS,
    ENTRY_VECTORS,
    GENERAL_STAGING,
    SCORED_STAGING,
    TITLE,
    TOPICS,
)
from topicloom.sources.tables import read_table
from topicloom.sources.vault import read_vault
from topicloom.sources.warehouse import scratch_warehouse
from topicloom.streaming.answers import ANSWERED_ENTRIES, pair_answers_stream
from topicloom.streaming.entries import classify_stream, tag_new_titles_stream
from topicloom.streaming.labels import (
    CURRENT_LABELS,
    DAILY_LABEL_COUNTS,
    current_labels_stream,
    daily_label_counts_stream,
)
from topicloom.streaming.replay import replay
from topicloom.streaming.vault import (
    load_vault_stream,
    read_registry_with_call_stats,
    upsert_algorithms_stream,
)


def stream_classify_entries(
    spark: SparkSession, data_dir: str, model: Embedder = DigestEmbedder()
) -> DataFrame:
    """Classify each incoming entry exactly once, and return the staged labels with their ranks and scores."""
    warehouse = scratch_warehouse(spark, "classify_stream")
    classifier = Classifier(model)
    taxonomy = classifier.taxonomy(read_table(spark, data_dir, TOPICS))
    replay(
        spark,
        data_dir,
        [ENTRY_TEXTS],
        lambda stream: [classify_stream(warehouse, stream, taxonomy, classifier)],
    )
    return explode_staged_labels(warehouse.read(SCORED_STAGING))


def stream_tag_new_titles(
    spark: SparkSession, data_dir: str, model: LanguageModel = STAND_IN_MODEL
) -> DataFrame:
    """Deduplicate incoming titles, tag the new ones with the language model, and return the staged topics."""
    warehouse = scratch_warehouse(spark, "tag_stream")
    entries = ENTRIES.only("entry_id", "title")
    replay(
        spark,
        data_dir,
        [entries],
        lambda stream: [tag_new_titles_stream(warehouse, stream, model)],
    )
    topics = F.from_json(TITLE.labels, "array<string>").alias("free_topics")
    return warehouse.read(GENERAL_STAGING).select("feed_title", topics)


def stream_join_entries_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the entry and completion streams, matching completions requested within a day of the entry's creation."""
    warehouse = scratch_warehouse(spark, "answer_stream")
    entries = ENTRIES.only("entry_id", "title", "created_at")
    replay(
        spark,
        data_dir,
        [entries, COMPLETIONS],
        lambda *streams: [pair_answers_stream(warehouse, *streams)],
    )
    return warehouse.read(ANSWERED_ENTRIES).select(
        "completion_id", "entry_id", "feed_title", "free_topics"
    )


def stream_load_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both staging tables into an empty vault, and count the links per classification result."""
    warehouse = create_warehouse_with_registry(spark, data_dir, "vault_stream")
    replay(
        spark,
        data_dir,
        [route.staging for route in ROUTES],
        lambda *streams: (
            load_vault_stream(warehouse, stream, route)
            for stream, route in zip(streams, ROUTES)
        ),
    )
    return link_counts(read_vault(warehouse))


def stream_upsert_algorithms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of out-of-order upserts to a copy of the model registry."""
    warehouse = create_warehouse_with_registry(spark, data_dir, "registry_stream")
    replay(
        spark,
        data_dir,
        [ALGORITHM_CALLS],
        lambda stream: [upsert_algorithms_stream(warehouse, stream)],
    )
    return read_registry_with_call_stats(warehouse)


def stream_daily_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily count and mean score of each label as vectors arrive."""
    warehouse = scratch_warehouse(spark, "count_stream")
    taxonomy = read_recorded_taxonomy(spark, data_dir)
    replay(
        spark,
        data_dir,
        [ENTRY_VECTORS],
        lambda stream: [daily_label_counts_stream(warehouse, stream, taxonomy)],
    )
    return DAILY_LABEL_COUNTS.read(warehouse)


def stream_current_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each text's current labels as it is re-embedded."""
    warehouse = scratch_warehouse(spark, "label_stream")
    taxonomy = read_recorded_taxonomy(spark, data_dir)
    replay(
        spark,
        data_dir,
        [ENTRY_VECTORS],
        lambda stream: [current_labels_stream(warehouse, stream, taxonomy)],
    )
    return CURRENT_LABELS.read(warehouse).drop("embedded_at")
