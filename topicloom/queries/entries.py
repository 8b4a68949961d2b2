"""Queries that preprocess entries for the models and publish them with their topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.models.embedders import DigestEmbedder
from topicloom.operators import entries
from topicloom.plans import vector_store
from topicloom.plans.enrichment import enrich_entries
from topicloom.queries.inputs import FIRST_RUN, RECORDED_DIMS, read_recorded_vectors
from topicloom.reports import operations
from topicloom.schemas import (
    COMPLETIONS,
    ENTRIES,
    ENTRY_VECTORS,
    GENERAL_ROWS,
    SCORED_ROWS,
    TOPICS,
)
from topicloom.sources.folders import scratch_folder
from topicloom.sources.tables import read_table
from topicloom.sources.warehouse import scratch_warehouse


def latest_entries(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Return the latest entries ranked by recency, which form the input batch of a scheduled run."""
    ranked = entries.rank_latest_entries(read_table(spark, data_dir, ENTRIES), count)
    return ranked.select("entry_id", "position", "title", "content", "created_at")


def extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each entry's HTML title and body to plain text."""
    return entries.clean_entries(read_table(spark, data_dir, ENTRIES))


def text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's title, content and combined text, both as stored and as sent to the embedding model."""
    return entries.text_variants(extract_text(spark, data_dir))


def dedupe_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cleaned titles, keeping the oldest entry, to preview a tagging run without incurring model costs."""
    return entries.distinct_titles(read_table(spark, data_dir, ENTRIES), cleaned=True)


def embed_distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each distinct topic and entry text into a vector store and return the vectors with their usage counts."""
    texts = vector_store.get_texts_to_embed(
        read_table(spark, data_dir, ENTRIES), read_table(spark, data_dir, TOPICS)
    )
    stored_vectors = vector_store.store_vectors(
        scratch_warehouse(spark, "vectors"), texts, DigestEmbedder(), FIRST_RUN
    )
    return stored_vectors.select("text_md5", "uses", "embedding")


def embedding_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the texts that need embedding because their recorded vector is missing or invalid."""
    return vector_store.find_embedding_backlog(
        read_table(spark, data_dir, ENTRIES), read_recorded_vectors(spark, data_dir)
    )


def processing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report latency to first embedding and first completion, with pending counts, by entry creation date."""
    tables = (
        read_table(spark, data_dir, table)
        for table in (ENTRIES, ENTRY_VECTORS, COMPLETIONS)
    )
    return operations.processing_delays(*tables, RECORDED_DIMS)


def enrich_entries_with_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each entry with the latest staged labels and free-form topics for its title."""
    tables = (
        read_table(spark, data_dir, table)
        for table in (ENTRIES, SCORED_ROWS, GENERAL_ROWS)
    )
    return scratch_folder(spark, "enriched_entries").store(enrich_entries(*tables))
