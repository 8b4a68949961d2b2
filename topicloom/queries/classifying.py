"""Queries that run the embedding classifier with each model and list format. Results are read back from staging."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from topicloom.models.configured import ModelNotConfiguredError, get_configured_embedder
from topicloom.models.embedders import (
    DigestEmbedder,
    Embedder,
    FakeEmbedder,
    HashedWordsEmbedder,
    InstructedEmbedder,
)
from topicloom.operators.entries import clean_entries
from topicloom.plans.classify import (
    FLAT_LISTS,
    Classifier,
    classify_entries,
    with_typed_lists,
)
from topicloom.plans.end_to_end import classify_into_vault
from topicloom.plans.fallback import classify_with_fallback
from topicloom.plans.vector_store import (
    lookup_vectors,
    store_vectors,
    get_texts_to_embed,
)
from topicloom.queries.inputs import (
    DEFAULT_MODEL,
    FIRST_RUN,
    read_recorded_taxonomy,
    read_recorded_vectors,
)
from topicloom.reports.vault import sorted_taxonomy_topics
from topicloom.schemas import (
    COMPLETIONS,
    ENTRIES,
    ENTRY_VECTORS,
    LIST_TYPES,
    TOPICS,
    VARIANTS,
)
from topicloom.sources.folders import materialize_with_size_stats
from topicloom.sources.tables import read_table
from topicloom.sources.vault import read_vault
from topicloom.sources.warehouse import scratch_warehouse

logger = logging.getLogger(__name__)

_TEXTS = [variant.content_type for variant in VARIANTS]
_LABELS = [variant.labels for variant in VARIANTS]


def _classify_and_stage(
    spark: SparkSession,
    data_dir: str,
    classifier: Classifier,
    newest: int | None = None,
) -> DataFrame:
    entries = read_table(spark, data_dir, ENTRIES)
    topics = read_table(spark, data_dir, TOPICS)
    return classify_entries(
        scratch_warehouse(spark, "classify"),
        entries,
        topics,
        classifier,
        FIRST_RUN,
        newest,
    )


def _decode_staged_rows(staged: DataFrame) -> DataFrame:
    return with_typed_lists(staged).select(
        "entry_id", *_TEXTS, "model_name", *LIST_TYPES
    )


def classify_entries_sentence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each entry's three text variants using the sentence model's recorded vectors, and stage as JSON."""
    return _decode_staged_rows(
        _classify_and_stage(
            spark, data_dir, Classifier(read_recorded_vectors(spark, data_dir))
        )
    )


def classify_entries_fake_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perform a full-scale dry run from HTML to JSON staging with the 1,352-dimensional fake model."""
    return _decode_staged_rows(
        _classify_and_stage(spark, data_dir, Classifier(FakeEmbedder()))
    )


def classify_entries_live_model(
    spark: SparkSession, data_dir: str, model: Embedder | None = None
) -> DataFrame:
    """Classify all entries with the pretrained model passed as ``model`` or set in the session config.

    If neither is set, log a warning and fall back to ``HashedWordsEmbedder``, staging the rows under its model name.
    """
    try:
        model = model or get_configured_embedder(spark)
    except ModelNotConfiguredError as exc:
        logger.warning("%s, so hashed words stand in for a pretrained model.", exc)
        model = HashedWordsEmbedder()
    return _decode_staged_rows(_classify_and_stage(spark, data_dir, Classifier(model)))


def classify_entries_default_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all entries using recorded vectors, and stage labels and scores as comma-separated strings."""
    staged = _classify_and_stage(
        spark,
        data_dir,
        Classifier(read_recorded_vectors(spark, data_dir, DEFAULT_MODEL), FLAT_LISTS),
    )
    return staged.select("entry_id", "model_name", *LIST_TYPES)


def classify_entries_instruct_flat(
    spark: SparkSession, data_dir: str, model: Embedder = DigestEmbedder()
) -> DataFrame:
    """Classify all entries with the retrieval instruction as a text prefix, and stage as comma-separated strings."""
    staged = _classify_and_stage(
        spark, data_dir, Classifier(InstructedEmbedder(model), FLAT_LISTS)
    )
    return staged.select("entry_id", "model_name", *_LABELS)


def classify_newest_fake_flat(
    spark: SparkSession, data_dir: str, newest: int = 20
) -> DataFrame:
    """Classify the recurring batch of latest entries with the fake model, and stage as comma-separated strings."""
    staged = _classify_and_stage(
        spark, data_dir, Classifier(FakeEmbedder(), FLAT_LISTS), newest
    )
    return staged.select("entry_id", "model_name", *_LABELS)


def classify_by_embedding(
    spark: SparkSession, data_dir: str, model: Embedder = DigestEmbedder()
) -> DataFrame:
    """Cache one embedding per distinct text, then classify into typed staging. Intended for expensive models."""
    warehouse = scratch_warehouse(spark, "classify", typed_lists=True)
    entries = materialize_with_size_stats(
        clean_entries(read_table(spark, data_dir, ENTRIES))
    )
    topics = read_table(spark, data_dir, TOPICS)
    store_vectors(warehouse, get_texts_to_embed(entries, topics), model, FIRST_RUN)
    vectors, embedded_topics = lookup_vectors(warehouse, entries, topics, model)
    staged = classify_entries(
        warehouse, entries, embedded_topics, Classifier(vectors), FIRST_RUN
    )
    return staged.select("entry_id", *_TEXTS, "model_name", *LIST_TYPES)


def classify_with_llm_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign taxonomy labels to titles, falling back to LLM-generated topics for those without a good match."""
    tables = (
        read_table(spark, data_dir, table)
        for table in (ENTRIES, ENTRY_VECTORS, COMPLETIONS)
    )
    warehouse = scratch_warehouse(spark, "fallback")
    return classify_with_fallback(
        warehouse, *tables, read_recorded_taxonomy(spark, data_dir), FIRST_RUN
    )


def entries_to_taxonomy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the embedding pipeline end to end in a new warehouse and return each text's labels from the vault."""
    warehouse = scratch_warehouse(spark, "taxonomy_path")
    entries = read_table(spark, data_dir, ENTRIES)
    topics = read_table(spark, data_dir, TOPICS)
    classify_into_vault(
        warehouse,
        entries,
        topics,
        Classifier(read_recorded_vectors(spark, data_dir)),
        FIRST_RUN,
    )
    return sorted_taxonomy_topics(read_vault(warehouse))
