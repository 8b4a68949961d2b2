"""An embedding cache table keyed by model and text, so that each text is embedded only once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.keys import digest
from topicloom.functions.vectors import vector_validation_error
from topicloom.models.embedders import Embedder
from topicloom.operators.embedding import embedding
from topicloom.operators.entries import clean_entries, model_texts, text_variants
from topicloom.operators.skew import salted_join, ensure_min_partitions
from topicloom.plans.classify import RecordedVectors
from topicloom.schemas import Table
from topicloom.session import checkpoint_and_clean_shuffles
from topicloom.sources.warehouse import Warehouse

VECTOR_STORE = Table(
    "vector_store",
    {
        "model_name": "string",
        "text_key": "binary",
        "text_md5": "string",
        "embedding": "array<float>",
    },
    partitions=("run_id",),
)


def get_texts_to_embed(entries: DataFrame, topics: DataFrame) -> DataFrame:
    """Return every entry and topic ``text`` that classification needs to embed, including duplicates."""
    entry_texts = clean_entries(entries).select(
        F.explode(F.array(*model_texts().values())).alias("text")
    )
    return entry_texts.union(topics.select("topic")).filter("text IS NOT NULL")


def read_stored_vectors(warehouse: Warehouse, model: Embedder) -> DataFrame:
    return (
        warehouse.read(VECTOR_STORE)
        .filter(F.col("model_name") == model.name)
        .drop("model_name", "run_id")
    )


def store_vectors(
    warehouse: Warehouse, texts: DataFrame, model: Embedder, run_id: str
) -> DataFrame:
    """Embed each distinct ``text`` not yet in the store. Return every text's stored row with its ``uses`` count.

    Each ``run_id`` is written once. Reusing it with uncached texts or a new model fails before anything is embedded.
    """
    warehouse.create(VECTOR_STORE)
    is_retry = warehouse.holds(VECTOR_STORE, run_id=run_id)
    existing_keys = read_stored_vectors(warehouse, model).selectExpr(
        "text_key", "true AS known"
    )
    text_counts = checkpoint_and_clean_shuffles(
        texts.groupBy(digest("text").alias("text_key"))
        .agg(F.expr("any_value(text) AS text"), F.expr("count(*) AS uses"))
        .join(existing_keys, "text_key", "left")
        .selectExpr("text_key", "uses", "if(known, NULL, text) AS text")
    )
    new_texts = text_counts.filter("text IS NOT NULL")
    if is_retry and not new_texts.isEmpty():
        raise ValueError(
            f"Run {run_id} has stored other texts or another model's vectors; use a new run id."
        )
    vector_columns = {
        "model_name": F.lit(model.name),
        "text_md5": F.md5("text"),
        "embedding": embedding("text", model),
    }
    warehouse.append(
        VECTOR_STORE,
        ensure_min_partitions(new_texts).withColumns(vector_columns),
        run_id=run_id,
    )
    return text_counts.select("text_key", "uses").join(
        read_stored_vectors(warehouse, model), "text_key"
    )


def lookup_vectors(
    warehouse: Warehouse, entries: DataFrame, topics: DataFrame, model: Embedder
) -> tuple[RecordedVectors, DataFrame]:
    """Look up the classifier's inputs in the store: the entry vectors and the topics with ``topic_emb``."""
    stored_vectors = read_stored_vectors(warehouse, model).select(
        "text_key", "embedding"
    )
    entry_text_keys = checkpoint_and_clean_shuffles(
        text_variants(clean_entries(entries))
        .filter("embed_text IS NOT NULL")
        .select("entry_id", "content_type", digest("embed_text").alias("text_key"))
    )
    vectors = salted_join(
        entry_text_keys, stored_vectors, "text_key", "inner", ["entry_id"]
    ).withColumn("vector_id", F.lit(0))
    embedded_topics = (
        topics.select("topic_id", "topic", digest("topic").alias("text_key"))
        .join(stored_vectors, "text_key")
        .selectExpr("topic_id", "topic", "embedding AS topic_emb")
    )
    return (
        RecordedVectors(vectors.drop("text_key"), model.dims, model.name),
        embedded_topics,
    )


def find_embedding_backlog(entries: DataFrame, recorded: RecordedVectors) -> DataFrame:
    """Find texts that cannot be classified because their latest vector is missing or invalid.

    Returns ``entry_id``, ``content_type`` and ``reason``.
    """
    latest_validation = recorded.vectors.groupBy("entry_id", "content_type").agg(
        F.max_by(
            F.coalesce(vector_validation_error("embedding", recorded.dims), F.lit("")),
            "vector_id",
        ).alias("problem")
    )
    return (
        text_variants(clean_entries(entries))
        .filter("embed_text IS NOT NULL")
        .join(latest_validation, ["entry_id", "content_type"], "left")
        .selectExpr(
            "entry_id", "content_type", "ifnull(problem, 'never_embedded') AS reason"
        )
        .filter("reason != ''")
    )
