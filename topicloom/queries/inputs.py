"""Shared constants and readers for the queries' input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators.matching import entry_labels
from topicloom.operators.taxonomy import Taxonomy
from topicloom.plans.classify import RecordedVectors
from topicloom.plans.registry import upsert_algorithms
from topicloom.schemas import ALGORITHMS, ENTRY_VECTORS, TOPICS
from topicloom.sources.tables import read_table
from topicloom.sources.warehouse import Warehouse, scratch_warehouse

RECORDED_DIMS = 64
FIRST_RUN = "first"

# Model names used when staging results computed from recorded vectors.
SENTENCE_MODEL = "Sentence Transformers Embeddings"
DEFAULT_MODEL = "Hugging Face Hub"


def read_recorded_vectors(
    spark: SparkSession, data_dir: str, model_name: str = SENTENCE_MODEL
) -> RecordedVectors:
    return RecordedVectors(
        read_table(spark, data_dir, ENTRY_VECTORS), RECORDED_DIMS, model_name
    )


def read_recorded_taxonomy(spark: SparkSession, data_dir: str) -> Taxonomy:
    """Build a taxonomy from the topics table and its recorded vectors."""
    return Taxonomy.from_topics(read_table(spark, data_dir, TOPICS), RECORDED_DIMS)


def compute_recorded_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entry's labels from all of its recorded vectors."""
    return entry_labels(
        read_table(spark, data_dir, ENTRY_VECTORS),
        read_recorded_taxonomy(spark, data_dir),
    )


def create_warehouse_with_registry(
    spark: SparkSession, data_dir: str, name: str
) -> Warehouse:
    """Create a scratch warehouse and seed its registry from the input ``algorithms`` table."""
    warehouse = scratch_warehouse(spark, name)
    upsert_algorithms(warehouse, read_table(spark, data_dir, ALGORITHMS))
    return warehouse
