"""Queries that maintain the staging tables and compare the staged model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.operators.facts import ROUTES, unpivot_staged_facts
from topicloom.plans import staging_upkeep
from topicloom.plans.classify import FLAT_LISTS, JSON_LISTS
from topicloom.plans.install import get_table_inventory
from topicloom.plans.staging_archive import StagingArchive
from topicloom.queries.inputs import FIRST_RUN
from topicloom.reports import scorecard, staged
from topicloom.schemas import ALGORITHMS, ENTRIES, GENERAL_ROWS, SCORED_ROWS, TITLE
from topicloom.sources.folders import output_folder, scratch_folder
from topicloom.sources.tables import read_table
from topicloom.sources.vault import read_exported_vault
from topicloom.sources.warehouse import scratch_warehouse


def create_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create both staging tables, import another system's staged rows as a single run, and return row counts."""
    warehouse = scratch_warehouse(spark, "imported_staging")
    scored = read_table(spark, data_dir, SCORED_ROWS)
    general = read_table(spark, data_dir, GENERAL_ROWS)
    staging_upkeep.import_staging(scored, general, warehouse, FIRST_RUN)
    return get_table_inventory(warehouse).drop("key_column")


def validate_scored_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine staged rows that would break the vault load or its report, and count them by model and error type."""
    scored = read_table(spark, data_dir, SCORED_ROWS)
    algorithms = read_table(spark, data_dir, ALGORITHMS)
    return staging_upkeep.validate_scored_staging(
        scored, algorithms, scratch_folder(spark, "validated_staging")
    )


def archive_loaded_staging(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Split both staging tables into rows fully loaded into the vault and the rest, and reconcile row counts."""
    tables = {
        route.staging.name: read_table(spark, data_dir, route.staging)
        for route in ROUTES
    }
    archive = StagingArchive(output_folder(spark, "archived_staging", save_to))
    return archive.run(tables, read_exported_vault(spark, data_dir))


def migrate_staging_to_typed_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate scored staging from mixed JSON and comma-separated text to typed label and score arrays."""
    warehouse = scratch_warehouse(spark, "typed_staging", typed_lists=True)
    migrated = staging_upkeep.migrate_to_typed_lists(
        read_table(spark, data_dir, SCORED_ROWS), warehouse, FIRST_RUN
    )
    return migrated.select(*SCORED_ROWS.columns, "unreadable_lists")


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each parseable list in scored staging as JSON, so the taxonomy view can show flat-format rows."""
    return staging_upkeep.reformat_lists(
        read_table(spark, data_dir, SCORED_ROWS), JSON_LISTS
    )


def encode_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each parseable list in scored staging as comma-separated text, for consumers of the flat format."""
    return staging_upkeep.reformat_lists(
        read_table(spark, data_dir, SCORED_ROWS), FLAT_LISTS
    )


def unpivot_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot both staging tables to the vault's format: one row per text and list, keeping nulls and duplicates."""
    scored, general = (
        unpivot_staged_facts(read_table(spark, data_dir, route.staging), route)
        for route in ROUTES
    )
    return scored.union(general)


def normalize_general_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every tagger's topic lists in general staging to JSON, and return them parsed as arrays."""
    general = read_table(spark, data_dir, GENERAL_ROWS)
    warehouse = scratch_warehouse(spark, "normalized_staging")
    normalized = staging_upkeep.normalize_general_staging(general, warehouse, FIRST_RUN)
    topics_expr = f"from_json({TITLE.labels}, 'array<string>') AS free_topics"
    return normalized.selectExpr(
        "feed_title", "model_name", "created_at", "source_format", topics_expr
    )


def compact_staging_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact append-only scored staging, keeping the latest results per text and model."""
    scored = read_table(spark, data_dir, SCORED_ROWS)
    return staging_upkeep.compact_scored_staging(
        scored, scratch_folder(spark, "compacted_staging")
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap in title labels for each pair of models."""
    return staged.model_agreement(read_table(spark, data_dir, SCORED_ROWS))


def variant_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's label agreement across the title, content and combined text."""
    return staged.variant_agreement(read_table(spark, data_dir, SCORED_ROWS))


def consensus_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each title's labels by majority vote across models."""
    return staged.consensus_labels(read_table(spark, data_dir, SCORED_ROWS))


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distribution of each model's top labels."""
    return staged.label_drift(read_table(spark, data_dir, SCORED_ROWS))


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find label pairs that co-occur on the same stories, to suggest related topics."""
    return staged.label_cooccurrence(read_table(spark, data_dir, SCORED_ROWS))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each model's top scores, for comparing score scales and choosing thresholds."""
    return staged.best_score_quantiles(read_table(spark, data_dir, SCORED_ROWS))


def approx_distinct_titles_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per label and month, and estimate monthly and total distinct titles from the sketches alone."""
    sketches = staged.title_sketches(read_table(spark, data_dir, SCORED_ROWS))
    return staged.estimate_distinct_titles(
        scratch_folder(spark, "title_sketches").store(sketches)
    )


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's staged title labels against publisher tags, to help choose which models to keep."""
    tables = (
        read_table(spark, data_dir, table)
        for table in (ENTRIES, SCORED_ROWS, GENERAL_ROWS)
    )
    return scorecard.model_scorecard(*tables)
