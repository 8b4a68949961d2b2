"""Queries that install, load, maintain and report on the vault."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.lists import json_strings
from topicloom.operators.facts import (
    FACT_COLUMNS,
    GENERAL_ROUTE,
    ROUTES,
    SCORED_ROUTE,
    Route,
)
from topicloom.plans import registry, vault_repair, vault_upkeep, withdrawal
from topicloom.plans.install import install, get_table_inventory
from topicloom.plans.job_runs import record_jobs
from topicloom.plans.recovery_drill import run_recovery_drill
from topicloom.plans.relabel import merge_labels
from topicloom.plans.report_upkeep import (
    AlgorithmRetired,
    Change,
    LoadsAdded,
    LoadsTakenBack,
    TaxonomyReport,
)
from topicloom.plans.vault_load import VaultLoad, load_all, load_counts, reload_rejected
from topicloom.plans.vault_merge import import_vault, merge_staging
from topicloom.queries.inputs import (
    FIRST_RUN,
    RECORDED_DIMS,
    create_warehouse_with_registry,
)
from topicloom.reports import vault as vault_reports
from topicloom.reports import views
from topicloom.reports.loads import reconcile, read_complete_links
from topicloom.reports.synonyms import synonym_label_map
from topicloom.schemas import (
    ALGORITHM_CALLS,
    ALGORITHMS,
    CLASSIFICATIONS,
    CONTENTS,
    GENERAL_ROWS,
    LINK_ALGORITHMS,
    LINKS,
    SCORED_ROWS,
    TAXONOMY,
    TOPICS,
    Table,
)
from topicloom.session import run_concurrently
from topicloom.sources.folders import output_folder, scratch_folder
from topicloom.sources.tables import read_table
from topicloom.sources.vault import (
    EXPORTED_TABLES,
    LINK_ID,
    read_exported_vault,
    read_vault,
)
from topicloom.sources.warehouse import scratch_warehouse

logger = logging.getLogger(__name__)

AS_OF = datetime(2024, 4, 1, tzinfo=UTC)
LATER_LOAD_FROM = date(2024, 6, 1)
MAY = datetime(2024, 5, 1, tzinfo=UTC)
JUNE = datetime(2024, 6, 1, tzinfo=UTC)
REPORT_CHANGES = (
    LoadsAdded(until=JUNE),
    LoadsAdded(since=JUNE),
    AlgorithmRetired("Random Vectors"),
    LoadsTakenBack(since=MAY, until=JUNE),
)


def create_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Install a warehouse, register the known models, rerun the install, and return row counts per table."""
    warehouse = scratch_warehouse(spark, "installed")
    install(warehouse)
    registry.upsert_algorithms(warehouse, read_table(spark, data_dir, ALGORITHMS))
    install(warehouse)
    return get_table_inventory(warehouse)


def create_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate another system's exported tables into a new vault, rebuild the hubs, and return row counts."""
    warehouse = scratch_warehouse(spark, "imported_vault")
    import_vault(warehouse, read_exported_vault(spark, data_dir), "existing")
    return get_table_inventory(warehouse).drop("key_column")


def upsert_algorithms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending upserts to a copy of the model registry, and return the outcome for each model."""
    warehouse = create_warehouse_with_registry(spark, data_dir, "registry")
    return registry.apply_upserts(
        warehouse, read_table(spark, data_dir, ALGORITHM_CALLS), FIRST_RUN
    )


def _load_and_read_links(
    spark: SparkSession, data_dir: str, route: Route, *lists: str
) -> DataFrame:
    warehouse = create_warehouse_with_registry(spark, data_dir, "vault")
    VaultLoad(warehouse, route, FIRST_RUN).run(
        read_table(spark, data_dir, route.staging)
    )
    key_columns = (LINK_ID, "hub_content_id", "hub_classification_id")
    return read_complete_links(warehouse, route).select(
        *key_columns,
        "content",
        "content_type",
        *lists,
        "algorithm",
        "provenance",
        "created_at",
        "created_by",
    )


def load_vault_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load scored staging into an empty vault, three links per row, and read the links back from its six tables."""
    return _load_and_read_links(
        spark, data_dir, SCORED_ROUTE, "classification", "scores"
    )


def load_vault_general(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load general staging into an empty vault, one link per row, and read the links back from its six tables."""
    return _load_and_read_links(spark, data_dir, GENERAL_ROUTE, "classification")


def load_vault_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both staging tables into one empty vault, and reconcile its rows, keys and links."""
    warehouse = create_warehouse_with_registry(spark, data_dir, "vault")
    load_all(
        warehouse,
        read_table(spark, data_dir, SCORED_ROWS),
        read_table(spark, data_dir, GENERAL_ROWS),
        FIRST_RUN,
    )
    return reconcile(warehouse)


def vault_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both staging tables, and return the written and rejected row counts from the write metrics."""
    warehouse = create_warehouse_with_registry(spark, data_dir, "vault")
    load_all(
        warehouse,
        read_table(spark, data_dir, SCORED_ROWS),
        read_table(spark, data_dir, GENERAL_ROWS),
        FIRST_RUN,
    )
    return load_counts(warehouse).drop("load_id")


def colocated_vault_join(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> DataFrame:
    """Load the existing vault and both staging tables into a bucketed vault, and denormalize without shuffling text."""
    warehouse = scratch_warehouse(
        spark,
        "bucketed_vault",
        buckets=buckets or spark.sparkContext.defaultParallelism,
    )
    import_vault(warehouse, read_exported_vault(spark, data_dir), "existing")
    load_all(
        warehouse,
        read_table(spark, data_dir, SCORED_ROWS),
        read_table(spark, data_dir, GENERAL_ROWS),
        FIRST_RUN,
    )
    return vault_reports.combinations(read_vault(warehouse)).select(*FACT_COLUMNS)


def resume_vault_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load scored staging in two batches, interrupt the second midway, restart it, and count the links."""
    staged = read_table(spark, data_dir, SCORED_ROWS)
    is_earlier = F.col("created_at") < LATER_LOAD_FROM
    batches = {
        "earlier": staged.filter(is_earlier),
        "later": staged.filter(~is_earlier),
    }
    return run_recovery_drill(
        create_warehouse_with_registry(spark, data_dir, "drill"),
        SCORED_ROUTE,
        batches,
        interrupted="later",
    )


def reload_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load scored staging, reprocess the quarantined rows with corrected model names, and count them by outcome."""
    initial_load = VaultLoad(
        create_warehouse_with_registry(spark, data_dir, "vault"),
        SCORED_ROUTE,
        FIRST_RUN,
    )
    initial_load.run(read_table(spark, data_dir, SCORED_ROWS))
    return reload_rejected(initial_load, "second").outcomes()


def load_vault_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both staging tables into a copy of the existing vault, and return the newly inserted results."""
    warehouse = scratch_warehouse(spark, "merged_vault")
    import_vault(warehouse, read_exported_vault(spark, data_dir), "existing")
    merge_tasks = (
        partial(
            merge_staging,
            warehouse,
            read_table(spark, data_dir, route.staging),
            route,
            FIRST_RUN,
        )
        for route in ROUTES
    )
    return reduce(DataFrame.union, run_concurrently(spark, *merge_tasks))


def record_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the three job tables from the vault's load history, and return a summary of each job."""
    return record_jobs(
        scratch_warehouse(spark, "jobs"),
        read_exported_vault(spark, data_dir),
        FIRST_RUN,
    )


def _union_row_ids(
    dfs: Iterable[DataFrame], tables: Iterable[Table] = EXPORTED_TABLES
) -> DataFrame:
    row_id_dfs = (
        df.selectExpr(
            f"'{table.name}' AS table_name",
            f"string({next(iter(table.columns))}) AS row_id",
        )
        for table, df in zip(tables, dfs)
    )
    return reduce(DataFrame.union, row_id_dfs)


def retire_algorithm(
    spark: SparkSession, data_dir: str, algorithm_id: str = "Random Vectors"
) -> DataFrame:
    """Write the vault without a test model and the rows exclusive to it, and return the remaining row IDs."""
    vault = read_exported_vault(spark, data_dir)
    return _union_row_ids(
        vault_upkeep.retire_algorithm(
            vault, algorithm_id, scratch_folder(spark, "reduced_vault")
        )
    )


def prune_repeated_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vault without links that duplicate an earlier load's result, and return the remaining row IDs."""
    deduplicated = vault_upkeep.deduplicate_links(read_exported_vault(spark, data_dir))
    return _union_row_ids(
        vault_upkeep.export_vault(deduplicated, scratch_folder(spark, "pruned_vault"))
    )


def repair_vault(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Write a vault that passes the integrity audit, quarantine invalid rows, and list the remaining rows."""
    folder = output_folder(spark, "repaired_vault", save_to)
    links, contents, classifications, link_algorithms, _ = vault_repair.repair_vault(
        read_exported_vault(spark, data_dir), folder
    )
    labels = F.when(
        F.col("provenance") == TAXONOMY, json_strings(F.col("classification"))
    )
    row_ids = _union_row_ids(
        (links, contents, link_algorithms), (LINKS, CONTENTS, LINK_ALGORITHMS)
    ).withColumn("labels", F.lit(None))
    return row_ids.union(
        classifications.select(F.lit(CLASSIFICATIONS.name), CLASSIFICATIONS.key, labels)
    )


def withdraw_feed(
    spark: SparkSession,
    data_dir: str,
    feed_id: int | None = None,
    save_to: str | None = None,
) -> DataFrame:
    """Write all tables without a feed (default: the largest) and rows exclusive to it; return the remaining row IDs."""
    tables = {
        table.name: read_table(spark, data_dir, table)
        for table in withdrawal.FEED_TABLES
    }
    feed_id = (
        withdrawal.find_largest_feed(tables["entries"]) if feed_id is None else feed_id
    )
    output_tables = withdrawal.withdraw_feed(
        tables, feed_id, output_folder(spark, "withdrawn_feed", save_to)
    )
    return _union_row_ids(output_tables.values(), withdrawal.FEED_TABLES)


def merge_synonym_labels(
    spark: SparkSession,
    data_dir: str,
    label_map: DataFrame | None = None,
    save_to: str | None = None,
) -> DataFrame:
    """Merge synonymous labels using ``label_map`` or the topic embeddings, and return the vault's taxonomy results."""
    if label_map is None:
        label_map = synonym_label_map(
            read_table(spark, data_dir, TOPICS), RECORDED_DIMS
        )
    return merge_labels(
        read_exported_vault(spark, data_dir),
        label_map,
        output_folder(spark, "merged_labels", save_to),
    )


def consolidate_vault_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the content that each load reinserts into one hub per text, and return each link's new mapping."""
    vault = read_exported_vault(spark, data_dir)
    return vault_upkeep.consolidate_contents(
        vault, scratch_folder(spark, "consolidated_vault")
    )


def taxonomy_topics_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return ``taxonomy_topics``: labels per text, content type and model. Report any skipped lists."""
    vault = read_exported_vault(spark, data_dir)
    report_path = scratch_folder(spark, "skipped_lists").set_aside(
        views.skipped_lists(vault)
    )
    logger.info("The lists that aren't JSON arrays of strings are in %s", report_path)
    topics = views.taxonomy_topics(vault)
    topics.createOrReplaceTempView(views.TAXONOMY_VIEW)
    return topics


def maintain_taxonomy_report(
    spark: SparkSession, data_dir: str, changes: Sequence[Change] = REPORT_CHANGES
) -> DataFrame:
    """Incrementally apply loads and retractions to a materialized label count report, and return its change log."""
    report = TaxonomyReport(
        scratch_warehouse(spark, "report"), read_exported_vault(spark, data_dir)
    )
    for sequence_number, change in enumerate(changes, 1):
        report.apply(sequence_number, change)
    return report.log()


def general_topics_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return ``general_topics``: the stored free-form topics per title and model."""
    topics = views.general_topics(read_exported_vault(spark, data_dir))
    topics.createOrReplaceTempView(views.GENERAL_VIEW)
    return topics


def vault_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each complete link to its text, classification, scores and model, including unregistered models."""
    return vault_reports.combinations(read_exported_vault(spark, data_dir)).select(
        LINK_ID, *FACT_COLUMNS, "loaded_at"
    )


def taxonomy_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxonomy view with duplicate labels aggregated into counts, for texts that were loaded many times."""
    return vault_reports.label_counts(read_exported_vault(spark, data_dir))


def vault_label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored label with its score, which the taxonomy view omits."""
    return vault_reports.label_scores(read_exported_vault(spark, data_dir))


def audit_vault_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vault rows that violate the key and format constraints a database would enforce."""
    return vault_reports.find_integrity_violations(read_exported_vault(spark, data_dir))


def vault_topics_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AS_OF
) -> DataFrame:
    """Return the classification for each text and model as of ``moment``."""
    return vault_reports.topics_as_of(read_exported_vault(spark, data_dir), moment)


def classification_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated loads into validity periods that show when each text's topics changed."""
    return vault_reports.classification_history(read_exported_vault(spark, data_dir))
