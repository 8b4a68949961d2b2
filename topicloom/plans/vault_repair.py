"""Write a repaired copy of a vault that passes the integrity audit."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.lists import JSON_STRINGS, typed_labels
from topicloom.operators.facts import with_registered_flag
from topicloom.operators.skew import salted_join
from topicloom.reports.vault import find_integrity_violations
from topicloom.schemas import (
    CLASSIFICATIONS,
    CONTENTS,
    LINK_ALGORITHMS,
    LINKS,
    TAXONOMY,
    Table,
)
from topicloom.session import checkpoint_and_clean_shuffles, run_concurrently
from topicloom.sources.folders import Folder
from topicloom.sources.vault import LINK_ID, Vault

_IS_TAXONOMY = f"provenance = '{TAXONOMY}'"
_IS_FLAT = f"{_IS_TAXONOMY} AND NOT startswith(classification, '[')"


def repair_vault(vault: Vault, folder: Folder) -> Vault:
    """Write the links and their satellites to ``folder``, dropping constraint violations, and audit the result.

    Flat label lists are converted to JSON. Rows with a malformed list, an unregistered model or missing scores are
    dropped first. Satellites are then deduplicated to the latest row per hub or link, and finally links missing a
    satellite and orphaned satellite rows are dropped.
    ``quarantine`` stores each dropped row with its ``reason``, and ``rewritten_lists`` the original of each changed list.
    The folder must be dedicated to this repair: a restart writes only the missing outputs.
    """
    is_malformed = F.expr(f"{_IS_TAXONOMY} AND NOT ({_IS_FLAT})") & ~F.col(
        "classification"
    ).rlike(JSON_STRINGS)
    error_sql = f"CASE WHEN NOT registered THEN 'unregistered' WHEN {_IS_TAXONOMY} AND scores IS NULL THEN 'no_scores' END"
    link_algorithms = with_registered_flag(
        vault.link_algorithms, vault.algorithms, "algorithm"
    )
    satellites = (
        (
            CONTENTS,
            "hub_content_id",
            vault.contents.withColumn("fault", F.expr("string(NULL)")),
        ),
        (
            CLASSIFICATIONS,
            "hub_classification_id",
            vault.classifications.withColumn("fault", F.when(is_malformed, "not_json")),
        ),
        (
            LINK_ALGORITHMS,
            LINK_ID,
            link_algorithms.withColumn("fault", F.expr(error_sql)),
        ),
    )
    links = vault.links
    for table, parent_key, rows in satellites:
        latest_key_expr = F.expr(
            f"max(struct(created_at, {table.key})).{table.key} AS {table.key}"
        )
        latest_keys = (
            rows.filter("fault IS NULL").groupBy(parent_key).agg(latest_key_expr)
        )
        links = salted_join(
            links,
            latest_keys,
            parent_key,
            "left",
            [LINK_ID],
            hot=[] if parent_key == LINK_ID else vault.links,
        )
    links = checkpoint_and_clean_shuffles(links)

    missing_satellite = F.coalesce(
        *(F.when(F.isnull(table.key), f"no {table.name}") for table, _, _ in satellites)
    )
    table_writes = [(LINKS, links, missing_satellite)]
    for table, parent_key, rows in satellites:
        linked_keys = (
            links.filter(missing_satellite.isNull())
            .selectExpr(parent_key, f"{table.key} AS chosen")
            .distinct()
        )
        reason = f"coalesce(fault, if(chosen IS NULL, 'orphan', if(chosen != {table.key}, 'superseded', NULL)))"
        table_writes.append(
            (
                table,
                salted_join(rows, linked_keys, parent_key, "left", [table.key]),
                F.expr(reason),
            )
        )

    (folder / "rewritten_lists").set_aside(vault.classifications.filter(_IS_FLAT))
    written_tables = run_concurrently(
        folder.spark, *(partial(_write_table, folder, *args) for args in table_writes)
    )
    repaired = Vault(*written_tables, vault.algorithms)
    if violation := find_integrity_violations(repaired).first():
        raise ValueError(
            f"The repaired vault in {folder.path} still fails its audit: {violation.asDict()}"
        )
    return repaired


def _write_table(
    folder: Folder, table: Table, rows: DataFrame, reason: Column
) -> DataFrame:
    target = folder / table.name
    if target.current() is None:
        flagged = checkpoint_and_clean_shuffles(
            rows.select(*table.columns, reason.alias("reason"))
        )
        (folder / "quarantine" / table.name).set_aside(
            flagged.filter("reason IS NOT NULL")
        )
        valid_rows = flagged.filter("reason IS NULL").drop("reason")
        if table is CLASSIFICATIONS:
            raw_labels = F.col("classification")
            valid_rows = valid_rows.withColumn(
                "classification",
                F.when(F.expr(_IS_FLAT), F.to_json(typed_labels(raw_labels))).otherwise(
                    raw_labels
                ),
            )
        target.publish(valid_rows)
    return target.read(table.ddl)
