"""Maintenance jobs that write a modified copy of a vault to a folder without changing the source."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom import schemas
from topicloom.functions.keys import digest
from topicloom.operators.skew import salted_join
from topicloom.plans.vault_merge import derive_hub, get_link_facts
from topicloom.session import checkpoint_and_clean_shuffles, run_concurrently
from topicloom.sources.folders import Folder
from topicloom.sources.vault import EXPORTED_TABLES, LINK_ID, Vault

_CONTENT_HUB_KEY = "hub_content_id"


def remove_algorithm(vault: Vault, algorithm_id: str) -> Vault:
    """Return the vault without the given algorithm and the rows produced exclusively by it."""
    filtered_vault = _cascade_delete(
        vault,
        vault.link_algorithms.withColumn("deleted", F.col("algorithm") == algorithm_id),
    )
    return filtered_vault._replace(
        algorithms=vault.algorithms.filter(F.col("algorithm_id") != algorithm_id)
    )


def deduplicate_links(vault: Vault) -> Vault:
    """Deduplicate links by fact key, keeping the earliest. Links with zero or multiple facts are always kept."""
    single_fact_links = checkpoint_and_clean_shuffles(
        get_link_facts(vault)
        .groupBy(LINK_ID)
        .agg(
            F.expr("min(struct(loaded_at, fact_key)) AS stated"),
            F.expr("count(*) AS facts"),
        )
        .filter("facts = 1")
        .select(LINK_ID, "stated.*")
    )
    earliest_links = single_fact_links.groupBy("fact_key").agg(
        F.expr(f"min_by({LINK_ID}, (loaded_at, {LINK_ID})) AS {LINK_ID}")
    )
    duplicate_links = single_fact_links.join(
        earliest_links, LINK_ID, "left_anti"
    ).selectExpr(LINK_ID, "true AS deleted")
    return _cascade_delete(
        vault, vault.link_algorithms.join(duplicate_links, LINK_ID, "left")
    )


def _cascade_delete(vault: Vault, link_algorithms: DataFrame) -> Vault:
    """Drop link satellite rows flagged as ``deleted``, then the links and satellite rows orphaned as a result.

    Rows that were already orphaned are kept.
    """

    def find_fully_deleted_keys(df: DataFrame, key: str) -> DataFrame:
        """Return the values of ``key`` whose rows are all flagged as deleted."""
        return (
            df.groupBy(key)
            .agg(F.expr("every(deleted IS TRUE) AS deleted"))
            .filter("deleted")
        )

    links = checkpoint_and_clean_shuffles(
        vault.links.join(
            find_fully_deleted_keys(link_algorithms, LINK_ID), LINK_ID, "left"
        )
    )

    def drop_new_orphans(
        satellite: DataFrame, table: schemas.Table, hub_key: str
    ) -> DataFrame:
        return salted_join(
            satellite,
            find_fully_deleted_keys(links, hub_key),
            hub_key,
            "left_anti",
            [table.key],
        ).select(*table.columns)

    return Vault(
        links.filter("deleted IS NULL").drop("deleted"),
        drop_new_orphans(vault.contents, schemas.CONTENTS, _CONTENT_HUB_KEY),
        drop_new_orphans(
            vault.classifications, schemas.CLASSIFICATIONS, "hub_classification_id"
        ),
        link_algorithms.filter("deleted IS NOT TRUE").select(
            *schemas.LINK_ALGORITHMS.columns
        ),
        vault.algorithms,
    )


def export_vault(vault: Vault, folder: Folder) -> Vault:
    """Write the vault's five tables to ``folder`` and read them back.

    Use a dedicated folder for each export: a retry writes only the missing tables.
    """

    def write_table(table: schemas.Table, df: DataFrame) -> DataFrame:
        (folder / table.name).publish_once(df)
        return (folder / table.name).read(table.ddl)

    tables = zip(EXPORTED_TABLES, vault)
    return Vault(
        *run_concurrently(
            folder.spark, *(partial(write_table, *table) for table in tables)
        )
    )


def retire_algorithm(vault: Vault, algorithm_id: str, folder: Folder) -> Vault:
    """Export the vault to ``folder`` without the given algorithm. Retry with the same folder to resume."""
    return export_vault(remove_algorithm(vault, algorithm_id), folder)


def map_surviving_hubs(contents: DataFrame) -> DataFrame:
    """Map each ``old_hub_content_id`` to the oldest hub with the same current text and content type."""
    hubs = checkpoint_and_clean_shuffles(
        contents.withColumn("text_key", digest("content", "content_type"))
        .groupBy(_CONTENT_HUB_KEY)
        .agg(F.expr("max(struct(created_at, sat_content_id, text_key)) AS current"))
        .selectExpr(
            f"{_CONTENT_HUB_KEY} AS old_{_CONTENT_HUB_KEY}",
            "current.created_at",
            "current.text_key",
        )
    )
    surviving_hubs = hubs.groupBy("text_key").agg(
        F.expr(
            f"min(struct(created_at, old_{_CONTENT_HUB_KEY})).old_{_CONTENT_HUB_KEY} AS {_CONTENT_HUB_KEY}"
        ),
        F.expr("count(*) AS group_hubs"),
    )
    return salted_join(
        hubs, surviving_hubs, "text_key", "inner", [f"old_{_CONTENT_HUB_KEY}"]
    ).select(f"old_{_CONTENT_HUB_KEY}", _CONTENT_HUB_KEY, "group_hubs")


def consolidate_contents(vault: Vault, folder: Folder) -> DataFrame:
    """Merge duplicate content hubs and write the hub mapping, hubs, satellite rows and remapped links.

    Returns each link with its old hub, new hub and duplicate group size. Hubs without a text are not merged.
    """
    hub_map = (folder / "hub_content_map").store(map_surviving_hubs(vault.contents))
    links = (
        vault.links.withColumnRenamed(_CONTENT_HUB_KEY, f"old_{_CONTENT_HUB_KEY}")
        .join(hub_map, f"old_{_CONTENT_HUB_KEY}", "left")
        .withColumns(
            {
                _CONTENT_HUB_KEY: F.coalesce(
                    _CONTENT_HUB_KEY, f"old_{_CONTENT_HUB_KEY}"
                ),
                "group_hubs": F.expr("ifnull(group_hubs, 1)"),
            }
        )
    )
    duplicate_hubs = hub_map.filter(
        f"old_{_CONTENT_HUB_KEY} != {_CONTENT_HUB_KEY}"
    ).selectExpr(f"old_{_CONTENT_HUB_KEY} AS {_CONTENT_HUB_KEY}")
    outputs = {
        schemas.HUB_CONTENT.name: derive_hub(
            _CONTENT_HUB_KEY, vault.contents, vault.links
        ).join(duplicate_hubs, _CONTENT_HUB_KEY, "left_anti"),
        schemas.CONTENTS.name: vault.contents.join(
            duplicate_hubs, _CONTENT_HUB_KEY, "left_anti"
        ).select(*schemas.CONTENTS.columns),
        schemas.LINKS.name: links.select(*schemas.LINKS.columns),
    }
    run_concurrently(
        folder.spark,
        *(partial((folder / name).publish, df) for name, df in outputs.items()),
    )
    return links.select(
        LINK_ID, f"old_{_CONTENT_HUB_KEY}", _CONTENT_HUB_KEY, "group_hubs"
    )
