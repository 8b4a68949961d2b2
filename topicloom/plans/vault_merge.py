"""Import an exported vault, and incrementally load results that are not yet in a vault."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom import schemas
from topicloom.operators.facts import (
    FACT_COLUMNS,
    Route,
    fact_key,
    unpivot_staged_facts,
)
from topicloom.plans.install import ensure_vault
from topicloom.plans.registry import upsert_algorithms
from topicloom.plans.vault_load import VaultLoad
from topicloom.reports.vault import combinations, with_text_keys
from topicloom.session import run_concurrently
from topicloom.sources.vault import LINK_ID, Vault, read_vault
from topicloom.sources.warehouse import Warehouse


def derive_hub(key: str, *tables: DataFrame) -> DataFrame:
    """Build one hub row per distinct ``key`` in the given tables, using the audit values of its earliest row."""
    combined = reduce(
        DataFrame.union, (table.select(key, *schemas.AUDIT_COLUMNS) for table in tables)
    )
    return (
        combined.groupBy(key)
        .agg(F.min(F.struct(*schemas.AUDIT_COLUMNS)).alias("audit"))
        .select(key, "audit.*")
    )


def import_vault(warehouse: Warehouse, vault: Vault, load_id: str) -> None:
    """Copy an exported vault into a warehouse, preserving its keys and audit values, and rebuild its hubs."""
    ensure_vault(warehouse)
    # The general link satellite has no scores column, so route only rows without scores to it to avoid data loss.
    is_general = f"provenance = '{schemas.GENERAL}' AND scores IS NULL"

    def build_link_satellite(
        table: schemas.Table, condition: str
    ) -> tuple[schemas.Table, DataFrame]:
        return table, vault.link_algorithms.filter(condition).withColumnRenamed(
            "link_sat_id", table.key
        )

    base_writes = [
        (
            schemas.HUB_CONTENT,
            derive_hub("hub_content_id", vault.contents, vault.links),
        ),
        (
            schemas.HUB_CLASSIFICATION,
            derive_hub("hub_classification_id", vault.classifications, vault.links),
        ),
        (schemas.SAT_CONTENT, with_text_keys(vault.contents)),
        (schemas.SAT_CLASSIFICATION, vault.classifications),
        (schemas.LINK, vault.links),
    ]
    link_satellite_writes = [
        build_link_satellite(schemas.SAT_SCORED_LINK, f"NOT ({is_general})"),
        build_link_satellite(schemas.SAT_GENERAL_LINK, is_general),
    ]
    append = partial(warehouse.append, load_id=load_id, load_source="export")
    register_algorithms = partial(upsert_algorithms, warehouse, vault.algorithms)
    run_concurrently(
        warehouse.spark,
        register_algorithms,
        *(partial(append, *args) for args in base_writes),
    )
    run_concurrently(
        warehouse.spark, *(partial(append, *args) for args in link_satellite_writes)
    )


def _build_fact_key() -> Column:
    """Build a fact's hash key. It uses the content hash so that joins do not have to carry the full text."""
    return fact_key(
        *("text_key" if name == "content" else name for name in FACT_COLUMNS)
    )


def get_link_facts(vault: Vault) -> DataFrame:
    """Return the link key, ``loaded_at`` and ``fact_key`` for each combination of rows from a link's three satellites."""
    return combinations(vault).select(LINK_ID, "loaded_at", _build_fact_key())


def find_new_facts(facts: DataFrame, vault: Vault) -> DataFrame:
    """Return the distinct facts with no complete link in the vault, each with its ``staged_rows`` count."""
    loaded_keys = get_link_facts(vault).select("fact_key").distinct()
    return (
        with_text_keys(facts)
        .groupBy(_build_fact_key())
        .agg(
            F.expr(f"any_value(struct({', '.join(FACT_COLUMNS)})) AS fact"),
            F.expr("count(*) AS staged_rows"),
        )
        .join(loaded_keys, "fact_key", "left_anti")
        .select("fact.*", "staged_rows")
    )


def merge_staging(
    warehouse: Warehouse, staged: DataFrame, route: Route, load_id: str
) -> DataFrame:
    """Insert one link per staged fact missing from the vault, and return those facts. The merge is idempotent."""
    ensure_vault(warehouse)
    load = VaultLoad(warehouse, route, load_id)
    if not load.is_finished():
        accepted, rejected = load.screen(staged)
        vault = read_vault(warehouse)
        vault = vault._replace(
            link_algorithms=vault.link_algorithms.filter(
                f"provenance = '{route.provenance}'"
            )
        )
        load.finish(
            load.begin(
                find_new_facts(unpivot_staged_facts(accepted, route), vault), rejected
            )
        )
    return load.journal().select(*FACT_COLUMNS, "staged_rows")
