"""Idempotent setup of the staging tables, vault tables and views. Rerunning it preserves existing rows."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from topicloom.reports.views import build_view_definitions
from topicloom.schemas import STAGING_TABLES, VAULT_TABLES
from topicloom.session import run_concurrently
from topicloom.sources.warehouse import Warehouse, sql_literal


def install(warehouse: Warehouse, drop_first: bool = False) -> None:
    """Sync the catalog with storage: two staging tables, eleven vault tables and two views.

    If ``drop_first`` is set, start from an empty namespace.
    """
    if drop_first:
        warehouse.drop()
    warehouse.repair(*STAGING_TABLES, *VAULT_TABLES)
    _create_views(warehouse, build_view_definitions(warehouse))


def ensure_vault(warehouse: Warehouse) -> None:
    """Create any missing vault tables and views. Cheap enough to call before every load."""
    warehouse.create(*VAULT_TABLES)
    views = build_view_definitions(warehouse)
    _create_views(
        warehouse,
        {name: query for name, query in views.items() if not warehouse.has(name)},
    )


def _create_views(warehouse: Warehouse, views: dict[str, str]) -> None:
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse.create_view, name, query) for name, query in views.items()),
    )


def get_table_inventory(warehouse: Warehouse) -> DataFrame:
    """Return ``table_name``, ``key_column`` and ``row_count`` for each staging and vault table in the catalog."""
    counts = [
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"string({sql_literal(table.key) if table.key else 'NULL'}) AS key_column",
            "count(*) AS row_count",
        )
        for table in (*STAGING_TABLES, *VAULT_TABLES)
        if warehouse.has(table.name)
    ]
    return reduce(DataFrame.union, counts)
