"""Reconciliation checks for data loaded into a warehouse's vault."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom import schemas
from topicloom.operators.facts import ROUTES, Route, with_registered_flag
from topicloom.schemas import Table
from topicloom.sources.warehouse import Warehouse

# Maps each foreign key column to the hub or link it references.
_PARENT_TABLES = {
    "hub_content_id": schemas.HUB_CONTENT,
    "hub_classification_id": schemas.HUB_CLASSIFICATION,
    schemas.LINK.key: schemas.LINK,
}


def read_complete_links(warehouse: Warehouse, route: Route) -> DataFrame:
    """Return the route's links that have both hubs and all three satellites, with the satellite attributes."""

    def read_without_metadata(table: Table) -> DataFrame:
        return warehouse.read(table).drop(*schemas.AUDIT_COLUMNS, *table.partitions)

    return (
        warehouse.read(schemas.LINK)
        .join(read_without_metadata(route.link_satellite), schemas.LINK.key)
        .join(
            read_without_metadata(schemas.HUB_CLASSIFICATION), "hub_classification_id"
        )
        .join(
            read_without_metadata(schemas.SAT_CLASSIFICATION), "hub_classification_id"
        )
        .join(read_without_metadata(schemas.HUB_CONTENT), "hub_content_id")
        .join(read_without_metadata(schemas.SAT_CONTENT), "hub_content_id")
    )


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Count rows, distinct keys and orphan rows (dangling foreign keys) per loaded table and provenance."""
    table_provenances = [
        (table, route.provenance) for route in ROUTES for table in route.tables
    ]
    tables = {table.name: table for table, _ in table_provenances}.values()
    table_dfs = {table.name: warehouse.read(table) for table in tables}
    for route in ROUTES:
        name = route.link_satellite.name
        table_dfs[name] = with_registered_flag(
            table_dfs[name], warehouse.read(schemas.ALGORITHM), "algorithm"
        )

    def select_keys(table: Table, *extra_exprs: str) -> DataFrame:
        return table_dfs[table.name].selectExpr(
            f"'{table.name}' AS table_name",
            "provenance",
            f"{table.key} AS key",
            *extra_exprs,
        )

    foreign_key_dfs = [
        select_keys(table, f"'{column}' AS target", f"{column} AS target_key")
        for table in tables
        for column in _PARENT_TABLES
        if column in table.columns and column != table.key
    ]
    parent_key_dfs = [
        table_dfs[parent.name].selectExpr(
            f"'{column}' AS target", f"{parent.key} AS target_key"
        )
        for column, parent in _PARENT_TABLES.items()
    ]
    orphans = (
        reduce(DataFrame.union, foreign_key_dfs)
        .join(
            reduce(DataFrame.union, parent_key_dfs),
            ["target", "target_key"],
            "left_anti",
        )
        .selectExpr("table_name", "provenance", "key", "0 AS copies", "true AS orphan")
    )
    default_rows_sql = ", ".join(
        f"('{table.name}', '{provenance}', NULL, 0, false)"
        for table, provenance in table_provenances
    )
    primary_key_dfs = [
        select_keys(
            table,
            "1 AS copies",
            (
                "NOT registered AS orphan"
                if "algorithm" in table.columns
                else "false AS orphan"
            ),
        )
        for table in tables
    ]
    return (
        reduce(
            DataFrame.union,
            [
                *primary_key_dfs,
                orphans,
                warehouse.spark.sql(f"VALUES {default_rows_sql}"),
            ],
        )
        .groupBy("table_name", "provenance", "key")
        .agg(F.expr("sum(copies) AS copies"), F.expr("any(orphan) AS orphan"))
        .groupBy("table_name", "provenance")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("count(key) AS distinct_keys"),
            F.expr("count_if(orphan) AS orphan_rows"),
        )
    )
