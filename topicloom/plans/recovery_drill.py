"""Fault injection drill on real data and storage, showing that an interrupted vault load recovers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from topicloom.operators.facts import Route, unpivot_staged_facts
from topicloom.plans.install import ensure_vault
from topicloom.plans.vault_load import VaultLoad
from topicloom.reports.loads import read_complete_links
from topicloom.session import checkpoint_and_clean_shuffles, run_concurrently
from topicloom.sources.warehouse import Warehouse, sql_literal

_METRIC_COLUMNS = [
    "accepted_rows",
    "rejected_rows",
    "links_at_stop",
    "links_at_end",
    "vault_rows",
]
_TABLES_BEFORE_STOP = 3


def run_recovery_drill(
    warehouse: Warehouse,
    route: Route,
    batches: Mapping[str, DataFrame],
    interrupted: str,
) -> DataFrame:
    """Load ``batches``, keyed by load id, into an empty vault, interrupt one load between writes, and restart them all.

    The restart opens the warehouse location under a new namespace, so it relies only on persisted state.
    Returns counts per ``load_id``: accepted and rejected staged rows, links visible to readers at the interruption
    and after recovery, and total rows across all six tables.
    """

    def run_first_attempt(load_id: str) -> None:
        load = VaultLoad(warehouse, route, load_id)
        if load_id == interrupted:
            accepted, rejected = load.screen(batches[load_id])
            load.begin(unpivot_staged_facts(accepted, route), rejected)
            load.write(*route.tables[:_TABLES_BEFORE_STOP])
        else:
            load.run(batches[load_id])

    spark = warehouse.spark
    ensure_vault(warehouse)
    run_concurrently(
        spark, *(partial(run_first_attempt, load_id) for load_id in batches)
    )
    link_counts_at_stop = checkpoint_and_clean_shuffles(
        read_complete_links(warehouse, route).groupBy("load_id").count()
    )

    restarted_warehouse = Warehouse(
        spark, f"{warehouse.namespace}_restarted", warehouse.location
    )
    ensure_vault(restarted_warehouse)
    loads = [VaultLoad(restarted_warehouse, route, load_id) for load_id in batches]
    run_concurrently(
        spark, *(partial(load.run, batches[load.load_id]) for load in loads)
    )

    metrics = [
        link_counts_at_stop.selectExpr(
            "load_id", "'links_at_stop' AS measure", "count"
        ),
        read_complete_links(restarted_warehouse, route).selectExpr(
            "load_id", "'links_at_end'", "1"
        ),
        *(
            restarted_warehouse.read(table).selectExpr("load_id", "'vault_rows'", "1")
            for table in route.tables
        ),
    ]
    for load in loads:
        load_id = sql_literal(load.load_id)
        measure_expr = "if(outcome = 'loaded', 'accepted_rows', 'rejected_rows')"
        zero_count_row = spark.sql(f"VALUES ({load_id}, 'accepted_rows', 0)")
        metrics += [
            load.outcomes().selectExpr(load_id, measure_expr, "staged_rows"),
            zero_count_row,
        ]
    return (
        reduce(DataFrame.union, metrics)
        .groupBy("load_id")
        .pivot("measure", _METRIC_COLUMNS)
        .sum("count")
        .fillna(0)
    )
