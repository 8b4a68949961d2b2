"""Streaming queries that update the vault and its model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicloom.operators.facts import Route
from topicloom.plans.install import ensure_vault
from topicloom.plans.registry import validate_upserts, upsert_algorithms
from topicloom.plans.vault_load import VaultLoad
from topicloom.schemas import ALGORITHM, ALGORITHM_CALLS
from topicloom.session import run_concurrently
from topicloom.sources.warehouse import Warehouse
from topicloom.streaming.runner import batch_run_id, start
from topicloom.streaming.running_table import IncrementalAggregateTable

LAST_CALLS = IncrementalAggregateTable(
    "last_algorithm_calls",
    {**ALGORITHM_CALLS.columns, "calls": "bigint"},
    {
        **{
            name: f"max_by({name}, (called_at, call_id))"
            for name in ("call_id", "algorithm_name", "called_at")
        },
        "calls": "sum(calls)",
    },
)


def load_vault_stream(
    warehouse: Warehouse,
    staged_df: DataFrame,
    route: Route,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that writes each micro-batch of staged rows to the vault as a separate, atomic load."""
    ensure_vault(warehouse)
    query_name = f"load_{route.staging.name}"

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        VaultLoad(warehouse, route, batch_run_id(query_name, batch_id)).run(batch_df)

    return start(
        staged_df.writeStream.foreachBatch(load_batch),
        warehouse,
        query_name,
        trigger_interval,
    )


def upsert_algorithms_stream(
    warehouse: Warehouse, calls_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Apply upsert calls to the registry as they arrive, and quarantine the incomplete ones.

    ``LAST_CALLS`` stores the latest call per algorithm ID, so a late-arriving older call never overwrites it.
    """
    warehouse.create(ALGORITHM)
    LAST_CALLS.create(warehouse)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = validate_upserts(batch_df)
        quarantine = warehouse.quarantine(
            ALGORITHM_CALLS.name, batch_run_id(LAST_CALLS.name, batch_id)
        )
        run_concurrently(
            warehouse.spark,
            lambda: LAST_CALLS.upsert(
                warehouse, valid_df.withColumn("calls", F.lit(1)), batch_id
            ),
            lambda: quarantine.set_aside(rejected_df),
        )
        upsert_algorithms(warehouse, LAST_CALLS.read(warehouse))

    return start(
        calls_df.writeStream.foreachBatch(upsert_batch),
        warehouse,
        LAST_CALLS.name,
        trigger_interval,
    )


def read_registry_with_call_stats(warehouse: Warehouse) -> DataFrame:
    """Return the registry with each model's latest streamed call time (``updated_at``) and call count (``calls``)."""
    call_stats_df = LAST_CALLS.read(warehouse).selectExpr(
        "algorithm_id", "called_at AS updated_at", "calls"
    )
    return (
        warehouse.read(ALGORITHM)
        .join(call_stats_df, "algorithm_id", "left")
        .fillna(0, "calls")
    )
