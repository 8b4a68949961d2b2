"""The model registry. The vault accepts results only from registered models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.schemas import ALGORITHM, ALGORITHM_CALLS
from topicloom.session import run_concurrently
from topicloom.sources.warehouse import Warehouse

_HAS_REQUIRED_FIELDS = "algorithm_id IS NOT NULL AND algorithm_name IS NOT NULL"


def upsert_algorithms(warehouse: Warehouse, algorithms: DataFrame) -> None:
    """Insert or rename models. A null field or duplicate id fails the job and leaves the registry unchanged."""
    warehouse.create(ALGORITHM)
    existing = warehouse.read(ALGORITHM).selectExpr(
        *ALGORITHM.columns, "false AS is_new"
    )
    incoming = algorithms.selectExpr(*ALGORITHM.columns, "true AS is_new")
    name_expr = F.expr(f"""if(
            count_if(is_new) <= 1 AND every({_HAS_REQUIRED_FIELDS}),
            max_by(algorithm_name, is_new),
            raise_error('Incomplete or repeated algorithm: ' || ifnull(algorithm_id, 'null'))
        ) AS algorithm_name""")
    warehouse.replace(
        ALGORITHM, existing.union(incoming).groupBy("algorithm_id").agg(name_expr)
    )


def upsert_algorithm(
    warehouse: Warehouse, algorithm_id: str, algorithm_name: str
) -> None:
    """Insert or rename one model."""
    row = warehouse.spark.sql(
        "SELECT ? AS algorithm_id, ? AS algorithm_name", [algorithm_id, algorithm_name]
    )
    upsert_algorithms(warehouse, row)


def ensure_registered(warehouse: Warehouse, algorithm_id: str) -> None:
    """Register a model with its id as its name, unless it is already registered."""
    if (
        warehouse.read(ALGORITHM)
        .filter(F.col("algorithm_id") == algorithm_id)
        .isEmpty()
    ):
        upsert_algorithm(warehouse, algorithm_id, algorithm_id)


def validate_upserts(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split upsert calls into accepted rows, which have an id and a name, and rejected rows with a ``reason``."""
    reason_expr = "if(algorithm_id IS NULL, 'missing algorithm_id', 'missing algorithm_name') AS reason"
    return calls.filter(_HAS_REQUIRED_FIELDS), calls.filter(
        f"NOT ({_HAS_REQUIRED_FIELDS})"
    ).selectExpr("*", reason_expr)


def apply_upserts(warehouse: Warehouse, calls: DataFrame, run_id: str) -> DataFrame:
    """Apply the latest valid upsert call for each id in a batch, and quarantine incomplete calls.

    Returns the updated registry, with each model's ``outcome``: ``inserted``, ``updated`` or ``unchanged``.
    """
    warehouse.create(ALGORITHM)
    previous_registry = warehouse.read(ALGORITHM).withColumnRenamed(
        "algorithm_name", "old_name"
    )
    accepted, rejected = validate_upserts(calls)
    latest_upserts = accepted.groupBy("algorithm_id").agg(
        F.expr("max_by(algorithm_name, (called_at, call_id)) AS algorithm_name")
    )
    run_concurrently(
        warehouse.spark,
        lambda: upsert_algorithms(warehouse, latest_upserts),
        lambda: warehouse.quarantine(ALGORITHM_CALLS.name, run_id).set_aside(rejected),
    )
    outcome_expr = "if(old_name IS NULL, 'inserted', if(old_name = algorithm_name, 'unchanged', 'updated')) AS outcome"
    updated_registry = warehouse.read(ALGORITHM)
    return updated_registry.join(previous_registry, "algorithm_id", "left").selectExpr(
        *ALGORITHM.columns, outcome_expr
    )
