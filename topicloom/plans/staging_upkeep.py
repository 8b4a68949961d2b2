"""Validate, migrate and compact the staging tables written by earlier runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.answers import split_topics
from topicloom.functions.keys import digest
from topicloom.functions.lists import (
    JSON_STRINGS,
    json_length,
    typed_labels,
    typed_scores,
)
from topicloom.operators.facts import SCORED_ROUTE, with_registered_flag
from topicloom.operators.skew import find_hot_keys, salted_join
from topicloom.plans.classify import ListFormat, serialize_lists
from topicloom.schemas import (
    GENERAL_STAGING,
    LIST_TYPES,
    SCORED_ROWS,
    SCORED_STAGING,
    TITLE,
    VARIANTS,
)
from topicloom.session import run_concurrently
from topicloom.sources.folders import Folder, materialize_with_size_stats
from topicloom.sources.warehouse import Warehouse

MIGRATED_STAGING = SCORED_STAGING.with_columns(unreadable_lists="int")
NORMALIZED_STAGING = GENERAL_STAGING.with_columns(source_format="string")


def with_validation_errors(scored: DataFrame, algorithms: DataFrame) -> DataFrame:
    """Add a ``problems`` array of validation errors that would break the vault load or the taxonomy report."""
    checks = {
        "null_field": [f"{name} IS NULL" for name in SCORED_ROUTE.required],
        "unregistered_model": ["model_name IS NOT NULL AND NOT registered"],
        "not_json": [
            f"{name} IS NOT NULL AND {name}_length IS NULL" for name in LIST_TYPES
        ],
        "length_mismatch": [
            f"{variant.labels}_length != {variant.scores}_length"
            for variant in VARIANTS
        ],
    }
    errors_sql = ", ".join(
        f"if({' OR '.join(conditions)}, '{error}', NULL)"
        for error, conditions in checks.items()
    )
    return (
        with_registered_flag(scored, algorithms)
        .withColumns(
            {f"{name}_length": json_length(F.col(name)) for name in LIST_TYPES}
        )
        .selectExpr(*scored.columns, f"array_compact(array({errors_sql})) AS problems")
    )


def validate_scored_staging(
    scored: DataFrame, algorithms: DataFrame, folder: Folder
) -> DataFrame:
    """Write scored staging to the ``verdict=clean`` and ``verdict=quarantine`` partitions in a single pass.

    Returns the number of ``staged_rows`` per model and problem; clean rows are counted under ``none``.
    """
    validated = with_validation_errors(scored, algorithms).selectExpr(
        "*", "if(size(problems) = 0, 'clean', 'quarantine') AS verdict"
    )
    folder.publish(validated, partition_by="verdict")
    return (
        folder.read(validated.schema)
        .selectExpr("model_name", "explode_outer(problems) AS problem")
        .groupBy("model_name", F.expr("ifnull(problem, 'none') AS problem"))
        .agg(F.expr("count(*) AS staged_rows"))
    )


def _with_entry_id(staged: DataFrame) -> DataFrame:
    """Add a null ``entry_id`` column if it is missing, as in externally produced staging data."""
    return (
        staged
        if "entry_id" in staged.columns
        else staged.withColumn("entry_id", F.lit(None))
    )


def _require_list_mode(warehouse: Warehouse, typed: bool) -> None:
    if warehouse.typed_lists != typed:
        raise ValueError(
            f"This job needs a warehouse that was made with typed_lists={typed}."
        )


def import_staging(
    scored: DataFrame, general: DataFrame, warehouse: Warehouse, run_id: str
) -> None:
    """Append external text-format staging data, unchanged, to the warehouse's two staging tables as one run."""
    _require_list_mode(warehouse, typed=False)
    warehouse.create(SCORED_STAGING, GENERAL_STAGING)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(SCORED_STAGING, _with_entry_id(scored), run_id=run_id),
        lambda: warehouse.append(
            GENERAL_STAGING, _with_entry_id(general), run_id=run_id
        ),
    )


def _build_typed_list_columns() -> dict[str, Column]:
    return {
        name: convert(F.col(name))
        for variant in VARIANTS
        for name, convert in (
            (variant.labels, typed_labels),
            (variant.scores, typed_scores),
        )
    }


def reformat_lists(scored: DataFrame, list_format: ListFormat) -> DataFrame:
    """Reserialize text lists in ``list_format``. Malformed lists are left as is and counted in ``unreadable_lists``.

    The taxonomy view reads only JSON, so rows with flat lists must be converted before loading to appear in it.
    """
    parsed = scored.withColumn("raw", F.struct(*LIST_TYPES)).withColumns(
        _build_typed_list_columns()
    )
    flagged = parsed.withColumn(
        "read", F.struct(*(F.isnotnull(name).alias(name) for name in LIST_TYPES))
    )
    return serialize_lists(flagged, list_format).selectExpr(
        *(
            (
                f"if(read.{name}, {name}, raw.{name}) AS {name}"
                if name in LIST_TYPES
                else name
            )
            for name in scored.columns
        ),
        " + ".join(
            f"int(NOT read.{name} AND raw.{name} IS NOT NULL)" for name in LIST_TYPES
        )
        + " AS unreadable_lists",
    )


def migrate_to_typed_lists(
    scored: DataFrame, warehouse: Warehouse, run_id: str
) -> DataFrame:
    """Copy text-format staging into a new warehouse's scored staging with typed lists, and return the written rows.

    Unparseable lists are set to null, counted in the row's ``unreadable_lists`` and quarantined with their raw text.
    """
    _require_list_mode(warehouse, typed=True)
    warehouse.create(MIGRATED_STAGING)
    converted = _with_entry_id(scored).withColumns(
        {
            f"typed_{name}": column
            for name, column in _build_typed_list_columns().items()
        }
    )
    malformed_exprs = {
        name: f"if(typed_{name} IS NULL, {name}, NULL)" for name in LIST_TYPES
    }
    migrated = converted.selectExpr(
        *(
            f"typed_{name} AS {name}" if name in LIST_TYPES else name
            for name in SCORED_STAGING.columns
        ),
        " + ".join(f"int({expr} IS NOT NULL)" for expr in malformed_exprs.values())
        + " AS unreadable_lists",
    )
    stack_args = ", ".join(
        f"'{name}', {expr}" for name, expr in malformed_exprs.items()
    )
    malformed = converted.selectExpr(
        "feed_title",
        "model_name",
        "created_at",
        f"stack({len(malformed_exprs)}, {stack_args}) AS (list_column, raw_text)",
    ).filter("raw_text IS NOT NULL")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(MIGRATED_STAGING, migrated, run_id=run_id),
        lambda: warehouse.quarantine("unreadable_scored_lists", run_id).set_aside(
            malformed
        ),
    )
    return warehouse.read(MIGRATED_STAGING, run_id=run_id)


def normalize_general_staging(
    general: DataFrame, warehouse: Warehouse, run_id: str
) -> DataFrame:
    """Copy general staging into a new warehouse with every list as JSON text or null, and return the written rows.

    ``source_format`` records each list's original format: ``json``, ``comma``, ``missing`` or ``unreadable``. Rows with
    an unparseable list are also quarantined unchanged.
    """
    _require_list_mode(warehouse, typed=False)
    warehouse.create(NORMALIZED_STAGING)
    raw_labels = F.col(TITLE.labels)
    source_format = (
        F.when(raw_labels.isNull(), "missing")
        .when(~raw_labels.startswith("["), "comma")
        .when(raw_labels.rlike(JSON_STRINGS), "json")
        .otherwise("unreadable")
    )
    with_format = general.withColumn("source_format", source_format)
    json_labels = F.when(F.expr("source_format = 'json'"), raw_labels).when(
        F.expr("source_format = 'comma'"), F.to_json(split_topics(raw_labels))
    )
    normalized = _with_entry_id(with_format).withColumn(TITLE.labels, json_labels)
    malformed = with_format.filter("source_format = 'unreadable'")
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(NORMALIZED_STAGING, normalized, run_id=run_id),
        lambda: warehouse.quarantine("unreadable_general_lists", run_id).set_aside(
            malformed
        ),
    )
    return warehouse.read(NORMALIZED_STAGING, run_id=run_id)


def get_latest_results(scored: DataFrame) -> DataFrame:
    """Return the latest day's distinct rows per title, content and model, with ``group_rows`` and ``first_day``."""
    keyed = scored.select(
        *SCORED_ROWS.columns,
        digest("feed_title", "feed_content", "model_name").alias("group_key"),
    )
    agg_exprs = (
        "count(*) AS group_rows",
        "min(created_at) AS first_day",
        "max(created_at) AS last_day",
    )
    group_stats = materialize_with_size_stats(
        keyed.groupBy("group_key").agg(*map(F.expr, agg_exprs))
    )
    hot_keys = find_hot_keys(group_stats, "group_key", counted_as="group_rows")
    # Deduplicate before the join, because salting cannot spread identical rows across partitions.
    joined = salted_join(
        keyed.distinct(),
        group_stats,
        "group_key",
        "inner",
        list(SCORED_ROWS.columns),
        hot_keys,
    )
    return joined.filter("created_at >= last_day").select(
        *SCORED_ROWS.columns, "group_rows", "first_day"
    )


def compact_scored_staging(scored: DataFrame, folder: Folder) -> DataFrame:
    """Write the output of ``get_latest_results`` as the folder's next version and return the written rows."""
    return folder.store(get_latest_results(scored))
