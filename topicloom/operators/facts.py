"""Convert staged rows to facts. A fact is one text with one topic list from one model, stored as a vault link."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom import schemas
from topicloom.functions.keys import digest
from topicloom.functions.text import strip_white_space
from topicloom.operators.skew import salted_join
from topicloom.schemas import Table, Variant

MAX_LISTED_MODELS = 1_000

FACT_COLUMNS = (
    "provenance",
    "content",
    "content_type",
    "algorithm",
    "classification",
    "scores",
)


@dataclass(frozen=True)
class Route:
    """The mapping from a staging table to its target vault tables."""

    provenance: str
    staging: Table
    variants: tuple[Variant, ...]
    link_satellite: Table

    @property
    def required(self) -> list[str]:
        return [
            name
            for name, sql_type in self.staging.columns.items()
            if sql_type == "string"
        ]

    @property
    def tables(self) -> tuple[Table, ...]:
        """The six tables that get one row per fact, in write order."""
        return (
            schemas.SAT_CONTENT,
            schemas.HUB_CONTENT,
            schemas.HUB_CLASSIFICATION,
            schemas.SAT_CLASSIFICATION,
            schemas.LINK,
            self.link_satellite,
        )


SCORED_ROUTE = Route(
    schemas.TAXONOMY, schemas.SCORED_ROWS, schemas.VARIANTS, schemas.SAT_SCORED_LINK
)
GENERAL_ROUTE = Route(
    schemas.GENERAL, schemas.GENERAL_ROWS, (schemas.TITLE,), schemas.SAT_GENERAL_LINK
)
ROUTES = (SCORED_ROUTE, GENERAL_ROUTE)


def with_registered_flag(
    rows: DataFrame, algorithms: DataFrame, model_col: str = "model_name"
) -> DataFrame:
    """Add a ``registered`` flag that is true if ``model_col`` exactly matches an id in the registry.

    A few models account for nearly all rows, so the join key is skewed. A registry with up to ``MAX_LISTED_MODELS``
    ids is inlined as an IN list instead, and only a larger one uses a salted join.
    """
    ids = [
        algorithm_id
        for (algorithm_id,) in algorithms.select("algorithm_id").take(
            MAX_LISTED_MODELS + 1
        )
    ]
    if len(ids) <= MAX_LISTED_MODELS:
        flagged = rows.withColumn("registered", F.col(model_col).isin(ids))
    else:
        registry = algorithms.selectExpr(
            f"algorithm_id AS {model_col}", "true AS registered"
        )
        flagged = salted_join(rows, registry, model_col, "left", rows.columns)
    return flagged.selectExpr(*rows.columns, "ifnull(registered, false) AS registered")


def normalize_model_names(staged: DataFrame, algorithms: DataFrame) -> DataFrame:
    """Replace ``model_name`` with the registered id if exactly one matches, ignoring case and surrounding whitespace."""

    def to_join_key(name: str) -> Column:
        return F.lower(strip_white_space(name)).alias("spelling")

    id_lookup = algorithms.groupBy(to_join_key("algorithm_id")).agg(
        F.expr("if(count(*) = 1, min(algorithm_id), NULL) AS id")
    )
    joined = salted_join(
        staged.select("*", to_join_key("model_name")),
        id_lookup,
        "spelling",
        "left",
        staged.columns,
    )
    return joined.withColumn("model_name", F.coalesce("id", "model_name")).select(
        *staged.columns
    )


def screen(
    staged: DataFrame, algorithms: DataFrame, route: Route
) -> tuple[DataFrame, DataFrame]:
    """Validate staged rows for the vault, returning the valid rows and the rejected rows with a ``reason``."""
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN 'missing {name}'" for name in route.required
    )
    validated = with_registered_flag(staged, algorithms).selectExpr(
        *staged.columns,
        f"CASE {null_checks} WHEN NOT registered THEN 'unregistered model' END AS reason",
    )
    return validated.filter("reason IS NULL").drop("reason"), validated.filter(
        "reason IS NOT NULL"
    )


def unpivot_staged_facts(staged: DataFrame, route: Route) -> DataFrame:
    """Unpivot each staged row into one row of ``FACT_COLUMNS`` per content type, in a single scan.

    Duplicates and nulls are kept. Lists staged as strings are left unchanged, and arrays are serialized to JSON.
    """
    stack_args = ", ".join(
        expr for variant in build_variant_exprs(staged, route) for expr in variant
    )
    return staged.selectExpr(
        f"'{route.provenance}' AS provenance",
        "model_name AS algorithm",
        f"stack({len(route.variants)}, {stack_args}) AS (content, content_type, classification, scores)",
    ).select(*FACT_COLUMNS)


def build_variant_exprs(
    staged: DataFrame, route: Route
) -> list[tuple[str, str, str, str]]:
    """Build SQL expressions for the content, content type, classification and scores of each fact in a staged row."""
    dtypes = dict(staged.dtypes)

    def to_string_expr(name: str) -> str:
        if name not in route.staging.columns:
            return "string(NULL)"
        return name if dtypes[name] == "string" else f"to_json({name})"

    return [
        (name, f"'{name}'", to_string_expr(labels), to_string_expr(scores))
        for name, labels, scores in route.variants
    ]


def fact_key(provenance: str, text_key: str, *other_exprs: str) -> Column:
    """Return a fact's hash key from SQL expressions for its ``FACT_COLUMNS``, with the content replaced by its digest."""
    return digest(provenance, f"hex({text_key})", *other_exprs).alias("fact_key")
