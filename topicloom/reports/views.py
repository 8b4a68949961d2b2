"""The vault's two reporting views. Each uses one SQL template for both the catalog view and the DataFrame API."""

from __future__ import annotations

from pyspark.sql import DataFrame

from topicloom import schemas
from topicloom.functions.keys import digest_sql
from topicloom.functions.lists import JSON_STRINGS
from topicloom.operators.facts import with_registered_flag
from topicloom.sources.vault import LINK_ID, Vault
from topicloom.sources.warehouse import Warehouse, sql_literal

TAXONOMY_VIEW = "taxonomy_topics"
GENERAL_VIEW = "general_topics"

_REGISTRY_SALTS = 64

# The first join keeps only taxonomy links, so only their texts are hashed, and only if no digest is stored.
# Rows are grouped by digest and the text is joined back last. That join's only equality key is the hub id, which the
# texts are already partitioned by, so they are shuffled at most once.
# To handle skew, a text's links are aggregated in runs sorted by separate tasks; the last step only concatenates them.
# Each run is a range partition of the actual link ids, so ids with a common prefix are still distributed evenly.
_TAXONOMY_TOPICS_SQL = """
WITH lists AS (
    SELECT hub_classification_id, sat_classification_id,
           array_join(from_json(classification, 'array<string>'), ', ') AS labels
    FROM {classifications}
    WHERE contains(classification, '"') AND classification RLIKE {json_strings}
), texts AS (
    SELECT * FROM {contents} WHERE sat_content_id IS NOT NULL
), ranged_links AS (
    SELECT *, spark_partition_id() AS run
    FROM (SELECT /*+ REPARTITION_BY_RANGE(link_content_classification_id) */
                 link_content_classification_id, hub_content_id, hub_classification_id, link_sat_id, algorithm
          FROM {registered_models} AS model JOIN {links} USING (link_content_classification_id)
          WHERE model.provenance = 'taxonomy')
), runs AS (
    SELECT {text_key} AS text_key, content_type, algorithm, run,
           min(struct(hub_content_id, sat_content_id)) AS text_row,
           array_join(sort_array(collect_list(
               struct(link_content_classification_id, link_sat_id, sat_content_id, sat_classification_id, labels)
           )).labels, ', ') AS labels
    FROM ranged_links
    JOIN lists USING (hub_classification_id)
    JOIN texts USING (hub_content_id)
    GROUP BY ALL
), joined AS (
    SELECT text_key, content_type, algorithm AS algorithm_id, min(text_row) AS text_row,
           array_join(sort_array(collect_list(struct(run, labels))).labels, ', ') AS classification
    FROM runs
    GROUP BY ALL
)
SELECT content, texts.content_type, algorithm_id, classification
FROM joined JOIN texts
ON hub_content_id = text_row.hub_content_id
AND sat_content_id >= text_row.sat_content_id AND sat_content_id <= text_row.sat_content_id
"""

_GENERAL_TOPICS_SQL = """
SELECT content, algorithm AS algorithm_id, classification
FROM {registered_models} AS model
JOIN {links} USING (link_content_classification_id)
JOIN {classifications} USING (hub_classification_id)
JOIN {contents} USING (hub_content_id)
WHERE model.provenance = 'general'
"""


def _get_view_sources(vault: Vault) -> dict[str, DataFrame]:
    models = with_registered_flag(vault.link_algorithms, vault.algorithms, "algorithm")
    return {**vault._asdict(), "registered_models": models.filter("registered")}


def taxonomy_topics(vault: Vault) -> DataFrame:
    """Concatenate labels with ``', '`` in link order for each text, content type and registered model.

    Identical texts are merged and duplicate labels are kept. Lists that aren't JSON arrays of strings are skipped.
    """
    query = _TAXONOMY_TOPICS_SQL.replace("{text_key}", digest_sql("content"))
    return vault.links.sparkSession.sql(
        query, json_strings=JSON_STRINGS, **_get_view_sources(vault)
    )


def general_topics(vault: Vault) -> DataFrame:
    """Return one row per free-topic result from a registered model, with its topic list exactly as stored."""
    return vault.links.sparkSession.sql(_GENERAL_TOPICS_SQL, **_get_view_sources(vault))


def skipped_lists(vault: Vault) -> DataFrame:
    """Return the taxonomy label lists that ``taxonomy_topics`` can't parse, such as plain text or truncated JSON."""
    return (
        vault.classifications.filter(
            f"classification NOT RLIKE {sql_literal(JSON_STRINGS)}"
        )
        .join(vault.links, "hub_classification_id")
        .join(
            vault.link_algorithms.filter(f"provenance = '{schemas.TAXONOMY}'"), LINK_ID
        )
        .select(LINK_ID, "sat_classification_id", "algorithm", "classification")
    )


def build_view_definitions(warehouse: Warehouse) -> dict[str, str]:
    """Build the SQL for both views over the warehouse tables, keyed by view name."""

    def build_subqueries(excluded_source: str) -> dict[str, str]:
        """Build subqueries that prune the partitions loaded from the other view's staging table."""
        tables = {
            "links": schemas.LINK,
            "contents": schemas.SAT_CONTENT,
            "classifications": schemas.SAT_CLASSIFICATION,
        }
        return {
            name: f"(SELECT * FROM {warehouse.name(table.name)} WHERE load_source != '{excluded_source}')"
            for name, table in tables.items()
        }

    # Always salt this join: rows are heavily skewed toward a few models, and a view can't check the registry's size.
    registry_join_sql = f"""SEMI JOIN (
        SELECT algorithm_id, explode(sequence(1, {_REGISTRY_SALTS})) AS salt
        FROM {warehouse.name(schemas.ALGORITHM.name)}
    ) ON algorithm = algorithm_id AND salt = 1 + pmod(hash({LINK_ID}), {_REGISTRY_SALTS})"""
    scored_sql, general_sql = (
        f"(SELECT *, {table.key} AS link_sat_id FROM {warehouse.name(table.name)} {registry_join_sql})"
        for table in (schemas.SAT_SCORED_LINK, schemas.SAT_GENERAL_LINK)
    )
    return {
        TAXONOMY_VIEW: _TAXONOMY_TOPICS_SQL.format(
            registered_models=scored_sql,
            json_strings=sql_literal(JSON_STRINGS),
            text_key="text_key" if warehouse.has_text_keys else digest_sql("content"),
            **build_subqueries(schemas.GENERAL_ROWS.name),
        ),
        GENERAL_VIEW: _GENERAL_TOPICS_SQL.format(
            registered_models=general_sql, **build_subqueries(schemas.SCORED_ROWS.name)
        ),
    }
