"""Vault reports that supplement the two reporting views.

Reports that aggregate by text group on its digest and join the text back last, so each text is shuffled only once.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom import schemas
from topicloom.functions.keys import digest
from topicloom.functions.lists import (
    JSON_STRINGS,
    json_numbers_by_position,
    json_strings,
)
from topicloom.operators.facts import with_registered_flag
from topicloom.operators.skew import find_hot_keys, salted_join
from topicloom.sources.folders import materialize_with_size_stats
from topicloom.sources.vault import LINK_ID, Vault

_RESULT_KEYS = ("text_key", "content_type", "algorithm")
_MIN_CONTENT_ID_EXPR = "min(sat_content_id) AS sat_content_id"
_IS_TAXONOMY = f"provenance = '{schemas.TAXONOMY}'"


def with_text_keys(texts: DataFrame) -> DataFrame:
    """Add the digest of ``content`` as ``text_key``, unless the column already exists."""
    return (
        texts
        if "text_key" in texts.columns
        else texts.withColumn("text_key", digest("content"))
    )


def combinations(vault: Vault) -> DataFrame:
    """Join each link to its three satellites, returning one row per combination of satellite rows.

    ``loaded_at`` comes from the link, ``provenance`` from the link satellite, and ``text_key`` is the content digest.
    """
    contents = with_text_keys(vault.contents.drop(*schemas.AUDIT_COLUMNS))
    return (
        vault.links.selectExpr(
            LINK_ID,
            "hub_content_id",
            "hub_classification_id",
            "created_at AS loaded_at",
        )
        .join(vault.link_algorithms.drop("created_at", "created_by"), LINK_ID)
        .join(
            vault.classifications.drop(*schemas.AUDIT_COLUMNS), "hub_classification_id"
        )
        .join(contents, "hub_content_id")
    )


def _join_content_text(results: DataFrame, contents: DataFrame) -> DataFrame:
    """Replace the digest with its text, joining on the key from ``_MIN_CONTENT_ID_EXPR`` to avoid rehashing."""
    texts = contents.select("sat_content_id", "content")
    return texts.join(results, "sat_content_id").drop("sat_content_id", "text_key")


def _filter_taxonomy_links(vault: Vault) -> Vault:
    return vault._replace(link_algorithms=vault.link_algorithms.filter(_IS_TAXONOMY))


def link_counts(vault: Vault) -> DataFrame:
    """Count distinct ``links`` per provenance, text, content type, model and label list."""
    counts = combinations(vault).groupBy(*_RESULT_KEYS, "provenance", "classification")
    counts = counts.agg(
        F.expr(f"count(DISTINCT {LINK_ID}) AS links"), F.expr(_MIN_CONTENT_ID_EXPR)
    )
    return _join_content_text(counts, vault.contents).select(
        "provenance", "content", "content_type", "algorithm", "classification", "links"
    )


def label_scores(vault: Vault) -> DataFrame:
    """Explode valid taxonomy lists into one row per non-empty label, with the ``score`` stored at its ``position``."""
    vault = _filter_taxonomy_links(vault)
    keys = ("link_sat_id", "sat_content_id", "sat_classification_id")
    return (
        combinations(vault)
        .withColumn("numbers", json_numbers_by_position(F.col("scores")))
        .select("*", F.posexplode(json_strings(F.col("classification"))))
        .filter("col != ''")
        .selectExpr(
            *keys,
            "pos + 1 AS position",
            "content_type",
            "algorithm",
            "col AS label",
            "get(numbers, pos) AS score",
        )
    )


def mention_counts(vault: Vault, *extra_keys: str) -> DataFrame:
    """Count each label's ``mentions`` per text digest, content type, registered model and ``extra_keys``."""
    registered = with_registered_flag(
        vault.link_algorithms, vault.algorithms, "algorithm"
    ).filter("registered")
    return (
        combinations(_filter_taxonomy_links(vault._replace(link_algorithms=registered)))
        .select(
            *_RESULT_KEYS,
            *extra_keys,
            "sat_content_id",
            F.explode(json_strings(F.col("classification"))).alias("label"),
        )
        .groupBy(*_RESULT_KEYS, *extra_keys, "label")
        .agg(F.expr("count(*) AS mentions"), F.expr(_MIN_CONTENT_ID_EXPR))
    )


def label_counts(vault: Vault) -> DataFrame:
    """Return the taxonomy view as ``mentions`` per text, model and label, so row size doesn't grow with the vault."""
    return _join_content_text(mention_counts(vault), vault.contents).withColumnRenamed(
        "algorithm", "algorithm_id"
    )


def sorted_taxonomy_topics(vault: Vault) -> DataFrame:
    """Return the taxonomy view with each text's labels in code point order, independent of the link keys.

    Duplicate labels are counted first and expanded last, so a group has at most one row per distinct label.
    """
    expanded_labels_sql = "transform(counted, c -> repeat(c.label || ', ', int(c.mentions) - 1) || c.label)"
    aggregated = (
        mention_counts(vault)
        .groupBy(*_RESULT_KEYS)
        .agg(
            F.expr("sort_array(collect_list(struct(label, mentions))) AS counted"),
            F.expr(_MIN_CONTENT_ID_EXPR),
        )
        .selectExpr(
            "* EXCEPT (counted)",
            f"array_join({expanded_labels_sql}, ', ') AS classification",
        )
        .withColumnRenamed("algorithm", "algorithm_id")
    )
    return _join_content_text(aggregated, vault.contents)


def topics_as_of(vault: Vault, cutoff: datetime) -> DataFrame:
    """Return the latest label list per text, content type and model among rows created before ``cutoff``."""
    before_cutoff = F.col("created_at") < cutoff
    snapshot = Vault(
        *(table.filter(before_cutoff) for table in vault[:4]), vault.algorithms
    )
    latest = (
        combinations(snapshot)
        .groupBy(*_RESULT_KEYS)
        .agg(
            F.expr(
                f"max_by(classification, (loaded_at, {LINK_ID}, sat_classification_id)) AS classification"
            ),
            F.expr("max(loaded_at) AS loaded_at"),
            F.expr(f"count(DISTINCT {LINK_ID}) AS links"),
            F.expr(_MIN_CONTENT_ID_EXPR),
        )
    )
    return _join_content_text(latest, snapshot.contents)


def classification_history(vault: Vault) -> DataFrame:
    """Build an SCD Type 2 history of label lists per text, content type and model, numbered by ``version``.

    Each load is first deduplicated to the lexicographically smallest list per key, so a window has one row per load.
    """
    window = f"OVER (PARTITION BY {', '.join(_RESULT_KEYS)} ORDER BY valid_from)"
    periods = (
        combinations(vault)
        .groupBy(*_RESULT_KEYS, F.expr("loaded_at AS valid_from"))
        .agg(
            F.expr("min(classification) AS classification"),
            F.expr(_MIN_CONTENT_ID_EXPR),
        )
        .selectExpr(
            "*",
            f"classification IS DISTINCT FROM lag(classification) {window} AS changed",
        )
        .selectExpr("*", f"int(sum(int(changed)) {window}) AS version")
        .groupBy(*_RESULT_KEYS, "version", "classification")
        .agg(
            F.expr("min(valid_from) AS valid_from"),
            F.expr("count(*) AS loads"),
            F.expr(_MIN_CONTENT_ID_EXPR),
        )
        .selectExpr(
            "* EXCEPT (loads)", f"lead(valid_from) {window} AS valid_to", "loads"
        )
    )
    return _join_content_text(periods, vault.contents)


def find_integrity_violations(vault: Vault) -> DataFrame:
    """Return ``table_name``, ``row_id`` and ``problem`` for each violation of a key or format constraint."""

    def to_violations(df: DataFrame, table: schemas.Table, problem: str) -> DataFrame:
        return df.selectExpr(f"'{table.name}'", table.key, f"'{problem}'")

    link_algorithms = vault.link_algorithms
    classifications = vault.classifications
    unregistered = with_registered_flag(
        link_algorithms, vault.algorithms, "algorithm"
    ).filter("NOT registered")
    is_malformed = ~F.col("classification").rlike(JSON_STRINGS)
    return reduce(
        DataFrame.union,
        [
            _find_broken_links(vault),
            to_violations(unregistered, schemas.LINK_ALGORITHMS, "unregistered"),
            to_violations(
                link_algorithms.filter(f"{_IS_TAXONOMY} AND scores IS NULL"),
                schemas.LINK_ALGORITHMS,
                "no_scores",
            ),
            to_violations(
                classifications.filter(_IS_TAXONOMY).filter(is_malformed),
                schemas.CLASSIFICATIONS,
                "not_json",
            ),
        ],
    )


def _find_broken_links(vault: Vault) -> DataFrame:
    """Count link and satellite rows per join key, then join only the few invalid keys back to their rows."""
    relationships = (
        ("no_content", "hub_content_id", schemas.CONTENTS, vault.contents),
        (
            "no_classification",
            "hub_classification_id",
            schemas.CLASSIFICATIONS,
            vault.classifications,
        ),
        ("no_algorithm", LINK_ID, schemas.LINK_ALGORITHMS, vault.link_algorithms),
    )
    key_references = reduce(
        DataFrame.union,
        (
            df.selectExpr(
                f"'{table.name}' AS table_name",
                f"{table.key} AS row_id",
                f"'{index}' || {join_key} AS connection",
                f"{table is schemas.LINKS} AS is_link",
                f"'{problem_if_missing}' AS if_missing",
            )
            for index, (problem_if_missing, join_key, *satellite) in enumerate(
                relationships
            )
            for table, df in ((schemas.LINKS, vault.links), satellite)
        ),
    )
    invalid_keys = materialize_with_size_stats(
        key_references.groupBy("connection")
        .agg(
            F.expr("count_if(is_link) AS links"),
            F.expr("count_if(NOT is_link) AS satellites"),
        )
        .filter("links = 0 OR satellites != 1")
    )
    problems_sql = """if(
        is_link,
        array(if(satellites = 0, if_missing, NULL)),
        array(if(links = 0, 'orphan', NULL), if(satellites > 1, 'multiple', NULL))
    )"""
    hot_keys = find_hot_keys(
        invalid_keys, "connection", counted_as="links + satellites"
    )
    return salted_join(
        key_references, invalid_keys, "connection", "inner", ["row_id"], hot_keys
    ).selectExpr(
        "table_name", "row_id", f"explode(array_compact({problems_sql})) AS problem"
    )
