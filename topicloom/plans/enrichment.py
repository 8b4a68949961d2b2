"""Enrich entries with the latest topics staged for their titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.lists import JSON_STRINGS
from topicloom.functions.text import html_to_text
from topicloom.operators.skew import salted_join
from topicloom.schemas import TITLE
from topicloom.session import checkpoint_and_clean_shuffles

# Output column names (labels, date) for each staging table.
_OUTPUT_COLUMNS = (("taxonomy_labels", "scored_on"), ("free_topics", "tagged_on"))


def _get_latest_labels(staged: DataFrame) -> DataFrame:
    """Return the latest ``day`` with a parseable label list, and that day's labels, for each ``source`` and title."""
    return (
        staged.filter("feed_title != ''")
        .filter(F.col(TITLE.labels).rlike(JSON_STRINGS))
        .selectExpr(
            "*",
            f"explode_outer(array_remove(from_json({TITLE.labels}, 'array<string>'), '')) AS label",
        )
        .groupBy("source", "feed_title", "created_at")
        .agg(F.expr("collect_set(label) AS labels"))
        .groupBy("source", "feed_title")
        .agg(
            F.expr("max(created_at) AS day"),
            F.expr("max_by(labels, created_at) AS labels"),
        )
    )


def enrich_entries(
    entries: DataFrame, scored_staging: DataFrame, general_staging: DataFrame
) -> DataFrame:
    """Return each entry's latest staged labels and free topics with their dates, matching on raw or cleaned title.

    The lists are computed once per distinct title and joined to the entries last to avoid shuffling them again.
    """
    scored_staging, general_staging = (
        staged.selectExpr(
            f"'{name}' AS source", "feed_title", TITLE.labels, "created_at"
        )
        for staged, (name, _) in zip((scored_staging, general_staging), _OUTPUT_COLUMNS)
    )
    title_variants = checkpoint_and_clean_shuffles(
        entries.select("title")
        .distinct()
        .withColumn("cleaned", html_to_text("title"))
        .selectExpr(
            "title", "explode(array_distinct(array(title, cleaned))) AS feed_title"
        )
    )
    # The collect_list is bounded: a title has at most two variants in each of the two tables.
    matches = (
        salted_join(
            title_variants,
            _get_latest_labels(scored_staging.union(general_staging)),
            "feed_title",
            "inner",
            ["title"],
        )
        .groupBy("title")
        .agg(
            F.expr("collect_list(struct(source, day, labels)) AS found"),
            *(
                F.expr(f"max(day) FILTER (WHERE source = '{name}') AS {date_column}")
                for name, date_column in _OUTPUT_COLUMNS
            ),
        )
    )
    latest_label_exprs = {
        name: f"filter(found, f -> f.source = '{name}' AND f.day = {date_column}).labels"
        for name, date_column in _OUTPUT_COLUMNS
    }
    labels_by_title = matches.selectExpr(
        "* EXCEPT (found)",
        *(
            f"sort_array(array_distinct(flatten({expr}))) AS {name}"
            for name, expr in latest_label_exprs.items()
        ),
    )
    enriched = salted_join(
        entries.select("entry_id", "title"),
        labels_by_title,
        "title",
        "left",
        ["entry_id"],
    )
    return enriched.selectExpr(
        "entry_id",
        *(
            column
            for name, date_column in _OUTPUT_COLUMNS
            for column in (f"ifnull({name}, array()) AS {name}", date_column)
        ),
    )
