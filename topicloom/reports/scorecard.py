"""Evaluate every staged embedding model and language model against publisher tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.answers import split_topics
from topicloom.functions.lists import json_strings
from topicloom.functions.text import html_to_text, strip_white_space
from topicloom.operators.skew import salted_join
from topicloom.schemas import GENERAL, GENERAL_ROWS, TAXONOMY, TITLE
from topicloom.session import checkpoint_and_clean_shuffles

_MODEL_KEYS = ("provenance", "model_name")


def model_scorecard(
    entries: DataFrame, scored: DataFrame, general: DataFrame
) -> DataFrame:
    """Compute each model's tagged entry count, top-1 hit count and mean F1 of labels against tags.

    Each entry is matched to the latest label list the model staged for its raw or cleaned title. Staged rows are
    deduplicated per title and model before the join, so common titles don't cause a many-to-many fan-out.
    """
    scored, general = (
        df.select(*GENERAL_ROWS.columns, F.lit(provenance).alias("provenance"))
        for df, provenance in ((scored, TAXONOMY), (general, GENERAL))
    )
    latest_lists = (
        scored.union(general)
        .filter(
            f"feed_title != '' AND model_name IS NOT NULL AND {TITLE.labels} IS NOT NULL"
        )
        .groupBy("feed_title", *_MODEL_KEYS)
        .agg(
            F.expr(
                f"min(struct(-unix_date(created_at) AS age, {TITLE.labels} AS text)) AS latest"
            )
        )
    )
    tagged = entries.select(
        "entry_id", "title", _normalize_labels(F.col("tags")).alias("tags")
    ).filter("size(tags) > 0")
    titles = F.explode(F.array_distinct(F.array("title", html_to_text("title")))).alias(
        "feed_title"
    )
    raw_labels = F.col("latest.text")
    labels = F.when(raw_labels.startswith("["), json_strings(raw_labels)).otherwise(
        split_topics(raw_labels)
    )
    return (
        salted_join(
            checkpoint_and_clean_shuffles(tagged.select("entry_id", "tags", titles)),
            latest_lists,
            "feed_title",
            "inner",
            ["entry_id"],
        )
        .groupBy("entry_id", "tags", *_MODEL_KEYS)
        .agg(F.expr("min(latest) AS latest"))
        .withColumn("labels", _normalize_labels(F.coalesce(labels, F.array())))
        .groupBy(*_MODEL_KEYS)
        .agg(
            F.expr("count(*) AS entry_count"),
            F.expr("count_if(array_contains(tags, get(labels, 0))) AS first_hits"),
            F.expr(
                "avg(2 * size(array_intersect(labels, tags)) / (size(labels) + size(tags))) AS mean_f1"
            ),
        )
    )


def _normalize_labels(labels: Column) -> Column:
    normalized = F.transform(labels, lambda label: F.lower(strip_white_space(label)))
    return F.array_distinct(F.filter(normalized, lambda label: label != ""))
