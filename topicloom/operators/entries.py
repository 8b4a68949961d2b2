"""Select feed entries and prepare their text as model input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.functions.text import html_to_text
from topicloom.operators.skew import salted_join
from topicloom.schemas import COMBINED, CONTENT, TITLE
from topicloom.sources.folders import materialize_with_size_stats


def _newest_first() -> list[Column]:
    return [F.desc_nulls_first("created_at"), F.desc("entry_id")]


def get_latest_entries(entries: DataFrame, count: int | None) -> DataFrame:
    """Return the latest ``count`` entries, or all entries for ``None``. A null ``created_at`` sorts as latest.

    The cutoff is computed from the two sort columns alone and then pushed down to the scan as a filter, so the
    bodies of older entries are skipped and the selected rows are never shuffled into a single partition.
    """
    if count is None:
        return entries
    if count < 0:
        raise ValueError(f"Can't take the newest {count} entries.")
    oldest = (
        entries.select("created_at", "entry_id")
        .orderBy(*_newest_first())
        .limit(count)
        .selectExpr(
            "min(struct(isnull(created_at), unix_micros(created_at) AS micros, entry_id))"
        )
        .first()[0]
    )
    if oldest is None:
        return entries.limit(0)
    if oldest.micros is None:
        return entries.filter(f"created_at IS NULL AND entry_id >= {oldest.entry_id}")
    cutoff = f"timestamp_micros({oldest.micros})"
    return entries.filter(
        f"created_at IS NULL OR created_at > {cutoff} OR (created_at = {cutoff} AND entry_id >= {oldest.entry_id})"
    )


def filter_by_entries(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Keep the rows whose ``entry_id`` is in ``entries``. The id range is pushed down to the scan as a filter."""
    entry_ids = materialize_with_size_stats(entries.select("entry_id"))
    min_id, max_id = entry_ids.selectExpr("min(entry_id)", "max(entry_id)").first()
    rows_in_range = rows.filter(F.col("entry_id").between(min_id, max_id))
    return salted_join(rows_in_range, entry_ids, "entry_id", "left_semi", rows.columns)


def rank_latest_entries(entries: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` entries, newest first, with a 1-based ``position``."""
    latest_entries = (
        get_latest_entries(entries, count).orderBy(*_newest_first()).limit(count)
    )
    return latest_entries.withColumn(
        "position", F.row_number().over(Window.orderBy(*_newest_first()))
    )


def clean_entries(entries: DataFrame) -> DataFrame:
    """Return ``entry_id`` with the title and body converted to plain text as ``feed_title`` and ``feed_content``.

    Already cleaned input is returned unchanged, so a multi-step job can clean once and store the result.
    """
    if entries.columns == ["entry_id", "feed_title", "feed_content"]:
        return entries
    return entries.select(
        "entry_id",
        html_to_text("title").alias("feed_title"),
        html_to_text("content").alias("feed_content"),
    )


def stored_texts() -> dict[str, Column]:
    """Return a cleaned entry's three text expressions by content type, as stored in staging and the vault."""
    return {
        TITLE.content_type: F.expr("feed_title"),
        CONTENT.content_type: F.expr("feed_content"),
        COMBINED.content_type: F.expr("concat(feed_title, '.', feed_content)"),
    }


def model_texts() -> dict[str, Column]:
    """Return the embedding model's input expressions by content type.

    Unlike ``stored_texts``, there is no dot separator, and empty content makes the content and combined texts null.
    """
    return {
        TITLE.content_type: F.expr("feed_title"),
        CONTENT.content_type: F.expr("if(feed_content = '', NULL, feed_content)"),
        COMBINED.content_type: F.expr(
            "if(feed_content = '', NULL, concat(feed_title, feed_content))"
        ),
    }


def text_variants(cleaned: DataFrame) -> DataFrame:
    """Return three rows per cleaned entry, with ``entry_id``, ``content_type``, ``stored_text`` and ``embed_text``."""
    model_inputs = model_texts()
    variants = [
        F.struct(
            F.lit(name).alias("content_type"),
            text.alias("stored_text"),
            model_inputs[name].alias("embed_text"),
        )
        for name, text in stored_texts().items()
    ]
    return cleaned.select("entry_id", F.inline(F.array(*variants)))


def distinct_titles(entries: DataFrame, cleaned: bool) -> DataFrame:
    """Return each distinct raw or cleaned title as ``feed_title``, with the ``entry_id`` of its oldest entry.

    Null titles are treated as ``''``. Deduplicating with an aggregate reduces frequent titles before the shuffle.
    """
    title = html_to_text("title") if cleaned else F.expr("ifnull(title, '')")
    return (
        entries.select(title.alias("feed_title"), "created_at", "entry_id")
        .groupBy("feed_title")
        .agg(
            F.expr(
                "min(struct(isnull(created_at), created_at, entry_id)).entry_id AS entry_id"
            )
        )
    )
