"""Feed withdrawal: delete a feed's entries, their model outputs, and the related staging and vault rows.

Staging and vault rows do not reference entries, so the text digest is used as the join key. Texts shared with another
feed are retained.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom import schemas
from topicloom.functions.text import html_to_text
from topicloom.operators.entries import stored_texts
from topicloom.operators.facts import ROUTES
from topicloom.operators.skew import salted_join
from topicloom.schemas import (
    CLASSIFICATIONS,
    COMPLETIONS,
    CONTENTS,
    ENTRIES,
    ENTRY_VECTORS,
    LINK_ALGORITHMS,
    LINKS,
)
from topicloom.session import checkpoint_and_clean_shuffles, run_concurrently
from topicloom.sources.folders import Folder, materialize_with_size_stats

FEED_TABLES = (
    *(ENTRIES, ENTRY_VECTORS, COMPLETIONS, schemas.SCORED_ROWS, schemas.GENERAL_ROWS),
    *(LINKS, CONTENTS, CLASSIFICATIONS, LINK_ALGORITHMS),
)


def find_largest_feed(entries: DataFrame) -> int | None:
    """Return the ID of the feed with the most entries, breaking ties by lowest ID."""
    feed_counts = entries.filter("feed_id IS NOT NULL").groupBy("feed_id").count()
    return feed_counts.selectExpr("min_by(feed_id, (-count, feed_id))").first()[0]


def withdraw_feed(
    tables: Mapping[str, DataFrame], feed_id: int | None, folder: Folder
) -> dict[str, DataFrame]:
    """Remove a feed from the ``FEED_TABLES`` (keyed by name), write them to ``folder`` and read them back.

    The ``deleted_rows`` subfolder reports the deleted row count per table. Use a dedicated folder for each withdrawal:
    a retry writes only the missing outputs.
    """
    filtered_tables = remove_feed(tables, feed_id)

    def write_table(table: schemas.Table) -> DataFrame:
        (folder / table.name).publish_once(
            filtered_tables[table.name].select(*tables[table.name].columns)
        )
        return (folder / table.name).read(tables[table.name].schema)

    output_dfs = run_concurrently(
        folder.spark, *(partial(write_table, table) for table in FEED_TABLES)
    )
    output_tables = {table.name: df for table, df in zip(FEED_TABLES, output_dfs)}
    signed_counts = (
        snapshot[name].selectExpr(
            f"'{name}' AS table_name", f"{sign} * count(*) AS change"
        )
        for sign, snapshot in ((1, tables), (-1, output_tables))
        for name in output_tables
    )
    report = (
        reduce(DataFrame.union, signed_counts)
        .groupBy("table_name")
        .agg(F.sum("change").alias("deleted_rows"))
    )
    (folder / "deleted_rows").publish_once(report)
    return output_tables


def remove_feed(
    tables: Mapping[str, DataFrame], feed_id: int | None
) -> dict[str, DataFrame]:
    """Return each table with the feed's rows removed, keyed by table name."""
    is_withdrawn = F.coalesce(F.col("feed_id") == F.lit(feed_id), F.lit(False))
    entries = tables[ENTRIES.name].withColumn("deleted", is_withdrawn)
    filtered_tables = {ENTRIES.name: entries.filter("NOT deleted")}

    def delete_by_key(
        table: schemas.Table, key: str, keys_to_delete: DataFrame
    ) -> None:
        df = tables[table.name]
        filtered_tables[table.name] = salted_join(
            df, keys_to_delete.select(key), key, "left_anti", df.columns
        )

    for table in (ENTRY_VECTORS, COMPLETIONS):
        delete_by_key(table, "entry_id", entries.filter("deleted"))

    staging_tables = {
        route.staging.name: tables[route.staging.name].withColumn(
            "texts",
            _build_text_keys(
                *(F.col(variant.content_type) for variant in route.variants)
            ),
        )
        for route in ROUTES
    }
    deleted_staging_keys, withdrawn_texts = _find_withdrawn_texts(
        entries,
        reduce(DataFrame.union, (df[["texts"]] for df in staging_tables.values())),
    )
    for name, df in staging_tables.items():
        filtered_tables[name] = salted_join(
            df, deleted_staging_keys, "texts", "left_anti", tables[name].columns
        )

    contents = tables[CONTENTS.name].select(
        "hub_content_id", F.explode(_build_text_keys(F.col("content"))).alias("text")
    )
    deleted_hubs = salted_join(
        contents, withdrawn_texts, "text", "left_semi", ["hub_content_id"]
    )
    deleted_hubs = materialize_with_size_stats(
        deleted_hubs.selectExpr("hub_content_id", "true AS deleted").distinct()
    )
    links = checkpoint_and_clean_shuffles(
        salted_join(
            tables[LINKS.name], deleted_hubs, "hub_content_id", "left", [LINKS.key]
        )
    )
    classification_flags = links.groupBy("hub_classification_id").agg(
        F.expr("every(deleted IS TRUE) AS deleted")
    )
    filtered_tables[LINKS.name] = links.filter("deleted IS NULL")
    delete_by_key(CONTENTS, "hub_content_id", deleted_hubs)
    delete_by_key(LINK_ALGORITHMS, LINKS.key, links.filter("deleted"))
    delete_by_key(
        CLASSIFICATIONS, "hub_classification_id", classification_flags.filter("deleted")
    )
    return filtered_tables


def _find_withdrawn_texts(
    entries: DataFrame, staging_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ``texts`` arrays that identify staged rows to delete, and every withdrawn ``text`` digest.

    A staged row is deleted if any of its texts belongs exclusively to deleted entries. The delete cascades to its
    other texts, such as an older body, unless a remaining entry or staged row references them.
    """

    def flag_fully_deleted_texts(references: DataFrame) -> DataFrame:
        return references.groupBy("text").agg(F.expr("every(deleted) AS deleted"))

    cleaned = entries.withColumns(
        {"feed_title": html_to_text("title"), "feed_content": html_to_text("content")}
    )
    text_key = F.explode(
        _build_text_keys(F.col("title"), *stored_texts().values())
    ).alias("text")
    entry_text_flags = checkpoint_and_clean_shuffles(
        flag_fully_deleted_texts(cleaned.select(text_key, "deleted"))
    )
    exploded_keys = checkpoint_and_clean_shuffles(staging_keys.distinct()).selectExpr(
        "texts", "explode(texts) AS text"
    )
    staged_text_flags = salted_join(
        exploded_keys, entry_text_flags.filter("deleted"), "text", "left", ["texts"]
    )
    staged_row_flags = checkpoint_and_clean_shuffles(
        staged_text_flags.groupBy("texts").agg(
            F.expr("any(deleted IS TRUE) AS deleted")
        )
    )
    withdrawn_texts = flag_fully_deleted_texts(
        entry_text_flags.union(staged_row_flags.selectExpr("explode(texts)", "deleted"))
    ).filter("deleted")
    return materialize_with_size_stats(
        staged_row_flags.filter("deleted").select("texts")
    ), materialize_with_size_stats(withdrawn_texts.select("text"))


def _build_text_keys(*texts: Column) -> Column:
    return F.array_compact(
        F.array(*(F.unhex(F.sha2(F.nullif(text, F.lit("")), 256)) for text in texts))
    )
