"""Input normalisation and column pass-through helpers shared by all corpus operators."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.session import reliable_checkpoint

logger = logging.getLogger(__name__)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that use it as a unique key.

    Drops rows with a null id and keeps the row with the greatest text for each duplicated id, logging a warning with
    both counts. The check reads only the ids, so a table without duplicates isn't shuffled.
    """
    count_exprs = (
        "sum(if(doc_id IS NULL, count, 0))",
        "sum(if(doc_id IS NULL, 0, count - 1))",
    )
    num_null_ids, num_duplicates = (
        docs.groupBy("doc_id").count().selectExpr(*count_exprs).first()
    )
    if num_null_ids or num_duplicates:
        logger.warning(
            "Leaving out %d rows without a doc_id and %d whose doc_id another row has.",
            num_null_ids,
            num_duplicates,
        )
    docs = docs.filter("doc_id IS NOT NULL")
    if not num_duplicates:
        return docs
    max_row = F.expr("max_by(row, struct(row.text, to_json(row))) AS row")
    return reliable_checkpoint(
        unwrap_rows(wrap_rows(docs).groupBy("doc_id").agg(max_row))
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to bigint and ``text`` cast to string."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and pack all columns into a ``row`` struct to avoid name clashes with intermediate columns."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS row")


def unwrap_rows(rows: DataFrame, *extra_cols: str, **overrides: Column) -> DataFrame:
    """Unpack the ``row`` struct, apply ``overrides`` and append ``extra_cols``, replacing fields of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return rows.select(
        *(
            overrides.get(name.lower(), F.col("row")[name]).alias(name)
            for name in names
        ),
        *extra_cols,
    )
