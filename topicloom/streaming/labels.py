"""Streaming jobs that incrementally update the label tables from incoming vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicloom.functions.dates import utc_date
from topicloom.operators.cosine import ScoreBand
from topicloom.operators.matching import (
    explode_matches,
    score_vectors,
    unusable_vectors,
)
from topicloom.operators.taxonomy import Taxonomy
from topicloom.session import run_concurrently
from topicloom.sources.warehouse import Warehouse
from topicloom.streaming.runner import batch_run_id, start
from topicloom.streaming.running_table import IncrementalAggregateTable

DAILY_LABEL_COUNTS = IncrementalAggregateTable(
    "daily_label_counts",
    {
        "embedded_day": "date",
        "content_type": "string",
        "label": "string",
        "vectors": "bigint",
        "mean_score": "double",
    },
    {
        "vectors": "sum(vectors)",
        "mean_score": "sum(mean_score * vectors) / sum(vectors)",
    },
)
CURRENT_LABELS = IncrementalAggregateTable(
    "current_labels",
    {
        "entry_id": "bigint",
        "content_type": "string",
        "vector_id": "bigint",
        "embedded_at": "timestamp",
        "current_labels": "array<string>",
    },
    {
        name: f"max_by({name}, (embedded_at, vector_id))"
        for name in ("vector_id", "embedded_at", "current_labels")
    },
)


def daily_label_counts_stream(
    warehouse: Warehouse,
    vectors: DataFrame,
    taxonomy: Taxonomy,
    band: ScoreBand = ScoreBand(),
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``DAILY_LABEL_COUNTS``. Late vectors count toward the day they were embedded."""
    DAILY_LABEL_COUNTS.create(warehouse)

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        matches_df = explode_matches(
            score_vectors(batch_df, taxonomy, band), "embedded_at", "content_type"
        )
        agg_inputs = {
            "embedded_day": utc_date("embedded_at"),
            "vectors": F.lit(1),
            "mean_score": F.col("score"),
        }
        DAILY_LABEL_COUNTS.upsert(
            warehouse, matches_df.withColumns(agg_inputs), batch_id
        )

    return start(
        vectors.writeStream.foreachBatch(upsert_counts),
        warehouse,
        DAILY_LABEL_COUNTS.name,
        every,
    )


def current_labels_stream(
    warehouse: Warehouse,
    vectors: DataFrame,
    taxonomy: Taxonomy,
    band: ScoreBand = ScoreBand(),
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the labels of each text's latest valid vector into ``CURRENT_LABELS`` and quarantine invalid vectors."""
    CURRENT_LABELS.create(warehouse)

    def upsert_labels(batch_df: DataFrame, batch_id: int) -> None:
        labels_df = score_vectors(batch_df, taxonomy, band).withColumn(
            "current_labels", F.expr("matches.label")
        )
        quarantine = warehouse.quarantine(
            "unusable_vectors", batch_run_id(CURRENT_LABELS.name, batch_id)
        )
        run_concurrently(
            warehouse.spark,
            lambda: CURRENT_LABELS.upsert(warehouse, labels_df, batch_id),
            lambda: quarantine.set_aside(unusable_vectors(batch_df, taxonomy.dims)),
        )

    return start(
        vectors.writeStream.foreachBatch(upsert_labels),
        warehouse,
        CURRENT_LABELS.name,
        every,
    )
