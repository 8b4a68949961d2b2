"""Latency and failure reports for the embedding and completion services."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.dates import utc_date
from topicloom.functions.vectors import is_valid_vector


def processing_delays(
    entries: DataFrame, vectors: DataFrame, completions: DataFrame, dims: int
) -> DataFrame:
    """Aggregate the latency to each entry's first valid vector or first answer, by UTC creation day and ``stage``.

    Entries with no result yet are counted as ``waiting``. Entries with a null ``created_at`` are excluded.
    """
    embedded = vectors.filter(is_valid_vector("embedding", dims)).select(
        "entry_id", "embedded_at"
    )
    answered = completions.filter("size(choices) > 0").select(
        "entry_id", "requested_at"
    )
    first_processed_times = (
        embedded.unionByName(answered, allowMissingColumns=True)
        .groupBy("entry_id")
        .agg(
            F.expr("min(embedded_at) AS embedded"),
            F.expr("min(requested_at) AS answered"),
        )
    )
    return (
        entries.filter("created_at IS NOT NULL")
        .join(first_processed_times, "entry_id", "left")
        .unpivot("created_at", ["embedded", "answered"], "stage", "done_at")
        .selectExpr(
            "*", "(unix_micros(done_at) - unix_micros(created_at)) / 1e6 AS seconds"
        )
        .groupBy(utc_date("created_at").alias("created_day"), "stage")
        .agg(
            F.expr("count(*) AS entry_count"),
            F.expr("count_if(done_at IS NULL) AS waiting"),
            F.expr("count_if(seconds <= 3600) AS within_an_hour"),
            F.expr("avg(seconds) AS mean_seconds"),
            F.expr("max(seconds) AS max_seconds"),
        )
    )


def failure_bursts(
    completions: DataFrame, gap_minutes: int = 60, min_calls: int = 2
) -> DataFrame:
    """Sessionize failed calls by status, starting a new burst after a gap longer than ``gap_minutes``.

    Calls are pre-aggregated per minute, so a long outage produces a few thousand rows regardless of call volume.
    """
    return (
        completions.filter("status != 'ok'")
        .groupBy(
            "status",
            F.expr(
                "timestamp_seconds(floor(unix_seconds(requested_at) / 60) * 60) AS minute"
            ),
        )
        .agg(F.expr("count(DISTINCT completion_id) AS calls"))
        .groupBy("status", F.session_window("minute", f"{gap_minutes} minutes"))
        .agg(
            *map(
                F.expr,
                (
                    "min(minute) AS first_minute",
                    "max(minute) AS last_minute",
                    "sum(calls) AS failed_calls",
                ),
            )
        )
        .filter(f"failed_calls >= {min_calls}")
        .drop("session_window")
    )
