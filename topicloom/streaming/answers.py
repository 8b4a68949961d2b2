"""Join streaming entries to the language model's answers. Either side may arrive first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicloom.functions.answers import first_choice, split_topics
from topicloom.operators.skew import find_hot_keys, salted_join
from topicloom.schemas import Table
from topicloom.session import checkpoint_and_clean_shuffles
from topicloom.sources.warehouse import Warehouse
from topicloom.streaming.runner import batch_run_id, start

MAX_ANSWER_DELAY_SECONDS = 24 * 3600

ANSWERED_ENTRIES = Table(
    "answered_entries",
    {
        "completion_id": "bigint",
        "entry_id": "bigint",
        "feed_title": "string",
        "free_topics": "array<string>",
        "requested_at": "timestamp",
    },
    "completion_id",
    ("run_id",),
)
_ARRIVALS = Table(
    "entry_and_answer_arrivals",
    {
        "entry_id": "bigint",
        "moment": "timestamp",
        "title": "string",
        "completion_id": "bigint",
        "choices": "array<string>",
        "week": "int",
    },
    partitions=("run_id",),
    split_by="week",
)


def join_answers_to_entries(
    entries: DataFrame, completions: DataFrame, hot_keys: Sequence[int] = ()
) -> DataFrame:
    """Join deduplicated answers to their entry's raw title, if requested within 24 hours after the entry's creation.

    Supports batch and streaming inputs. ``hot_keys`` holds the completions' skewed ``entry_id`` values, if known
    (see ``find_hot_keys``).
    """
    answers_df = (
        completions.filter("size(choices) > 0")
        .select(
            "completion_id",
            "entry_id",
            "requested_at",
            first_choice("choices").alias("answer"),
        )
        .dropDuplicates(["completion_id", "requested_at"])
    )
    titles_df = entries.selectExpr("entry_id", "title AS feed_title", "created_at")
    # Add two half days: Spark adds a full day in the session time zone, which is an hour off across DST changes.
    half_window = f"INTERVAL {MAX_ANSWER_DELAY_SECONDS // 2} SECONDS"
    within_window = f"requested_at >= created_at AND requested_at <= created_at + {half_window} + {half_window}"
    joined_df = salted_join(
        answers_df, titles_df, "entry_id", "inner", ["completion_id"], hot_keys
    ).filter(within_window)
    return joined_df.withColumn("free_topics", split_topics("answer")).select(
        *ANSWERED_ENTRIES.columns
    )


def pair_answers_stream(
    warehouse: Warehouse,
    entries: DataFrame,
    completions: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append each entry-answer pair to ``ANSWERED_ENTRIES`` exactly once, however late either side arrives.

    With unbounded lateness, a stream-stream join could never evict state, and it can't split a hot key. Incoming rows
    are instead stored in a table partitioned by week, and each micro-batch reads only the weeks within a day of its
    own rows. A very late row therefore triggers a scan of its own week, not of all the history since.
    """
    warehouse.create(ANSWERED_ENTRIES, _ARRIVALS)

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_id = batch_run_id(_ARRIVALS.name, batch_id)
        warehouse.append(_ARRIVALS, batch_df, run_id=run_id)
        new_arrivals_df = warehouse.read(_ARRIVALS, run_id=run_id)
        weeks_expr = f"explode(sequence({_week_bucket_sql(-MAX_ANSWER_DELAY_SECONDS)}, {_week_bucket_sql(MAX_ANSWER_DELAY_SECONDS)}))"
        weeks = [
            week
            for (week,) in new_arrivals_df.selectExpr(weeks_expr).distinct().collect()
        ]
        candidates_df = warehouse.read(_ARRIVALS).filter(F.col("week").isin(weeks))
        hot_keys = find_hot_keys(candidates_df, "entry_id")
        ids_df = new_arrivals_df.select("entry_id").distinct()
        affected_df = checkpoint_and_clean_shuffles(
            salted_join(
                candidates_df,
                ids_df,
                "entry_id",
                "left_semi",
                ["completion_id"],
                hot_keys,
            )
        )
        joined_df, existing_df = (
            join_answers_to_entries(
                df.filter("completion_id IS NULL").withColumnRenamed(
                    "moment", "created_at"
                ),
                df.withColumnRenamed("moment", "requested_at"),
                hot_keys,
            )
            for df in (affected_df, affected_df.filter(F.col("run_id") < run_id))
        )
        warehouse.append(
            ANSWERED_ENTRIES,
            joined_df.join(existing_df, "completion_id", "left_anti"),
            run_id=run_id,
        )

    titles_df = entries.selectExpr("entry_id", "created_at AS moment", "title")
    answers_df = completions.selectExpr(
        "entry_id",
        "requested_at AS moment",
        "completion_id",
        "slice(choices, 1, 1) AS choices",
    )
    arrivals_df = titles_df.unionByName(
        answers_df.filter("size(choices) > 0"), allowMissingColumns=True
    )
    with_week_df = arrivals_df.filter("moment IS NOT NULL").selectExpr(
        "*", f"{_week_bucket_sql()} AS week"
    )
    return start(
        with_week_df.writeStream.foreachBatch(join_batch),
        warehouse,
        _ARRIVALS.name,
        every,
    )


def _week_bucket_sql(offset_seconds: int = 0) -> str:
    return f"int(floor((unix_seconds(moment) + {offset_seconds}) / {7 * 24 * 3600}))"


def join_answers_watermarked_stream(
    warehouse: Warehouse,
    entries: DataFrame,
    completions: DataFrame,
    watermark_delay: str,
    every: str | None = None,
) -> StreamingQuery:
    """Like ``pair_answers_stream``, but use a stream-stream join with a ``watermark_delay`` such as ``'3 days'``."""
    warehouse.create(ANSWERED_ENTRIES)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The state store only commits if the batch is evaluated, so force that even if a replay skips the write.
        warehouse.append(
            ANSWERED_ENTRIES,
            checkpoint_and_clean_shuffles(batch_df),
            run_id=batch_run_id(ANSWERED_ENTRIES.name, batch_id),
        )

    joined_df = join_answers_to_entries(
        entries.withWatermark("created_at", watermark_delay),
        completions.withWatermark("requested_at", watermark_delay),
    )
    return start(
        joined_df.writeStream.foreachBatch(write_batch),
        warehouse,
        ANSWERED_ENTRIES.name,
        every,
    )
