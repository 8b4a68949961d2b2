"""Reports on LLM calls and the free-text topics in their answers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.answers import first_choice, free_topics
from topicloom.functions.dates import utc_date
from topicloom.functions.text import strip_white_space, topic_label
from topicloom.operators.completion import parse_free_topic_lists
from topicloom.operators.skew import find_hot_keys, salted_join
from topicloom.session import checkpoint_and_clean_shuffles


def normalize_taxonomy_labels(topics: DataFrame) -> DataFrame:
    """Return the taxonomy labels as ``free_topic``, trimmed and lowercased to match topics parsed from answers."""
    return topics.select(
        F.lower(strip_white_space(topic_label("topic"))).alias("free_topic")
    )


def _mentions(completions: DataFrame) -> DataFrame:
    return completions.withColumn(
        "free_topic", F.explode(free_topics(first_choice("choices")))
    )


def completion_usage(completions: DataFrame, entries: DataFrame) -> DataFrame:
    """Count calls, failures, tokens and redundant calls (title already answered) per UTC day."""
    calls = (
        completions.withColumn("request_day", utc_date("requested_at"))
        .selectExpr(
            "completion_id",
            "entry_id",
            "request_day",
            "status = 'ok' AS ok",
            "token_usage.*",
        )
        .distinct()
    )
    titles = entries.select("entry_id", "title")
    calls = checkpoint_and_clean_shuffles(
        salted_join(
            calls, titles, "entry_id", "left", ["completion_id"], hot=completions
        )
    )
    first_answers = (
        calls.filter("ok")
        .groupBy("title")
        .agg(F.expr("min(completion_id) AS first_answer"))
    )
    return (
        salted_join(calls, first_answers, "title", "left", ["completion_id"])
        .groupBy("request_day")
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("count_if(NOT ok) AS failed_calls"),
            F.expr("sum(ifnull(prompt_tokens, 0)) AS prompt_tokens"),
            F.expr("sum(ifnull(completion_tokens, 0)) AS completion_tokens"),
            F.expr("count_if(completion_id > first_answer) AS redundant_calls"),
        )
    )


def answer_stability(completions: DataFrame, entries: DataFrame) -> DataFrame:
    """Measure agreement between answers for each raw title with more than one non-empty topic list.

    ``agreement`` is the probability that a topic in one answer also appears in another. It is computed from per-topic
    answer counts, which avoids pairwise comparisons.
    """
    topic_lists = parse_free_topic_lists(
        completions.withColumn("call", F.col("completion_id")), "entry_id", "call"
    )
    titles = entries.select("entry_id", "title").filter("title IS NOT NULL")
    return (
        salted_join(topic_lists, titles, "entry_id", "inner", ["call"], hot=completions)
        .selectExpr("title", "posexplode(topics) AS (place, free_topic)")
        .groupBy("title", "free_topic")
        .agg(
            F.expr("count(*) AS listed"), F.expr("count_if(place = 0) AS listed_first")
        )
        .groupBy("title")
        .agg(
            F.expr("sum(listed_first) AS answers"),
            F.expr("count(*) AS distinct_topics"),
            F.expr(
                "try_divide(sum(listed * (listed - 1D)) / sum(listed), sum(listed_first) - 1) AS agreement"
            ),
        )
        .filter("answers > 1")
    )


def taxonomy_candidates(
    completions: DataFrame, entries: DataFrame, topics: DataFrame, min_entries: int = 3
) -> DataFrame:
    """Return free topics that are missing from the taxonomy and assigned to at least ``min_entries`` entries.

    Each row includes the topic's entry count, feed count and first-seen timestamp.
    """
    entry_feeds = entries.select("entry_id", "feed_id")
    return (
        _mentions(
            salted_join(
                completions, entry_feeds, "entry_id", "inner", ["completion_id"]
            )
        )
        .groupBy("free_topic", "entry_id", "feed_id")
        .agg(F.expr("min(requested_at) AS first_seen"))
        .groupBy("free_topic")
        .agg(
            F.expr("count(*) AS entry_count"),
            F.expr("count(DISTINCT feed_id) AS feed_count"),
            F.expr("min(first_seen) AS first_seen"),
        )
        .filter(f"entry_count >= {min_entries}")
        .join(normalize_taxonomy_labels(topics), "free_topic", "left_anti")
    )


def map_free_topics_to_labels(
    completions: DataFrame, labelled_entries: DataFrame, min_entries: int = 2
) -> DataFrame:
    """Map each free topic to the most common label among its entries, with the ``share`` that have that label.

    ``labelled_entries`` has the ``entry_id`` and ``labels`` columns returned by ``entry_labels``.
    """
    mentions = _mentions(completions).select("entry_id", "free_topic").distinct()
    return (
        salted_join(
            mentions,
            labelled_entries,
            "entry_id",
            "left",
            ["free_topic"],
            find_hot_keys(completions, "entry_id"),
        )
        # Append a null label to every entry to compute each free topic's total in the same pass.
        .selectExpr(
            "free_topic",
            "explode(array_append(ifnull(labels, array()), NULL)) AS label",
        )
        .groupBy("free_topic", "label")
        .count()
        .filter(f"count >= {min_entries}")
        .groupBy("free_topic")
        .agg(
            F.expr(
                "min_by(label, (-count, label)) FILTER (WHERE label IS NOT NULL) AS label"
            ),
            F.expr("max(count) FILTER (WHERE label IS NOT NULL) AS shared_entries"),
            F.expr("max(count) AS all_entries"),
        )
        .filter("label IS NOT NULL")
        .selectExpr(
            "free_topic",
            "label",
            "shared_entries",
            "shared_entries / all_entries AS share",
        )
    )


def frequent_free_topics(
    completions: DataFrame, support: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find free topics with a frequency of at least ``support``, using bounded memory.

    ``support`` and ``error`` are fractions of the answers that contain topics. There are no false negatives, no topic
    below ``support - error`` is returned, and ``estimated_count`` undercounts by at most ``error`` of those answers.
    Each task runs lossy counting (Manku and Motwani, 2002) to avoid shuffling rare topics.
    """
    if not 0 < error < support:
        raise ValueError("error must lie between 0 and support.")

    def compute_lossy_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # ``credit`` increases by 1 per answer containing the topic and decreases by ``error`` per answer with any
        # topics. A topic is pruned once its credit is no longer positive.
        counters = pa.schema(
            {"topic": pa.string(), "seen": pa.int64(), "credit": pa.float64()}
        ).empty_table()
        total_answers = 0
        for batch in batches:
            answer_count = pc.sum(
                pc.greater(pc.list_value_length(batch[0]), 0), min_count=0
            ).as_py()
            topics, batch_counts = pc.list_flatten(batch[0]).value_counts().flatten()
            combined = pa.concat_tables(
                [
                    counters,
                    pa.table(
                        [topics, batch_counts, batch_counts], schema=counters.schema
                    ),
                ]
            )
            sums = combined.group_by("topic", use_threads=False).aggregate(
                [("seen", "sum"), ("credit", "sum")]
            )
            credit = pc.subtract(sums["credit_sum"], error * answer_count)
            counters = pa.table(
                [sums["topic"], sums["seen_sum"], credit], schema=counters.schema
            )
            counters = counters.filter(pc.greater(credit, 0))
            total_answers += answer_count
        yield from counters.select(["topic", "seen"]).to_batches()
        yield pa.record_batch(
            {"topic": pa.nulls(1, pa.string()), "seen": [total_answers]}
        )

    counts = checkpoint_and_clean_shuffles(
        parse_free_topic_lists(completions)
        .mapInArrow(compute_lossy_counts, "topic string, seen bigint")
        .groupBy(F.expr("topic AS free_topic"))
        .agg(F.expr("sum(seen) AS estimated_count"))
    )
    total_answers = (
        counts.filter("free_topic IS NULL").select("estimated_count").scalar()
    )
    return counts.filter("free_topic IS NOT NULL").filter(
        F.col("estimated_count") >= total_answers * (support - error)
    )
