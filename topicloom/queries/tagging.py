"""Queries for each variant of LLM title tagging, and reports on the model's completions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.answers import answer_topics
from topicloom.models.completers import Completer, EchoCompleter, FlakyCompleter, Prompt
from topicloom.models.configured import (
    ModelNotConfiguredError,
    get_configured_completer,
)
from topicloom.operators.completion import CallPolicy, explode_answer_topics
from topicloom.operators.entries import distinct_titles
from topicloom.operators.pacing import MINUTE, Clock, RateLimits, SimulatedClock
from topicloom.plans import exports
from topicloom.plans.end_to_end import tag_into_vault
from topicloom.plans.outage_drill import run_outage_drill
from topicloom.plans.staged_titles import staged_rows
from topicloom.plans.tagging import (
    CLEAN_TITLES_COMMA_TEXT,
    CLEAN_TITLES_JSON,
    ECHO_MODEL,
    RAW_TITLES_JSON,
    LanguageModel,
    RecordedCompletions,
    TagFormat,
    outcomes,
    resume_tagging,
    read_retry_list,
    tag_titles,
)
from topicloom.queries.inputs import FIRST_RUN, compute_recorded_labels
from topicloom.reports import answers, operations, topic_graph
from topicloom.reports.views import GENERAL_VIEW
from topicloom.schemas import (
    COMPLETIONS,
    ENTRIES,
    GENERAL_ROWS,
    GENERAL_STAGING,
    TITLE,
    TOPICS,
)
from topicloom.sources.folders import scratch_folder, materialize_with_size_stats
from topicloom.sources.tables import read_table
from topicloom.sources.warehouse import scratch_warehouse

logger = logging.getLogger(__name__)

STAND_IN_MODEL = LanguageModel(EchoCompleter())


def _read_recorded_completions(
    spark: SparkSession, data_dir: str
) -> RecordedCompletions:
    return RecordedCompletions(read_table(spark, data_dir, COMPLETIONS))


def _run_title_tagging(
    spark: SparkSession,
    data_dir: str,
    model: LanguageModel | RecordedCompletions,
    form: TagFormat,
    newest: int | None = None,
) -> DataFrame:
    """Tag titles and return the union of the staged rows and the retry list, whose rows have null topics."""
    warehouse = scratch_warehouse(spark, "tag")
    staged = tag_titles(
        warehouse, read_table(spark, data_dir, ENTRIES), model, FIRST_RUN, form, newest
    )
    topics = (
        F.from_json(TITLE.labels, "array<string>").alias(TITLE.labels)
        if form.parse_answers
        else TITLE.labels
    )
    retry_titles = read_retry_list(warehouse, FIRST_RUN).select(
        "feed_title", "entry_id", F.lit(model.name), F.lit(None)
    )
    return staged.select("feed_title", "entry_id", "model_name", topics).union(
        retry_titles
    )


def tag_titles_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each distinct raw title from its oldest entry's recorded completion, staging the topics as JSON."""
    return _run_title_tagging(
        spark, data_dir, _read_recorded_completions(spark, data_dir), RAW_TITLES_JSON
    )


def tag_titles_comma_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each distinct cleaned title with its oldest entry's recorded completion as raw comma-separated text."""
    return _run_title_tagging(
        spark,
        data_dir,
        _read_recorded_completions(spark, data_dir),
        CLEAN_TITLES_COMMA_TEXT,
    )


def tag_titles_live_model(
    spark: SparkSession, data_dir: str, model: LanguageModel | None = None
) -> DataFrame:
    """Tag every distinct title with a hosted model, passed as ``model`` or set in the session config.

    If neither is set, log a warning, fall back to the echo model and stage the rows under its name.
    """
    try:
        model = model or LanguageModel.hosted(get_configured_completer(spark))
    except ModelNotConfiguredError as exc:
        logger.warning("%s, so an echo stands in for a hosted model.", exc)
        model = ECHO_MODEL
    return _run_title_tagging(spark, data_dir, model, RAW_TITLES_JSON)


def classify_by_llm(
    spark: SparkSession,
    data_dir: str,
    model: LanguageModel = ECHO_MODEL,
    newest: int = 50,
) -> DataFrame:
    """Tag only the distinct titles of the latest entries, staging the topics as JSON. Used for small recurring runs."""
    return _run_title_tagging(spark, data_dir, model, RAW_TITLES_JSON, newest)


def export_title_topic_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the recorded completions as comma-separated text and export a title-to-topics mapping as JSON Lines."""
    entries = read_table(spark, data_dir, ENTRIES)
    model = _read_recorded_completions(spark, data_dir)
    staged = tag_titles(
        scratch_warehouse(spark, "tag"),
        entries,
        model,
        FIRST_RUN,
        CLEAN_TITLES_COMMA_TEXT,
    )
    return exports.export_title_topics(staged, scratch_folder(spark, "title_topics"))


def titles_to_general_report(
    spark: SparkSession, data_dir: str, model: LanguageModel = STAND_IN_MODEL
) -> DataFrame:
    """Run the full LLM pipeline in a new warehouse: titles, prompts, calls, staging, vault and the general view."""
    warehouse = scratch_warehouse(spark, "general_path")
    tag_into_vault(warehouse, read_table(spark, data_dir, ENTRIES), model, FIRST_RUN)
    report = spark.table(warehouse.name(GENERAL_VIEW))
    return report.withColumn(
        "classification", F.from_json("classification", "array<string>")
    )


def resume_title_tagging(
    spark: SparkSession, data_dir: str, model: LanguageModel = STAND_IN_MODEL
) -> DataFrame:
    """Resume an interrupted tagging run: reuse recorded completions and call the model only for remaining titles."""
    entries = read_table(spark, data_dir, ENTRIES)
    completions = read_table(spark, data_dir, COMPLETIONS)
    titles = resume_tagging(
        scratch_warehouse(spark, "resume_tagging"),
        entries,
        completions,
        model,
        FIRST_RUN,
    )
    topics = F.when(F.isnotnull("choices"), answer_topics("choices"))
    return titles.select(
        "feed_title", "origin", "completion_id", topics.alias("free_topics")
    )


def survive_model_outage(
    spark: SparkSession,
    data_dir: str,
    client: Completer | None = None,
    attempts: int = 3,
) -> DataFrame:
    """Recover a tagging run from an outage and a crash, and return each title's attempt count and staged topics.

    Without a ``client``, use a stub that fails for some titles and simulate the retry delays.
    """
    policy = (
        CallPolicy(attempts=attempts)
        if client
        else CallPolicy(attempts=attempts, clock=SimulatedClock())
    )
    model = LanguageModel(client or FlakyCompleter(), policy=policy)
    return run_outage_drill(
        scratch_warehouse(spark, "outage"),
        read_table(spark, data_dir, ENTRIES),
        model,
        FIRST_RUN,
    )


def pace_model_calls(
    spark: SparkSession,
    data_dir: str,
    limits: RateLimits = RateLimits(requests=200, tokens=210_000),
    clock: Clock | None = None,
    client: Completer = EchoCompleter(),
    prompt: Prompt = Prompt(),
) -> DataFrame:
    """Tag every cleaned title under per-minute rate limits, and return the minute in which each request was sent.

    Uses a simulated clock by default. A title that is too large to send has a null ``send_minute`` and is added to the
    retry list.
    """
    warehouse = scratch_warehouse(spark, "paced")
    clock = clock or SimulatedClock()
    model = LanguageModel(
        client, prompt=prompt, policy=CallPolicy(limits=limits, clock=clock)
    )
    start_time = clock.now()
    tag_titles(
        warehouse,
        read_table(spark, data_dir, ENTRIES),
        model,
        FIRST_RUN,
        CLEAN_TITLES_JSON,
    )
    send_minute = F.floor((F.array_min("calls.at") - start_time) / MINUTE)
    return outcomes(warehouse, FIRST_RUN).select(
        "feed_title", "reserved_tokens", send_minute.alias("send_minute")
    )


def look_up_staged_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned title's staged row count and latest staging date, using the monthly runs' Bloom filters."""
    warehouse = scratch_warehouse(spark, "staged_titles")
    warehouse.create(GENERAL_STAGING)
    staged = read_table(spark, data_dir, GENERAL_ROWS).selectExpr(
        "*", "NULL AS entry_id", "left(created_at, 7) month"
    )
    for (month,) in staged.select("month").distinct().collect():
        warehouse.append(
            GENERAL_STAGING, staged.filter(F.col("month") == month), run_id=month
        )
    titles = materialize_with_size_stats(
        distinct_titles(read_table(spark, data_dir, ENTRIES), cleaned=True).drop(
            "entry_id"
        )
    )
    rows_by_title = staged_rows(warehouse, titles).groupBy("feed_title")
    title_stats = rows_by_title.agg(
        F.count("*").alias("staged_rows"), F.max("created_at").alias("last_staged_on")
    )
    return titles.join(title_stats, "feed_title", "left").fillna(0)


def build_backlog_prompts(
    spark: SparkSession, data_dir: str, prompt: Prompt = Prompt()
) -> DataFrame:
    """Export a model request for each title that no earlier run has tagged."""
    titles = exports.find_backlog_titles(
        read_table(spark, data_dir, ENTRIES), read_table(spark, data_dir, GENERAL_ROWS)
    )
    return exports.export_requests(titles, scratch_folder(spark, "requests"), prompt)


def parse_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the recorded completions into one row per topic."""
    return explode_answer_topics(read_table(spark, data_dir, COMPLETIONS))


def completion_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of calls, failures, tokens and redundant calls for titles that already had a completion."""
    return answers.completion_usage(
        read_table(spark, data_dir, COMPLETIONS), read_table(spark, data_dir, ENTRIES)
    )


def completion_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time windows in which calls repeatedly failed with the same status, such as a rate limit error."""
    return operations.failure_bursts(read_table(spark, data_dir, COMPLETIONS))


def answer_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between each title's sampled completions, to show whether one call is enough."""
    return answers.answer_stability(
        read_table(spark, data_dir, COMPLETIONS), read_table(spark, data_dir, ENTRIES)
    )


def taxonomy_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find free-form topics that recur in completions but are missing from the taxonomy."""
    return answers.taxonomy_candidates(
        *(
            read_table(spark, data_dir, table)
            for table in (COMPLETIONS, ENTRIES, TOPICS)
        )
    )


def map_free_topics_to_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each free-form topic to its most common taxonomy label, linking the two classification pipelines."""
    return answers.map_free_topics_to_labels(
        read_table(spark, data_dir, COMPLETIONS),
        compute_recorded_labels(spark, data_dir),
    )


def approx_frequent_free_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find free-form topics that appear in at least 0.5% of completions, using bounded memory."""
    return answers.frequent_free_topics(read_table(spark, data_dir, COMPLETIONS))


def free_topic_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each free-form topic's PageRank in the co-occurrence graph, to identify broad themes."""
    return topic_graph.free_topic_centrality(read_table(spark, data_dir, COMPLETIONS))


def attach_free_topics_to_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each free-form topic's nearest taxonomy label in the co-occurrence graph."""
    return topic_graph.attach_to_taxonomy(
        read_table(spark, data_dir, COMPLETIONS), read_table(spark, data_dir, TOPICS)
    )
