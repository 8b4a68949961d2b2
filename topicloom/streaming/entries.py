"""Streaming jobs that classify and tag incoming entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicloom.functions.text import html_to_text
from topicloom.operators.taxonomy import Taxonomy
from topicloom.plans.classify import Classifier
from topicloom.plans.staged_titles import find_unstaged_titles
from topicloom.plans.tagging import (
    CLEAN_TITLES_JSON,
    LanguageModel,
    request_title_completions,
    is_staged,
    stage_answers,
)
from topicloom.schemas import GENERAL_STAGING, SCORED_STAGING
from topicloom.sources.folders import materialize_with_size_stats
from topicloom.sources.warehouse import Warehouse
from topicloom.streaming.runner import batch_run_id, start


def classify_stream(
    warehouse: Warehouse,
    entries: DataFrame,
    taxonomy: Taxonomy,
    classifier: Classifier,
    name: str = "classify",
    every: str | None = None,
) -> StreamingQuery:
    """Classify incoming entries into scored staging exactly once. ``taxonomy`` must come from the classifier."""
    warehouse.create(SCORED_STAGING)

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        classifier.stage(warehouse, batch_df, taxonomy, batch_run_id(name, batch_id))

    texts_df = entries.select("entry_id", "title", "content")
    return start(texts_df.writeStream.foreachBatch(stage_batch), warehouse, name, every)


def tag_new_titles_stream(
    warehouse: Warehouse,
    entries: DataFrame,
    model: LanguageModel,
    name: str = "tag",
    every: str | None = None,
) -> StreamingQuery:
    """Request tags for each incoming cleaned title not already staged by an earlier batch or another job.

    Deduplication relies only on the staging table, not on time or watermarks. A repeated title is sent to the model
    again only if its earlier requests failed, however late it arrives. Each micro-batch reads only the runs whose
    filters match at least one of its titles.
    """
    warehouse.create(GENERAL_STAGING)

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_id = batch_run_id(name, batch_id)
        if is_staged(warehouse, run_id):
            return
        cleaned_df = batch_df.select(
            html_to_text("title").alias("feed_title"), "entry_id"
        )
        titles_df = materialize_with_size_stats(
            cleaned_df.groupBy("feed_title").agg(F.expr("min(entry_id) AS entry_id"))
        )
        unstaged_df = find_unstaged_titles(warehouse, titles_df, model.name)
        answers = request_title_completions(
            warehouse, unstaged_df, model, run_id, CLEAN_TITLES_JSON
        )
        stage_answers(warehouse, answers, model.name, run_id, CLEAN_TITLES_JSON)

    return start(
        entries.select("entry_id", "title").writeStream.foreachBatch(stage_batch),
        warehouse,
        name,
        every,
    )
