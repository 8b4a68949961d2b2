"""Fault injection drill on real titles and storage, showing that a tagging job recovers from an outage and a crash."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.models.completers import UnreachableCompleter
from topicloom.operators.entries import distinct_titles
from topicloom.plans.tagging import (
    CLEAN_TITLES_JSON,
    LanguageModel,
    ServiceUnavailableError,
    request_title_completions,
    outcomes,
    tag_titles,
)
from topicloom.schemas import TITLE
from topicloom.sources.warehouse import Warehouse


def run_outage_drill(
    warehouse: Warehouse, entries: DataFrame, model: LanguageModel, run_id: str
) -> DataFrame:
    """Attempt a run three times: with the service down, with a simulated crash before staging, and to completion.

    Each restart opens the warehouse location under a new namespace, so it relies only on persisted state. Returns
    each cleaned title's stored ``attempts`` and staged ``free_topics`` (null if the title failed permanently).
    """

    def reopen_warehouse(restart_number: int) -> Warehouse:
        return Warehouse(
            warehouse.spark,
            f"{warehouse.namespace}_restart_{restart_number}",
            warehouse.location,
        )

    with suppress(ServiceUnavailableError):
        tag_titles(
            warehouse,
            entries,
            replace(model, client=UnreachableCompleter()),
            run_id,
            CLEAN_TITLES_JSON,
        )
    interrupted_warehouse = reopen_warehouse(1)
    final_warehouse = reopen_warehouse(2)
    request_title_completions(
        interrupted_warehouse,
        distinct_titles(entries, cleaned=True),
        model,
        run_id,
        CLEAN_TITLES_JSON,
    )
    staged = tag_titles(final_warehouse, entries, model, run_id, CLEAN_TITLES_JSON)
    topics = (
        F.col(TITLE.labels)
        if final_warehouse.typed_lists
        else F.from_json(TITLE.labels, "array<string>")
    )
    attempts = outcomes(final_warehouse, run_id).select("feed_title", "attempts")
    return attempts.join(
        staged.select("feed_title", topics.alias("free_topics")), "feed_title", "left"
    )
