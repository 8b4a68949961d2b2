"""End-to-end classification and tagging pipelines. Restarting with the same ``run_id`` skips completed stages."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from topicloom.operators.facts import GENERAL_ROUTE, SCORED_ROUTE, Route
from topicloom.plans.classify import Classifier, classify_entries
from topicloom.plans.install import ensure_vault
from topicloom.plans.registry import ensure_registered
from topicloom.plans.tagging import (
    RAW_TITLES_JSON,
    LanguageModel,
    RecordedCompletions,
    TagFormat,
    tag_titles,
)
from topicloom.plans.vault_load import VaultLoad
from topicloom.schemas import STAGING_TABLES
from topicloom.session import run_concurrently
from topicloom.sources.warehouse import Warehouse


def classify_into_vault(
    warehouse: Warehouse,
    entries: DataFrame,
    topics: DataFrame,
    classifier: Classifier,
    run_id: str,
    newest: int | None = None,
) -> None:
    """Create missing tables and views, register the model, classify into scored staging and load the run into the vault."""
    stage_fn = partial(
        classify_entries, warehouse, entries, topics, classifier, run_id, newest
    )
    _stage_and_load(warehouse, stage_fn, classifier.model.name, SCORED_ROUTE, run_id)


def tag_into_vault(
    warehouse: Warehouse,
    entries: DataFrame,
    model: LanguageModel | RecordedCompletions,
    run_id: str,
    tag_format: TagFormat = RAW_TITLES_JSON,
    newest: int | None = None,
) -> None:
    """Create missing tables and views, register the model, tag titles into general staging and load the run into the vault."""
    stage_fn = partial(
        tag_titles, warehouse, entries, model, run_id, tag_format, newest
    )
    _stage_and_load(warehouse, stage_fn, model.name, GENERAL_ROUTE, run_id)


def _stage_and_load(
    warehouse: Warehouse,
    stage_fn: Callable[[], DataFrame],
    model_name: str,
    route: Route,
    run_id: str,
) -> None:
    def prepare_vault() -> None:
        ensure_vault(warehouse)
        ensure_registered(warehouse, model_name)

    warehouse.create(*STAGING_TABLES)
    staged, _ = run_concurrently(warehouse.spark, stage_fn, prepare_vault)
    VaultLoad(warehouse, route, run_id).run(staged)
