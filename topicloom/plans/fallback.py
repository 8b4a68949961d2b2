"""Classify titles against the taxonomy, falling back to free topics when there is no good match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.answers import answer_topics
from topicloom.operators.completion import get_latest_answers
from topicloom.operators.cosine import ScoreBand
from topicloom.operators.entries import distinct_titles
from topicloom.operators.matching import score_vectors
from topicloom.operators.taxonomy import Taxonomy
from topicloom.plans.exports import export_requests
from topicloom.schemas import TITLE, Table
from topicloom.sources.folders import Folder
from topicloom.sources.warehouse import Warehouse

ROUTED_TOPICS = Table(
    "routed_topics",
    {
        "entry_id": "bigint",
        "route": "string",
        "best_score": "double",
        "labels": "array<string>",
    },
    "entry_id",
    ("run_id",),
)


def classify_with_fallback(
    warehouse: Warehouse,
    entries: DataFrame,
    vectors: DataFrame,
    completions: DataFrame,
    taxonomy: Taxonomy,
    run_id: str,
    cut_off: float = 0.5,
    percent: float = 10,
) -> DataFrame:
    """Write each entry's ``labels`` and the ``route`` that produced them, and return the run's rows.

    The route is ``taxonomy`` if the latest valid title vector scores at least ``cut_off`` against any topic. Otherwise
    it is ``general`` if the entry has a language model answer, or ``pending`` if not. Only pending titles need a model
    call; their requests are exported to the folder from ``get_pending_requests_folder``. Idempotent per ``run_id``.
    """
    warehouse.create(ROUTED_TOPICS)
    title_vectors = vectors.filter(f"content_type = '{TITLE.content_type}'").select(
        "entry_id", "vector_id", "embedding"
    )
    latest_match = F.expr(
        "max_by(struct(max_score AS best_score, matches.label AS labels), vector_id) AS fit"
    )
    matches = (
        score_vectors(title_vectors, taxonomy, ScoreBand(percent))
        .groupBy("entry_id")
        .agg(latest_match)
    )
    meets_threshold = F.col("fit.best_score") >= cut_off
    is_answered = F.isnotnull("choices")
    routed = (
        entries.join(matches, "entry_id", "left")
        .join(get_latest_answers(completions), "entry_id", "left")
        .select(
            "entry_id",
            F.when(meets_threshold, "taxonomy")
            .when(is_answered, "general")
            .otherwise("pending")
            .alias("route"),
            "fit.best_score",
            F.when(meets_threshold, F.col("fit.labels"))
            .when(is_answered, answer_topics("choices"))
            .alias("labels"),
        )
    )
    warehouse.append(ROUTED_TOPICS, routed, run_id=run_id)
    stored = warehouse.read(ROUTED_TOPICS, run_id=run_id)
    requests_folder = get_pending_requests_folder(warehouse, run_id)
    if requests_folder.current() is None:
        pending = entries.join(
            stored.filter("route = 'pending'"), "entry_id", "left_semi"
        )
        export_requests(distinct_titles(pending, cleaned=True), requests_folder)
    return stored.drop("run_id")


def get_pending_requests_folder(warehouse: Warehouse, run_id: str) -> Folder:
    """Return the folder that holds a run's pending language model requests as JSON Lines."""
    return warehouse.folder / "requests" / run_id
