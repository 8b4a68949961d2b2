"""Embedding-based classification of HTML entries into the scored staging table."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.lists import FLAT_PLACEHOLDER, JSON_PLACEHOLDER, to_flat
from topicloom.models.embedders import Embedder
from topicloom.operators.cosine import ScoreBand
from topicloom.operators.entries import (
    clean_entries,
    model_texts,
    get_latest_entries,
    filter_by_entries,
    stored_texts,
)
from topicloom.operators.matching import score_columns
from topicloom.operators.skew import ensure_min_partitions
from topicloom.operators.taxonomy import Taxonomy
from topicloom.schemas import ENTRY_TEXTS, LIST_TYPES, SCORED_STAGING, TITLE, VARIANTS
from topicloom.sources.tables import conform_to_schema
from topicloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RecordedVectors:
    """Precomputed embeddings in the ``entry_vectors`` schema, used instead of calling the model."""

    vectors: DataFrame
    dims: int
    name: str


@dataclass(frozen=True)
class ListFormat:
    """Serialization format for staged list columns, with an optional placeholder for entries without content."""

    flat: bool = False
    placeholder: str | None = None


JSON_LISTS = ListFormat()
JSON_LISTS_WITH_PLACEHOLDER = ListFormat(placeholder=JSON_PLACEHOLDER)
FLAT_LISTS = ListFormat(flat=True, placeholder=FLAT_PLACEHOLDER)


@dataclass(frozen=True)
class Classifier:
    """An embedding classifier configured with a model, a list serialization format and a score band width."""

    model: Embedder | RecordedVectors
    lists: ListFormat = JSON_LISTS
    percent: float = 10

    def taxonomy(self, topics: DataFrame) -> Taxonomy:
        """Build a taxonomy in the model's vector space. Raises if no topic can be scored.

        Only the ``topic`` column is required. If ``topic_id`` is missing, a hash of the topic breaks score ties.
        """
        if "topic_id" not in topics.columns:
            topics = topics.withColumn("topic_id", F.xxhash64("topic"))
        if isinstance(self.model, RecordedVectors):
            return Taxonomy.from_topics(topics, self.model.dims).require_topics()
        return Taxonomy.embedded(topics, self.model).require_topics()

    def limited_to(self, entries: DataFrame) -> Classifier:
        """Return a classifier with any recorded vectors filtered to a small set of entries, to avoid scoring the rest."""
        if isinstance(self.model, RecordedVectors):
            return replace(
                self,
                model=replace(
                    self.model, vectors=filter_by_entries(self.model.vectors, entries)
                ),
            )
        return self

    def predict(self, entries: DataFrame, taxonomy: Taxonomy) -> DataFrame:
        """Return one row per entry with its three texts, ``model_name``, and label and score arrays for each text."""
        band = ScoreBand(self.percent)
        if isinstance(self.model, RecordedVectors):
            vector_scores = match_latest_vectors(self.model.vectors, taxonomy, band)
            matched = clean_entries(entries).join(vector_scores, "entry_id", "left")
        else:
            text_columns = {
                f"{content_type}_scores": text
                for content_type, text in model_texts().items()
            }
            matched = score_columns(
                clean_entries(entries), text_columns, taxonomy, band, self.model
            )

        list_columns = []
        for variant in VARIANTS:
            has_text = "true" if variant is TITLE else "feed_content != ''"
            for name, field in ((variant.labels, "label"), (variant.scores, "score")):
                values_expr = f"if({has_text}, {variant.content_type}_scores.matches.{field}, NULL)"
                list_columns.append(F.expr(f"ifnull({values_expr}, array()) AS {name}"))
        text_columns = [
            text.alias(content_type) for content_type, text in stored_texts().items()
        ]
        return matched.select(
            "entry_id",
            *text_columns,
            F.lit(self.model.name).alias("model_name"),
            *list_columns,
        )

    def stage(
        self, warehouse: Warehouse, entries: DataFrame, taxonomy: Taxonomy, run_id: str
    ) -> None:
        """Append the predictions for ``entries`` to scored staging under ``run_id``."""
        if not isinstance(self.model, RecordedVectors):
            entries = ensure_min_partitions(entries)
        predictions = self.predict(entries, taxonomy).withColumn(
            "created_at", F.current_date()
        )
        warehouse.append(
            SCORED_STAGING,
            (
                predictions
                if warehouse.typed_lists
                else serialize_lists(predictions, self.lists)
            ),
            run_id=run_id,
        )


def match_latest_vectors(
    vectors: DataFrame, taxonomy: Taxonomy, band: ScoreBand
) -> DataFrame:
    """Return one row per entry, with the scores of each content type's highest ``vector_id`` in ``<type>_scores``.

    Vectors are scored before the aggregation, so only the small match lists are shuffled.
    """
    scored = score_columns(vectors, {"scores": F.expr("embedding")}, taxonomy, band)
    return scored.groupBy("entry_id").agg(
        *(
            F.expr(
                f"max_by(scores, if(content_type = '{content_type}', vector_id, NULL)) AS {content_type}_scores"
            )
            for content_type, _, _ in VARIANTS
        )
    )


def serialize_lists(predictions: DataFrame, list_format: ListFormat) -> DataFrame:
    """Serialize the six list columns from ``Classifier.predict`` to strings."""
    serialized: dict[str, Column] = {}
    for name in LIST_TYPES:
        serialized[name] = to_flat(F.col(name)) if list_format.flat else F.to_json(name)
        if list_format.placeholder is not None and name not in (
            TITLE.labels,
            TITLE.scores,
        ):
            serialized[name] = F.when(
                F.expr("feed_content = ''"), list_format.placeholder
            ).otherwise(serialized[name])
    return predictions.withColumns(serialized)


def with_typed_lists(staged: DataFrame) -> DataFrame:
    """Parse list columns staged as ``JSON_LISTS`` into arrays, reversing ``serialize_lists``."""
    return staged.withColumns(
        {name: F.from_json(name, list_type) for name, list_type in LIST_TYPES.items()}
    )


def explode_staged_labels(staged: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode rows staged as ``JSON_LISTS`` to one row per entry, content type and label, keeping ``extra_columns``."""
    stack_args = ", ".join(
        f"'{content_type}', {labels}, {scores}"
        for content_type, labels, scores in VARIANTS
    )
    return (
        with_typed_lists(staged)
        .selectExpr(
            "entry_id",
            *extra_columns,
            f"stack({len(VARIANTS)}, {stack_args}) AS (content_type, labels, scores)",
        )
        .selectExpr("*", "posexplode(labels) AS (place, label)")
        .selectExpr(
            "entry_id",
            "content_type",
            "label",
            "place + 1 AS rank",
            "scores[place] AS score",
            *extra_columns,
        )
    )


def classify_entries(
    warehouse: Warehouse,
    entries: DataFrame,
    topics: DataFrame,
    classifier: Classifier,
    run_id: str,
    newest: int | None = None,
) -> DataFrame:
    """Classify all entries, or only the ``newest`` N, into scored staging and return the run's staged rows.

    Idempotent per ``run_id``: a retry adds no rows and makes no model calls. A new ``run_id`` appends again.
    """
    warehouse.create(SCORED_STAGING)
    if not warehouse.holds(SCORED_STAGING, run_id=run_id):
        taxonomy = classifier.taxonomy(topics)
        selected = get_latest_entries(entries, newest)
        (classifier if newest is None else classifier.limited_to(selected)).stage(
            warehouse, selected, taxonomy, run_id
        )
    return warehouse.read(SCORED_STAGING, run_id=run_id)


def find_unstaged_entries(
    warehouse: Warehouse, entries: DataFrame, model_name: str
) -> DataFrame:
    """Return entries with no staged rows for the model, including late-arriving ones. Only ids are compared."""
    warehouse.repair(SCORED_STAGING)
    staged_ids = (
        warehouse.read(SCORED_STAGING)
        .filter(F.col("model_name") == model_name)
        .select("entry_id")
    )
    return filter_by_entries(
        entries, entries.select("entry_id").join(staged_ids, "entry_id", "left_anti")
    )


def classify_catalog_tables(
    spark: SparkSession,
    entries_table: str,
    topics_table: str,
    namespace: str,
    classifier: Classifier,
    run_id: str,
) -> DataFrame:
    """Run the scheduled job that classifies a catalog table's unstaged entries against the current taxonomy table.

    Returns the rows that the run added to scored staging in ``namespace``.
    """
    for table in (entries_table, topics_table):
        spark.catalog.refreshTable(table)
    taxonomy = classifier.taxonomy(spark.table(topics_table))
    warehouse = Warehouse(spark, namespace)
    entries = conform_to_schema(
        spark.table(entries_table), ENTRY_TEXTS.only("entry_id", "title", "content")
    )
    unstaged = find_unstaged_entries(warehouse, entries, classifier.model.name)
    classifier.limited_to(unstaged).stage(warehouse, unstaged, taxonomy, run_id)
    return warehouse.read(SCORED_STAGING, run_id=run_id)
