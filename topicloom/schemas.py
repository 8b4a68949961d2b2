"""Schema definitions for the input and warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple


class Variant(NamedTuple):
    """One of an entry's three text variants: its content type (also its column name), label column and score column."""

    content_type: str
    labels: str
    scores: str


TITLE = Variant("feed_title", "related_topic_with_title", "prediction_score_title")
CONTENT = Variant(
    "feed_content", "related_topic_with_content", "prediction_score_content"
)
COMBINED = Variant(
    "feed_title_and_content",
    "related_topic_with_title_and_content",
    "prediction_score_title_content",
)
VARIANTS = (TITLE, CONTENT, COMBINED)

LIST_TYPES = {
    name: list_type
    for variant in VARIANTS
    for name, list_type in (
        (variant.labels, "array<string>"),
        (variant.scores, "array<double>"),
    )
}

# Provenance of vault rows: matched against the taxonomy, or generated as free topics by a language model.
TAXONOMY = "taxonomy"
GENERAL = "general"


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their SQL types, primary key and partition columns.

    ``partitions`` are static partition columns whose values the writer supplies. Rows are further partitioned by the
    integer column ``split_by``, if set. ``joined_on`` is the bucketing column in a bucketed warehouse.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    partitions: tuple[str, ...] = ()
    split_by: str | None = None
    joined_on: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def file_name(self) -> str:
        """The table's file or directory name within an input directory."""
        return f"{self.name}.parquet"

    def only(self, *names: str) -> Table:
        return replace(self, columns={name: self.columns[name] for name in names})

    def with_columns(self, **columns: str) -> Table:
        return replace(self, columns={**self.columns, **columns})

    def with_typed_lists(self) -> Table:
        """Return a copy with the staged label and score columns typed as arrays instead of strings."""
        return self.with_columns(
            **{name: LIST_TYPES[name] for name in self.columns if name in LIST_TYPES}
        )


def _texts(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


AUDIT_COLUMNS = {
    "created_at": "timestamp",
    "created_by": "string",
    "provenance": "string",
}


def _build_audited_table(name: str, key: str, *string_columns: str) -> Table:
    return Table(name, {**_texts(key, *string_columns), **AUDIT_COLUMNS}, key)


def _with_load_partitions(table: Table, join_key: str | None = None) -> Table:
    return replace(table, partitions=("load_id", "load_source"), joined_on=join_key)


# Input tables

ENTRIES = Table(
    "entries",
    {
        "entry_id": "bigint",
        "feed_id": "bigint",
        "title": "string",
        "content": "string",
        "tags": "array<string>",
        "created_at": "timestamp",
    },
    "entry_id",
)
# The subset of entry columns required by the classifier and the tagger.
ENTRY_TEXTS = ENTRIES.only("entry_id", "title", "content", "created_at")
TOPICS = Table(
    "topics",
    {
        "topic_id": "bigint",
        "topic": "string",
        "added_at": "timestamp",
        "topic_emb": "array<float>",
    },
    "topic_id",
)
ENTRY_VECTORS = Table(
    "entry_vectors",
    {
        "vector_id": "bigint",
        "entry_id": "bigint",
        "feed_id": "bigint",
        "content_type": "string",
        "embedding": "array<float>",
        "embedded_at": "timestamp",
    },
    "vector_id",
)
COMPLETIONS = Table(
    "completions",
    {
        "completion_id": "bigint",
        "entry_id": "bigint",
        "requested_at": "timestamp",
        "status": "string",
        "choices": "array<string>",
        "token_usage": "struct<prompt_tokens: int, completion_tokens: int>",
    },
)
SCORED_ROWS = Table(
    "scored_staging",
    {
        **_texts(
            "feed_title",
            "model_name",
            "feed_content",
            "feed_title_and_content",
            *LIST_TYPES,
        ),
        "created_at": "date",
    },
)
GENERAL_ROWS = Table(
    "general_staging",
    {**_texts("feed_title", "model_name", TITLE.labels), "created_at": "date"},
)
ALGORITHMS = Table(
    "algorithms", _texts("algorithm_id", "algorithm_name"), "algorithm_id"
)
ALGORITHM_CALLS = Table(
    "algorithm_calls",
    {"call_id": "bigint", **ALGORITHMS.columns, "called_at": "timestamp"},
    "call_id",
)

# Vault export for analysis: hubs are omitted and both link satellites are combined into one table.

LINKS = _build_audited_table(
    "link_classified_content",
    "link_content_classification_id",
    "hub_content_id",
    "hub_classification_id",
)
CONTENTS = _build_audited_table(
    "sat_content", "sat_content_id", "hub_content_id", "content", "content_type"
)
CLASSIFICATIONS = _build_audited_table(
    "sat_classification",
    "sat_classification_id",
    "hub_classification_id",
    "classification",
)
LINK_ALGORITHMS = _build_audited_table(
    "sat_link_algorithm", "link_sat_id", LINKS.key, "algorithm", "scores"
)

# Warehouse tables

SCORED_STAGING = replace(
    SCORED_ROWS.with_columns(entry_id="bigint"), partitions=("run_id",)
)
GENERAL_STAGING = replace(
    GENERAL_ROWS.with_columns(entry_id="bigint"), partitions=("run_id",)
)
STAGING_TABLES = (SCORED_STAGING, GENERAL_STAGING)

ALGORITHM = replace(ALGORITHMS, name="algorithm")
HUB_CONTENT = _with_load_partitions(
    _build_audited_table("hub_content", "hub_content_id"), "hub_content_id"
)
HUB_CLASSIFICATION = _with_load_partitions(
    _build_audited_table("hub_classification", "hub_classification_id"),
    "hub_classification_id",
)
# Store the digest alongside the text, so queries can group by text without scanning the content column.
SAT_CONTENT = _with_load_partitions(
    replace(CONTENTS, name="sat_content_content_attribute").with_columns(
        text_key="binary"
    ),
    HUB_CONTENT.key,
)
SAT_CLASSIFICATION = _with_load_partitions(
    replace(CLASSIFICATIONS, name="sat_classification_classification_attribute"),
    HUB_CLASSIFICATION.key,
)
LINK = _with_load_partitions(LINKS, LINKS.key)
SAT_SCORED_LINK = _with_load_partitions(
    _build_audited_table(
        "sat_classified_content_classified_content_algorithm",
        "content_classification_link_sat_id",
        LINK.key,
        "algorithm",
        "scores",
    ),
    LINK.key,
)
SAT_GENERAL_LINK = _with_load_partitions(
    _build_audited_table(
        "sat_classified_content_classified_general_topics",
        "general_content_classification_link_sat_id",
        LINK.key,
        "algorithm",
    ),
    LINK.key,
)
HUB_JOB = _with_load_partitions(
    _build_audited_table("hub_job", "hub_job_id", "hub_job_name")
)
SAT_JOB = _with_load_partitions(
    _build_audited_table(
        "sat_job_job_detail", "sat_job_id", "hub_job_id", "status"
    ).with_columns(run_date_time="date")
)
LINK_JOB = _with_load_partitions(
    Table(
        "link_classified_content_job",
        _texts(
            "link_content_classification_job_id",
            "hub_content_id",
            "hub_classification_id",
            "hub_job_id",
            "algorithm",
        ),
        "link_content_classification_job_id",
    )
)
VAULT_TABLES = (
    ALGORITHM,
    HUB_CONTENT,
    HUB_CLASSIFICATION,
    HUB_JOB,
    SAT_CONTENT,
    SAT_CLASSIFICATION,
    SAT_JOB,
    LINK,
    LINK_JOB,
    SAT_SCORED_LINK,
    SAT_GENERAL_LINK,
)
