"""Tests for the embedding classification job and the vector store."""

from datetime import date

import pytest

from tests.doubles import LoggingEmbedder, count, entry, create_df, reopen_warehouse
from tests.results import get_executed_plan, rows_of
from topicloom.models.embedders import DigestEmbedder
from topicloom.operators.entries import get_latest_entries
from topicloom.plans.classify import (
    FLAT_LISTS,
    JSON_LISTS,
    JSON_LISTS_WITH_PLACEHOLDER,
    Classifier,
    classify_entries,
)
from topicloom.plans.end_to_end import classify_into_vault
from topicloom.plans.vector_store import VECTOR_STORE, store_vectors
from topicloom.queries.classifying import classify_by_embedding
from topicloom.queries.inputs import read_recorded_vectors
from topicloom.reports.views import TAXONOMY_VIEW
from topicloom.schemas import (
    COMBINED,
    CONTENT,
    ENTRIES,
    LINK,
    SCORED_STAGING,
    TITLE,
    TOPICS,
)
from topicloom.sources.tables import read_table
from topicloom.sources.warehouse import scratch_warehouse


@pytest.fixture
def entries(spark):
    return create_df(
        spark,
        ENTRIES,
        entry(1, "<b>T</b>", "<p>C</p>", hours=2),
        entry(2, "Empty", "&nbsp;", hours=1),
    )


@pytest.fixture
def topics(spark):
    return create_df(
        spark,
        TOPICS,
        *(
            {"topic_id": topic_id, "topic": topic}
            for topic_id, topic in enumerate(["x:a", "b", None])
        )
    )


def test_embeds_full_topic_text_and_skips_empty_content(
    warehouse, entries, topics, calls
):
    staged_df = classify_entries(
        warehouse, entries, topics, Classifier(LoggingEmbedder(calls)), "one"
    )
    assert calls.items() == ["C", "Empty", "T", "TC", "b", "x:a"]
    assert rows_of(staged_df, "feed_title_and_content", "model_name") == [
        ("Empty.", "Logged"),
        ("T.C", "Logged"),
    ]
    assert all(
        abs((day - date.today()).days) <= 1
        for (day,) in rows_of(staged_df, "created_at")
    )


def test_embeds_only_latest_entries(warehouse, entries, topics, calls):
    classify_entries(
        warehouse, entries, topics, Classifier(LoggingEmbedder(calls)), "one", newest=1
    )
    assert calls.items() == ["C", "T", "TC", "b", "x:a"]


def test_retry_is_idempotent_and_new_run_appends(warehouse, entries, topics, calls):
    classifier = Classifier(LoggingEmbedder(calls))
    classify_entries(warehouse, entries, topics, classifier, "one")
    first_calls = calls.items()
    restarted = reopen_warehouse(warehouse)
    assert classify_entries(restarted, entries, topics, classifier, "one").count() == 2
    assert calls.items() == first_calls
    classify_entries(restarted, entries, topics, classifier, "two")
    assert count(restarted, SCORED_STAGING.name) == 4


def test_empty_taxonomy_fails_before_any_write(warehouse, entries, topics):
    with pytest.raises(ValueError, match="No topic"):
        classify_entries(
            warehouse,
            entries,
            topics.filter("topic IS NULL"),
            Classifier(DigestEmbedder()),
            "one",
        )
    assert warehouse.stored(SCORED_STAGING) == {}


@pytest.mark.parametrize(
    ("lists", "text"),
    [
        (JSON_LISTS, "[]"),
        (JSON_LISTS_WITH_PLACEHOLDER, '["", ""]'),
        (FLAT_LISTS, "(, )"),
    ],
)
def test_empty_content_uses_list_format_placeholder(
    warehouse, entries, topics, lists, text
):
    row = (
        classify_entries(
            warehouse, entries, topics, Classifier(DigestEmbedder(), lists), "one"
        )
        .filter("entry_id = 2")
        .first()
    )
    assert [row[name] for name in (*CONTENT[1:], *COMBINED[1:])] == [text] * 4
    assert text not in (row[TITLE.labels], row[TITLE.scores])


def test_typed_staging_populates_view_and_restart_skips_completed_stages(
    spark, entries, topics, calls, crash
):
    warehouse = scratch_warehouse(spark, "typed", typed_lists=True)
    classifier = Classifier(LoggingEmbedder(calls))
    crash(LINK)
    with pytest.raises(OSError):
        classify_into_vault(warehouse, entries, topics, classifier, "one")
    first_calls = calls.items()
    restarted = reopen_warehouse(warehouse)
    classify_into_vault(restarted, entries, topics, classifier, "one")
    assert calls.items() == first_calls
    assert dict(restarted.read(SCORED_STAGING).dtypes)[TITLE.scores] == "array<double>"
    report = rows_of(
        spark.table(restarted.name(TAXONOMY_VIEW)), "content", "classification"
    )
    assert [content for content, labels in report if labels in ("a", "b")] == [
        "C",
        "Empty",
        "T",
        "T.C",
    ]


def test_latest_entries_rank_by_timestamp_desc_nulls_first_then_id(spark):
    hours_by_id = {1: None, 2: 5, 3: 9, 4: 5, 5: None, 6: -1e6}
    entries_df = create_df(
        spark,
        ENTRIES,
        *(entry(entry_id, "", hours=hours) for entry_id, hours in hours_by_id.items())
    )
    for limit in range(8):
        assert rows_of(get_latest_entries(entries_df, limit), "entry_id") == sorted(
            zip([5, 1, 3, 4, 2, 6][:limit])
        )


def test_latest_entries_cutoff_is_pushed_down_to_scan(spark, sample_dir):
    assert "PushedFilters: [Or(Or(IsNull(created_at),GreaterThan(" in get_executed_plan(
        get_latest_entries(read_table(spark, sample_dir, ENTRIES), 50)
    )


def test_vector_store_embeds_each_text_once_per_model(spark, warehouse, calls):
    def embed_and_store(texts, run_id, name="Logged"):
        texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
        return rows_of(
            store_vectors(warehouse, texts_df, LoggingEmbedder(calls, name), run_id),
            "uses",
        )

    assert embed_and_store(["a", "", "a"], "one") == [(1,), (2,)]
    assert embed_and_store(["a", "b"], "two") == [(1,), (1,)]
    assert calls.items() == ["", "a", "b"]
    assert embed_and_store(["a"], "three", name="Other") == [(1,)]
    assert embed_and_store(["b"], "two") == [(1,)]
    with pytest.raises(ValueError, match="new run id"):
        embed_and_store(["b"], "two", name="Other")
    assert count(warehouse, VECTOR_STORE.name) == len(calls.items()) == 4


def test_limited_run_scores_only_recorded_vectors_of_selected_entries(
    spark, warehouse, sample_dir, plans
):
    entries_df, topics_df = (
        read_table(spark, sample_dir, table) for table in (ENTRIES, TOPICS)
    )
    classifier = Classifier(read_recorded_vectors(spark, sample_dir))
    subset_df = classify_entries(
        warehouse, entries_df, topics_df, classifier, "few", newest=20
    ).drop("run_id")
    assert "LeftSemi" in plans[-1].partition("score_topics")[2]
    full_df = classify_entries(
        warehouse, entries_df, topics_df, classifier, "all"
    ).drop("run_id")
    assert len(set(rows_of(subset_df)) & set(rows_of(full_df))) == 20


def test_classification_with_vector_store_cleans_each_entry_once(
    spark, awkward_dir, plans
):
    classify_by_embedding(spark, awkward_dir)
    assert sum("_plain_texts" in plan for plan in plans) == 1
