"""Tests for the language-model tagging job: billable requests, staging and exports."""

import json

import pytest
from pyspark.errors import PythonException

from tests.doubles import (
    LoggingCompleter,
    OutageCompleter,
    count,
    entry,
    create_df,
    general_row,
    moment,
    reopen_warehouse,
)
from tests.results import rows_of
from topicloom.models.completers import Prompt
from topicloom.operators.completion import CallPolicy
from topicloom.plans import exports
from topicloom.plans.end_to_end import tag_into_vault
from topicloom.plans.tagging import (
    CLEAN_TITLES_COMMA_TEXT,
    CLEAN_TITLES_JSON,
    RAW_TITLES_JSON,
    TITLE_ANSWERS,
    LanguageModel,
    RecordedCompletions,
    ServiceUnavailableError,
    resume_tagging,
    read_retry_list,
    tag_titles,
)
from topicloom.reports.views import GENERAL_VIEW
from topicloom.schemas import COMPLETIONS, ENTRIES, GENERAL_ROWS, GENERAL_STAGING, TITLE
from topicloom.sources.tables import read_table
from topicloom.sources.warehouse import scratch_warehouse


def model(calls, wave_titles=1_000, **faults):
    return LanguageModel(
        LoggingCompleter(calls, **faults),
        policy=CallPolicy(2, attempts=1),
        wave_titles=wave_titles,
    )


@pytest.fixture
def entries(spark):
    return create_df(
        spark,
        ENTRIES,
        entry(1, "T", hours=3),
        entry(2, "<b>T</b>", hours=2),
        entry(3, "U", hours=1),
        entry(4, "V"),
    )


@pytest.fixture
def completions(spark):
    answer = {
        "completion_id": 9,
        "entry_id": 2,
        "requested_at": moment(),
        "status": "ok",
        "choices": ["\na, b"],
    }
    return create_df(spark, COMPLETIONS, answer, answer)


def test_unanswered_titles_are_added_to_retry_list(warehouse, entries, completions):
    staged_df = tag_titles(warehouse, entries, RecordedCompletions(completions), "one")
    assert rows_of(staged_df, "feed_title", TITLE.labels) == [("<b>T</b>", '["a","b"]')]
    assert rows_of(read_retry_list(warehouse, "one"), "feed_title") == [
        ("T",),
        ("U",),
        ("V",),
    ]


def test_typed_staging_stores_comma_separated_text_as_single_element(
    spark, entries, completions
):
    warehouse = scratch_warehouse(spark, "typed", typed_lists=True)
    staged_df = tag_titles(
        warehouse,
        entries,
        RecordedCompletions(completions),
        "one",
        CLEAN_TITLES_COMMA_TEXT,
    )
    assert rows_of(staged_df, "feed_title", "entry_id", TITLE.labels) == [
        ("T", 2, ["a, b,"])
    ]


def test_retry_sends_no_requests_and_new_run_appends(warehouse, entries, calls):
    for run_id in ("one", "one", "two"):
        tag_titles(warehouse, entries, model(calls), run_id, newest=2)
    assert calls.items() == ["T"] * 4 and count(warehouse, GENERAL_STAGING.name) == 4


def test_answers_are_reused_after_crash_before_staging(
    spark, warehouse, entries, calls, crash
):
    crash(GENERAL_STAGING)
    with pytest.raises(OSError):
        tag_into_vault(warehouse, entries, model(calls), "one")
    restarted = reopen_warehouse(warehouse)
    tag_into_vault(restarted, entries, model(calls), "one")
    assert calls.items() == ["T", "T", "U", "V"] and count(restarted, GENERAL_VIEW) == 4


def test_crash_between_request_batches_preserves_stored_answers(
    spark, warehouse, calls, crash
):
    entries = create_df(
        spark, ENTRIES, *(entry(i, f"title {i:02d}") for i in range(30))
    )
    crash(TITLE_ANSWERS, after=True)
    with pytest.raises(OSError):
        tag_titles(warehouse, entries, model(calls, wave_titles=10), "one")
    assert 0 < len(calls.items()) < 30
    staged_df = tag_titles(warehouse, entries, model(calls, wave_titles=10), "one")
    assert (
        [(title,) for title in calls.items()]
        == rows_of(staged_df, "feed_title")
        == rows_of(entries, "title")
    )


@pytest.mark.parametrize(
    "form", [RAW_TITLES_JSON, CLEAN_TITLES_JSON], ids=["raw", "cleaned"]
)
def test_retry_after_long_outage_stages_all_titles_without_duplicate_requests(
    spark, warehouse, calls, form
):
    titles = [f"title {i:03d}" for i in range(400)]
    entries = create_df(
        spark, ENTRIES, *(entry(i, f"<b>{title}</b>") for i, title in enumerate(titles))
    )
    outage_model = LanguageModel(
        OutageCompleter(calls, answers=20),
        policy=CallPolicy(2, attempts=1),
        wave_titles=200,
    )
    with pytest.raises(ServiceUnavailableError):
        tag_titles(warehouse, entries, outage_model, "one", form)
    assert len(calls.items()) == 40 and warehouse.stored(GENERAL_STAGING) == {}

    restarted = reopen_warehouse(warehouse)
    assert tag_titles(restarted, entries, model(calls), "one", form).count() == 400
    assert calls.items() == titles and read_retry_list(restarted, "one").isEmpty()


def test_resume_after_raw_title_run_sends_no_requests_and_stages_no_rows(
    spark, warehouse, calls
):
    entries = create_df(spark, ENTRIES, entry(1, "<b>T</b>"), entry(2, "U &amp; V"))
    tag_titles(warehouse, entries, model(calls), "one")
    titles_df = resume_tagging(
        warehouse, entries, create_df(spark, COMPLETIONS), model(calls), "two"
    )
    assert rows_of(titles_df.filter("choices IS NOT NULL"), "feed_title") == [
        ("T",),
        ("U & V",),
    ]
    assert (
        calls.items() == ["T", "U & V"] and count(warehouse, GENERAL_STAGING.name) == 2
    )


def test_limited_run_reads_recorded_answers_only_for_selected_entries(
    spark, warehouse, sample_dir, plans
):
    recorded = RecordedCompletions(read_table(spark, sample_dir, COMPLETIONS))
    tag_titles(
        warehouse, read_table(spark, sample_dir, ENTRIES), recorded, "one", newest=20
    )
    (plan,) = (plan for plan in plans if "max_by(choices" in plan)
    assert "LeftSemi" in plan.rpartition("max_by(choices")[2]


def test_rejected_api_key_fails_job_without_staging_rows(warehouse, entries, calls):
    with pytest.raises(PythonException, match="PermissionError"):
        tag_titles(warehouse, entries, model(calls, fatal=("U",)), "one")
    assert warehouse.stored(GENERAL_STAGING) == warehouse.stored(TITLE_ANSWERS) == {}


def test_resume_requests_only_unanswered_titles(warehouse, entries, completions, calls):
    resume_tagging(warehouse, entries, completions, model(calls, failing=("V",)), "one")
    assert calls.items() == ["U", "V"]
    assert rows_of(read_retry_list(warehouse, "one")) == [("V", 4, "HTTP 503")]

    for run_id in ("two", "three"):
        restarted = reopen_warehouse(warehouse)
        titles_df = resume_tagging(
            restarted, entries, completions, model(calls), run_id
        )
        assert rows_of(titles_df, "feed_title", "origin") == [
            ("T", "recorded"),
            ("U", "asked"),
            ("V", "asked"),
        ]
        assert rows_of(restarted.read(GENERAL_STAGING), "feed_title") == [
            ("T",),
            ("U",),
            ("V",),
        ]
        assert calls.items() == ["U", "V", "V"]


def test_export_overwrites_previous_export(spark, folder):
    exports.export_title_topics(
        create_df(spark, GENERAL_ROWS, general_row("old")), folder
    )
    title = 'é "quoted": \\ \n' * 20_000
    ((exported_title, topics, line),) = rows_of(
        exports.export_title_topics(
            create_df(spark, GENERAL_ROWS, general_row(title)), folder
        )
    )
    assert {exported_title: topics} == json.loads(line) == {
        title: '["x"]'
    } and "é" in line


def test_exported_requests_use_given_prompt(spark, entries, folder):
    titles_df = exports.find_backlog_titles(
        entries,
        create_df(spark, GENERAL_ROWS, general_row("<b>T</b>"), general_row("U")),
    )
    assert rows_of(
        exports.export_requests(titles_df, folder, Prompt("Topics of ", 5, 2, 1))
    ) == [("V", 1, "Topics of V", 5, 2, 1.0)]
