"""Streaming tests for crashes between a batch write and its commit, and for late-arriving data."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from tests.doubles import (
    LoggingCompleter,
    LoggingEmbedder,
    count,
    entry,
    create_df,
    general_row,
    moment,
    reopen_warehouse,
)
from tests.results import rows_of
from topicloom import schemas
from topicloom.operators.completion import CallPolicy
from topicloom.operators.facts import GENERAL_ROUTE
from topicloom.operators.taxonomy import Taxonomy
from topicloom.plans.classify import Classifier
from topicloom.plans.registry import upsert_algorithm
from topicloom.plans.tagging import CLEAN_TITLES_JSON, LanguageModel, tag_titles
from topicloom.reports.views import GENERAL_VIEW
from topicloom.streaming.answers import (
    ANSWERED_ENTRIES,
    pair_answers_stream,
    join_answers_watermarked_stream,
)
from topicloom.streaming.entries import classify_stream, tag_new_titles_stream
from topicloom.streaming.labels import CURRENT_LABELS, current_labels_stream
from topicloom.streaming.replay import replay
from topicloom.streaming.runner import await_all, batch_run_id, start
from topicloom.streaming.running_table import IncrementalAggregateTable
from topicloom.streaming.vault import (
    LAST_CALLS,
    load_vault_stream,
    read_registry_with_call_stats,
    upsert_algorithms_stream,
)


@pytest.fixture
def inbox(spark, tmp_path):
    """Provide a function that appends rows to a table's source directory and returns a stream reading from it."""

    def append_rows(table, *rows):
        create_df(spark, table, *rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / table.name)
        )
        return spark.readStream.schema(table.ddl).parquet(str(tmp_path / table.name))

    return append_rows


def run_until_crash(query):
    with pytest.raises(StreamingQueryException, match="crash made by the test"):
        await_all([query])


def test_replayed_batch_does_not_reclassify_entries(
    spark, warehouse, inbox, calls, crash
):
    classifier = Classifier(LoggingEmbedder(calls))
    taxonomy = classifier.taxonomy(
        create_df(spark, schemas.TOPICS, {"topic_id": 1, "topic": "topic"})
    )
    crash(schemas.SCORED_STAGING, after=True)
    run_until_crash(
        classify_stream(
            warehouse, inbox(schemas.ENTRIES, entry(1, "A")), taxonomy, classifier
        )
    )
    restarted = reopen_warehouse(warehouse)
    await_all(
        [
            classify_stream(
                restarted, inbox(schemas.ENTRIES, entry(2, "B")), taxonomy, classifier
            )
        ]
    )
    assert rows_of(restarted.read(schemas.SCORED_STAGING), "entry_id") == [(1,), (2,)]
    assert calls.items() == ["A", "B", "topic"]


def test_title_is_requested_once_across_jobs_batches_and_crashes(
    spark, warehouse, inbox, calls, crash
):
    model = LanguageModel(LoggingCompleter(calls))
    tag_titles(
        warehouse,
        create_df(spark, schemas.ENTRIES, entry(0, "Staged")),
        model,
        "batch",
        CLEAN_TITLES_JSON,
    )
    crash(schemas.GENERAL_STAGING, after=True)
    run_until_crash(
        tag_new_titles_stream(
            warehouse,
            inbox(schemas.ENTRIES, entry(1, "A"), entry(2, "<i>A</i>")),
            model,
        )
    )
    restarted = reopen_warehouse(warehouse)
    entries_df = inbox(
        schemas.ENTRIES,
        entry(3, "A", hours=9000),
        entry(4, "B", hours=-9000),
        entry(5, "Staged"),
    )
    await_all([tag_new_titles_stream(restarted, entries_df, model)])
    assert calls.items() == ["A", "B", "Staged"]
    assert rows_of(restarted.read(schemas.GENERAL_STAGING), "feed_title") == [
        ("A",),
        ("B",),
        ("Staged",),
    ]


def test_failed_title_is_retried_on_next_arrival_despite_clock_skew(
    warehouse, inbox, calls
):
    failing_model = LanguageModel(
        LoggingCompleter(calls, failing=("B",)), policy=CallPolicy(attempts=1)
    )
    await_all(
        [
            tag_new_titles_stream(
                warehouse,
                inbox(schemas.ENTRIES, entry(1, "A"), entry(2, "B")),
                failing_model,
            )
        ]
    )
    offsets_dir = Path(
        urlparse(warehouse.folder.path).path, "checkpoints", "tag", "offsets"
    )
    (offsets_dir / ".0.crc").unlink()
    skewed_log = re.sub(
        r'(?<="batchTimestampMs":)\d+',
        lambda m: str(int(m[0]) + 10**7),
        (offsets_dir / "0").read_text(),
    )
    (offsets_dir / "0").write_text(skewed_log)

    entries_df = inbox(schemas.ENTRIES, entry(3, "A"), entry(4, "B"))
    await_all(
        [
            tag_new_titles_stream(
                warehouse, entries_df, LanguageModel(LoggingCompleter(calls))
            )
        ]
    )
    assert calls.items() == ["A", "B", "B"]
    assert rows_of(warehouse.read(schemas.GENERAL_STAGING), "feed_title") == [
        ("A",),
        ("B",),
    ]


def test_partial_batch_is_hidden_from_view_and_duplicate_rows_get_separate_links(
    warehouse, inbox, crash
):
    upsert_algorithm(warehouse, "m", "a model")
    crash(schemas.LINK, after=True)
    run_until_crash(
        load_vault_stream(
            warehouse,
            inbox(schemas.GENERAL_ROWS, general_row(), general_row()),
            GENERAL_ROUTE,
        )
    )
    assert (
        count(warehouse, schemas.LINK.name) == 2 and count(warehouse, GENERAL_VIEW) == 0
    )
    await_all(
        [
            load_vault_stream(
                warehouse, inbox(schemas.GENERAL_ROWS, general_row()), GENERAL_ROUTE
            )
        ]
    )
    assert count(warehouse, schemas.LINK.name) == count(warehouse, GENERAL_VIEW) == 3


def test_late_call_is_counted_once_and_does_not_overwrite_newer_values(
    warehouse, inbox, crash
):
    def make_call(call_id, name, hours):
        return {
            "call_id": call_id,
            "algorithm_id": "m",
            "algorithm_name": name,
            "called_at": moment(hours),
        }

    crash(LAST_CALLS.log, after=True)
    run_until_crash(
        upsert_algorithms_stream(
            warehouse,
            inbox(
                schemas.ALGORITHM_CALLS, make_call(1, "new", 5), make_call(2, None, 6)
            ),
        )
    )
    restarted = reopen_warehouse(warehouse)
    await_all(
        [
            upsert_algorithms_stream(
                restarted, inbox(schemas.ALGORITHM_CALLS, make_call(3, "old", 1))
            )
        ]
    )
    assert rows_of(read_registry_with_call_stats(restarted).drop("updated_at")) == [
        ("m", "new", 2)
    ]
    quarantine = restarted.quarantine(
        schemas.ALGORITHM_CALLS.name, batch_run_id(LAST_CALLS.name, 0)
    )
    assert rows_of(quarantine.read(), "call_id") == [(2,)]


def test_late_and_invalid_vectors_do_not_overwrite_labels(spark, warehouse, inbox):
    def make_vector(vector_id, embedding, hours):
        return {
            "vector_id": vector_id,
            "entry_id": 1,
            "content_type": "t",
            "embedding": embedding,
            "embedded_at": moment(hours),
        }

    topics_df = spark.createDataFrame(
        [(1, "x", [1.0, 0.0]), (2, "y", [0.0, 1.0])],
        "topic_id int, label string, topic_emb array<float>",
    )
    for rows in (
        [make_vector(1, [1.0, 0.0], 5)],
        [make_vector(2, [0.0, 1.0], 1), make_vector(3, [0.0, 0.0], 9)],
    ):
        await_all(
            [
                current_labels_stream(
                    warehouse,
                    inbox(schemas.ENTRY_VECTORS, *rows),
                    Taxonomy(topics_df, 2),
                )
            ]
        )
    assert rows_of(CURRENT_LABELS.read(warehouse), "vector_id", "current_labels") == [
        (1, ["x"])
    ]
    quarantine = warehouse.quarantine(
        "unusable_vectors", batch_run_id(CURRENT_LABELS.name, 1)
    )
    assert rows_of(quarantine.read(), "vector_id", "reason") == [(3, "zero")]


@pytest.mark.parametrize(
    "pair",
    [
        pair_answers_stream,
        lambda *inputs: join_answers_watermarked_stream(*inputs, "3 days"),
    ],
    ids=[
        "any delay",
        "timely",
    ],
)
def test_stream_join_handles_out_of_order_and_duplicate_rows(
    warehouse, inbox, crash, pair
):
    def make_answer(completion_id, entry_id, hours):
        return {
            "completion_id": completion_id,
            "entry_id": entry_id,
            "requested_at": moment(hours),
            "choices": ["a"],
        }

    crash(ANSWERED_ENTRIES, after=True)
    first_df = inbox(
        schemas.COMPLETIONS,
        make_answer(10, 1, 0),
        make_answer(20, 2, 24),
        make_answer(21, 2, 24.001),
    )
    run_until_crash(pair(warehouse, inbox(schemas.ENTRIES, entry(1, "A")), first_df))
    second_df = inbox(
        schemas.COMPLETIONS,
        make_answer(10, 1, 0),
        make_answer(11, 1, 3),
        make_answer(12, 1, -1),
    )
    await_all(
        [
            pair(
                warehouse,
                inbox(schemas.ENTRIES, entry(2, "B"), entry(3, "C", hours=None)),
                second_df,
            )
        ]
    )
    assert rows_of(warehouse.read(ANSWERED_ENTRIES), "completion_id", "feed_title") == [
        (10, "A"),
        (11, "A"),
        (20, "B"),
    ]


def test_late_answer_join_prunes_intermediate_week_partitions(warehouse, inbox):
    history_df = inbox(
        schemas.ENTRIES,
        *(entry(month, f"month {month}", hours=720 * month) for month in range(5)),
    )
    await_all([pair_answers_stream(warehouse, history_df, inbox(schemas.COMPLETIONS))])
    _, *intermediate_files, _ = sorted(
        Path(urlparse(warehouse.folder.path).path).rglob("week=*/*.parquet")
    )
    for file in intermediate_files:
        # Corrupt these files so the stream fails if their partitions are not pruned.
        file.write_bytes(b"not Parquet")

    answers = (
        {
            "completion_id": i,
            "entry_id": i,
            "requested_at": moment(720 * i),
            "choices": ["a"],
        }
        for i in (0, 4)
    )
    await_all(
        [
            pair_answers_stream(
                warehouse, history_df, inbox(schemas.COMPLETIONS, *answers)
            )
        ]
    )
    assert len(intermediate_files) == 3 and rows_of(
        warehouse.read(ANSWERED_ENTRIES), "entry_id"
    ) == [(0,), (4,)]


def test_incremental_aggregate_is_correct_across_epochs_replays_and_restarts(
    spark, warehouse
):
    table = IncrementalAggregateTable(
        "totals",
        {"key": "bigint", "total": "bigint"},
        {"total": "sum(total)"},
        batches_per_epoch=2,
    )
    for batch_id in (0, 1, 2, 2, 3, 4):
        warehouse = reopen_warehouse(warehouse)
        table.create(warehouse)
        table.upsert(
            warehouse,
            spark.range(batch_id + 1).selectExpr("id AS key", "1 AS total"),
            batch_id,
        )
        assert rows_of(table.read(warehouse)) == [
            (key, batch_id + 1 - key) for key in range(batch_id + 1)
        ]
    assert all("epoch=2" in path for path in table.read(warehouse).inputFiles())


@pytest.mark.parametrize("files", [1, 7])
def test_replay_delivers_rows_exactly_once_and_resumes_between_batches(
    spark, tmp_path, warehouse, files
):
    table = schemas.ENTRIES.only("entry_id")
    batches = []
    batch_counts_at_start = []
    spark.range(0, 70, 1, files).toDF("entry_id").write.parquet(
        str(tmp_path / table.file_name)
    )

    def start_queries(stream_df):
        batch_counts_at_start.append(len(batches))
        return [
            start(
                stream_df.writeStream.foreachBatch(
                    lambda df, _: batches.append(rows_of(df))
                ),
                warehouse,
                "seen",
            )
        ]

    replay(spark, str(tmp_path), [table], start_queries)
    assert batch_counts_at_start == [0, 1, 2] and sorted(sum(batches, [])) == [
        (i,) for i in range(70)
    ]


def test_watermarked_join_evicts_state_on_both_sides(warehouse, inbox, capsys):
    query = join_answers_watermarked_stream(
        warehouse, inbox(schemas.ENTRIES), inbox(schemas.COMPLETIONS), "3 days"
    )
    await_all([query])
    query.explain()
    assert re.search(
        r"state cleanup \[ left value predicate: .* right value predicate: ",
        capsys.readouterr().out,
    )
