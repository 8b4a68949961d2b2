"""Test versioned folders, the warehouse and entry file ingestion."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.doubles import count, create_df, reopen_warehouse, scored_row
from tests.results import rows_of
from topicloom.plans import staging_upkeep
from topicloom.plans.install import install
from topicloom.plans.registry import apply_upserts, upsert_algorithm, upsert_algorithms
from topicloom.schemas import (
    ALGORITHM,
    ALGORITHM_CALLS,
    ALGORITHMS,
    GENERAL_ROWS,
    SCORED_ROWS,
    SCORED_STAGING,
    TITLE,
)
from topicloom.session import get_shared_folder
from topicloom.sources.entry_files import EntryLanding
from topicloom.sources.folders import Folder
from topicloom.sources.warehouse import Warehouse, scratch_warehouse


def test_failed_write_leaves_previous_version_readable(spark, folder):
    with pytest.raises(FileNotFoundError):
        folder.read()
    folder.publish(spark.range(3))
    with pytest.raises(PySparkException):
        folder.publish(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id")
        )
    assert folder.read().count() == 3
    assert folder.publish_once(spark.range(4)).endswith("1")
    assert folder.store(spark.range(5)).count() == folder.read().count() == 5


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )


def test_rejects_sql_injection_and_path_traversal_in_names(spark, warehouse):
    with pytest.raises(ValueError):
        Warehouse(spark, "a`; DROP")
    with pytest.raises(ValueError):
        warehouse.holds(SCORED_STAGING, run_id="../other")


def test_install_clears_namespace_only_with_drop_first_and_keeps_data_files(
    spark, tmp_path
):
    location = tmp_path / "it's here"
    warehouse = Warehouse(spark, "dropped", str(location))
    upsert_algorithm(warehouse, "m", "a model")
    install(warehouse)
    files = set(location.rglob("*.parquet"))
    assert files and count(warehouse, ALGORITHM.name) == 1

    install(warehouse, drop_first=True)
    reopened = reopen_warehouse(warehouse)
    reopened.create(ALGORITHM)
    assert count(warehouse, ALGORITHM.name) == count(reopened, ALGORITHM.name) == 0
    assert files <= set(location.rglob("*.parquet"))


def test_upsert_inserts_updates_and_rejects_duplicate_ids(spark, warehouse):
    for args in (("m", "old"), ("m", "new"), ("k", "x")):
        upsert_algorithm(warehouse, *args)
    with pytest.raises(PySparkException, match="repeated algorithm"):
        upsert_algorithms(
            warehouse, spark.createDataFrame([("z", "1"), ("z", "2")], ALGORITHMS.ddl)
        )
    assert rows_of(warehouse.read(ALGORITHM)) == [("k", "x"), ("m", "new")]


def test_apply_upserts_is_idempotent_and_quarantines_incomplete_rows(spark, warehouse):
    upserts = create_df(
        spark,
        ALGORITHM_CALLS,
        {"call_id": 1, "algorithm_id": "m", "algorithm_name": ""},
        {"call_id": 2},
    )
    assert rows_of(apply_upserts(warehouse, upserts, "one")) == [("m", "", "inserted")]
    assert rows_of(apply_upserts(warehouse, upserts, "one")) == [("m", "", "unchanged")]
    assert rows_of(
        warehouse.quarantine(ALGORITHM_CALLS.name, "one").read(), "call_id", "reason"
    ) == [(2, "missing algorithm_id")]


def test_validation_partitions_staging_into_clean_and_quarantine(spark, folder):
    staged = create_df(
        spark,
        SCORED_ROWS,
        scored_row("good"),
        scored_row("bad", model="unknown", labels="a, b"),
    )
    staging_upkeep.validate_scored_staging(
        staged, spark.createDataFrame([("m", "")], ALGORITHMS.ddl), folder
    )
    clean, quarantined = (
        spark.read.parquet(f"{folder.current()}/verdict={name}")
        for name in ("clean", "quarantine")
    )
    assert rows_of(clean, "feed_title") == [("good",)]
    assert rows_of(quarantined, "feed_title", "problems") == [
        ("bad", ["unregistered_model", "not_json"])
    ]


def test_conversions_quarantine_raw_text_of_malformed_lists(spark, warehouse):
    # The JSON array is intentionally truncated.
    staged = create_df(
        spark,
        SCORED_ROWS,
        scored_row("good"),
        scored_row("bad", **{TITLE.labels: '["a'}),
    )
    typed_warehouse = scratch_warehouse(spark, "typed", typed_lists=True)
    with pytest.raises(ValueError, match="typed_lists=True"):
        staging_upkeep.migrate_to_typed_lists(staged, warehouse, "one")
    staging_upkeep.migrate_to_typed_lists(staged, typed_warehouse, "one")
    staging_upkeep.normalize_general_staging(
        staged.select(*GENERAL_ROWS.columns), warehouse, "one"
    )
    scored = typed_warehouse.quarantine("unreadable_scored_lists", "one").read()
    general = warehouse.quarantine("unreadable_general_lists", "one").read()
    assert rows_of(scored, "feed_title", "list_column", "raw_text") == [
        ("bad", TITLE.labels, '["a')
    ]
    assert rows_of(general, "feed_title", TITLE.labels) == [("bad", '["a')]


def test_compaction_is_idempotent(spark):
    rows = [
        scored_row(),
        scored_row(),
        scored_row(labels="[]"),
        scored_row(created_at=date(2024, 1, 1)),
        scored_row(None),
    ]
    compacted = staging_upkeep.get_latest_results(create_df(spark, SCORED_ROWS, *rows))
    assert rows_of(compacted, "group_rows") == [(1,), (4,), (4,)]
    assert rows_of(
        staging_upkeep.get_latest_results(compacted), *SCORED_ROWS.columns
    ) == rows_of(compacted, *SCORED_ROWS.columns)


def test_each_line_is_ingested_or_quarantined_exactly_once(folder, tmp_path):
    # These malformed lines are synthetic test data.
    malformed_lines = [
        '{"entry_id": 2',
        '{"title": "no id"}',
        '{"entry_id": "x"}',
        '[{"entry_id": 3}]',
        '{"entry_id": 4}{"entry_id": 5}',
        "",
    ]
    malformed_lines += [
        '{"entry_id": 7, "title": {"a": 1}}',
        '{"entry_id": 8, "tags": [1, {"x": 2}]}',
        '{"entry_id": 9, "created_at": 17}',
        '{"entry_id": 10, "content": 5}',
        '{"entry_id": 11},1] junk',
    ]
    input_dir = tmp_path / "inbox"
    landing = EntryLanding(folder)
    input_dir.mkdir()
    valid_line = '{"entry_id": 1, "title": "a\\nb", "tags": [], "created_at": "2024-03-01T23:59:59.999999-01:00"}'
    (input_dir / "first.jsonl").write_text("\n".join([*malformed_lines, valid_line]))
    landing.ingest(str(input_dir))
    (input_dir / "second.jsonl").write_text(
        '{"entry_id": 6, "title": null, "tags": ["a", null]}\n'
    )
    landing.ingest(str(input_dir))
    landing.ingest(str(input_dir))

    assert rows_of(landing.entries(), "entry_id", "title", "tags", "created_day") == [
        (1, "a\nb", [], date(2024, 3, 2)),
        (6, None, ["a", None], None),
    ]
    quarantined = rows_of(landing.quarantined(), "line", "file")
    assert [(line, Path(file).name) for line, file in quarantined] == [
        (line, "first.jsonl") for line in sorted(malformed_lines)
    ]


def test_repair_scans_only_partitions_missing_from_catalog(
    spark, warehouse, monkeypatch
):
    df = create_df(spark, SCORED_ROWS, scored_row("title"))
    searched_patterns = []
    original_find = Folder.find
    warehouse.create(SCORED_STAGING)
    df = (
        warehouse.read(SCORED_STAGING)
        .limit(0)
        .drop("run_id")
        .unionByName(df, allowMissingColumns=True)
    )
    for run_id in ("first", "second"):
        warehouse.append(SCORED_STAGING, df, run_id=run_id)
    warehouse.store(SCORED_STAGING, df, run_id="written")
    warehouse.partition_folder(SCORED_STAGING, run_id="begun").make()

    monkeypatch.setattr(
        Folder,
        "find",
        lambda folder, pattern: searched_patterns.append(pattern)
        or original_find(folder, pattern),
    )
    warehouse.repair(SCORED_STAGING)
    assert {
        pattern.split("/")[0] for pattern in searched_patterns if "/" in pattern
    } == {"run_id=written", "run_id=begun"}
    assert rows_of(warehouse.read(SCORED_STAGING), "run_id") == [
        ("first",),
        ("second",),
        ("written",),
    ]
