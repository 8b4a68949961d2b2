"""Test Bloom filter lookups of staged titles and archiving of staging rows already loaded into the vault."""

import re

import pytest

from tests.doubles import create_df, general_row, scored_row
from tests.results import get_executed_plan, rows_of
from topicloom.operators.facts import GENERAL_ROUTE, ROUTES, SCORED_ROUTE
from topicloom.plans.registry import upsert_algorithm
from topicloom.plans.staged_titles import (
    TITLE_BLOOM_FILTERS,
    find_candidate_runs,
    staged_rows,
    find_unstaged_titles,
)
from topicloom.plans.staging_archive import StagingArchive
from topicloom.plans.vault_load import load_all
from topicloom.schemas import CONTENT, GENERAL_ROWS, GENERAL_STAGING, SCORED_ROWS
from topicloom.sources.folders import Folder
from topicloom.sources.vault import read_vault


def titles(spark, *values):
    return spark.createDataFrame(
        [(str(value),) for value in values], "feed_title string"
    )


def stage(warehouse, run_id, *rows):
    warehouse.create(GENERAL_STAGING)
    warehouse.append(
        GENERAL_STAGING,
        create_df(warehouse.spark, GENERAL_STAGING, *rows),
        run_id=run_id,
    )


def test_title_lookup_prunes_partitions_without_false_negatives(spark, warehouse):
    for run in range(3):
        stage(
            warehouse,
            f"run-{run}",
            *(general_row(str(3_000 * run + i)) for i in range(3_000)),
        )
    stage(warehouse, "empty")
    stage(
        warehouse,
        "odd",
        general_row(None),
        general_row(""),
        general_row("7", model="other"),
    )
    assert find_candidate_runs(warehouse, titles(spark, *range(9_000, 19_000))) == []
    matched = staged_rows(warehouse, titles(spark, 3_500, *range(9_000, 19_000)))
    assert rows_of(matched, "feed_title") == [("3500",)]
    assert re.search(r"PartitionFilters: \[[^]]*= run-1\)", get_executed_plan(matched))
    assert rows_of(
        find_unstaged_titles(warehouse, titles(spark, "", *range(9_001)), "m")
    ) == [("9000",)]
    assert rows_of(find_unstaged_titles(warehouse, titles(spark, 7, 8), "other")) == [
        ("8",)
    ]

    stage(warehouse, "later", general_row("9000"))
    assert find_candidate_runs(warehouse, titles(spark, 9_000)) == ["later"]


def test_bloom_filter_false_positives_do_not_affect_results(spark, warehouse):
    stage(warehouse, "one", general_row("A"))
    warehouse.create(TITLE_BLOOM_FILTERS)
    saturated_filter = dict.fromkeys(TITLE_BLOOM_FILTERS.columns, -1) | {
        "blocks": 1,
        "block": 0,
    }
    warehouse.append(
        TITLE_BLOOM_FILTERS,
        create_df(spark, TITLE_BLOOM_FILTERS, saturated_filter),
        run_id="one",
    )
    assert find_candidate_runs(warehouse, titles(spark, "B")) == ["one"]
    assert rows_of(find_unstaged_titles(warehouse, titles(spark, "A", "B"), "m")) == [
        ("B",)
    ]


def test_archive_resumes_after_failure_without_losing_or_duplicating_rows(
    spark, warehouse, folder, monkeypatch, no_broadcasts
):
    upsert_algorithm(warehouse, "m", "a model")
    load_all(
        warehouse,
        create_df(spark, SCORED_ROWS, scored_row()),
        create_df(spark, GENERAL_ROWS, general_row()),
        "one",
    )
    retained_rows = [
        scored_row(**{CONTENT.scores: None}),
        scored_row(model=None),
        scored_row(model=None),
    ]
    staged = {
        SCORED_ROWS.name: create_df(
            spark, SCORED_ROWS, *[scored_row()] * 2_000, *retained_rows
        ).selectExpr("*", "7 AS entry_id"),
        GENERAL_ROWS.name: create_df(
            spark, GENERAL_ROWS, general_row(), general_row("t")
        ),
    }
    original_publish = Folder.publish
    archive = StagingArchive(folder / "first")
    vault = read_vault(warehouse)

    def failing_publish(target, rows, **kwargs):
        if target.path.endswith(GENERAL_ROWS.name):
            raise OSError("stop made by the test")
        return original_publish(target, rows, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "publish", failing_publish)
        archive.run(staged, vault)
    assert rows_of(archive.run(staged, vault).drop("staged_day")) == [
        ("general", 1, 0, 1),
        ("taxonomy", 2_000, 1, 2),
    ]
    for route in ROUTES:
        assert rows_of(
            archive.archived(route).union(archive.remaining(route))
        ) == rows_of(staged[route.staging.name])
    assert rows_of(archive.remaining(GENERAL_ROUTE), "feed_title") == [("t",)]

    second_archive = StagingArchive(folder / "second")
    second_archive.run({SCORED_ROWS.name: archive.remaining(SCORED_ROUTE)}, vault)
    assert (
        second_archive.archived(SCORED_ROUTE).isEmpty()
        and second_archive.remaining(SCORED_ROUTE).count() == 3
    )
