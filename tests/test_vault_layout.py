"""Tests for the bucket layout, text digests and row counts written by vault loads."""

import re

import pytest

from tests.doubles import (
    create_df,
    general_row,
    fail_first_task_attempts,
    reopen_warehouse,
    scored_row,
)
from tests.results import get_executed_plan, rows_of
from topicloom import schemas
from topicloom.operators.facts import GENERAL_ROUTE, SCORED_ROUTE
from topicloom.plans import vault_load
from topicloom.plans.install import install
from topicloom.plans.registry import upsert_algorithm
from topicloom.plans.vault_load import QUARANTINE, VaultLoad, load_all, load_counts
from topicloom.reports.vault import sorted_taxonomy_topics
from topicloom.reports.views import GENERAL_VIEW, TAXONOMY_VIEW, taxonomy_topics
from topicloom.sources.folders import Folder
from topicloom.sources.vault import LINK_ID, read_exported_vault, read_vault
from topicloom.sources.warehouse import Warehouse, scratch_warehouse

TITLES = [f"title {i}" for i in range(30)]


@pytest.fixture(scope="module")
def bucketed(spark):
    """Load each staging table twice, then reopen the warehouse as a new process would, without bucket settings."""
    warehouse = scratch_warehouse(spark, "bucketed", buckets=4)
    upsert_algorithm(warehouse, "m", "a model")
    scored_df = fail_first_task_attempts(
        create_df(spark, schemas.SCORED_ROWS, *map(scored_row, TITLES))
    )
    for load_id in ("one", "two"):
        load_all(
            warehouse,
            scored_df,
            create_df(spark, schemas.GENERAL_ROWS, *map(general_row, TITLES)),
            load_id,
        )
    install(warehouse := reopen_warehouse(warehouse))
    return warehouse


def shuffled_columns(df):
    """Return the input column names of all Exchange nodes in the physical plan."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput.*", plan)))
    )


def test_links_and_hubs_join_satellites_without_shuffle(bucketed, no_broadcasts):
    vault = read_vault(bucketed)
    joins = [
        (
            bucketed.read(schemas.LINK).join(
                bucketed.read(schemas.SAT_SCORED_LINK), LINK_ID
            ),
            180,
        ),
        (vault.links.join(vault.link_algorithms, LINK_ID), 240),
        (
            bucketed.read(schemas.HUB_CONTENT).join(vault.contents, "hub_content_id"),
            240,
        ),
        (
            bucketed.read(schemas.HUB_CLASSIFICATION).join(
                vault.classifications, "hub_classification_id"
            ),
            240,
        ),
    ]
    for joined_df, expected_count in joins:
        assert (
            "Exchange" not in get_executed_plan(joined_df)
            and joined_df.count() == expected_count
        )


def test_bucketed_vault_views_do_not_shuffle_or_hash_text(
    spark, bucketed, no_broadcasts
):
    taxonomy_df, general_df = (
        spark.table(bucketed.name(view)) for view in (TAXONOMY_VIEW, GENERAL_VIEW)
    )
    for view_df in (taxonomy_df, general_df):
        assert shuffled_columns(view_df) & {"content", "hub_content_id"} == {
            "hub_content_id"
        }
        assert "sha2" not in get_executed_plan(view_df)
    titles_df = taxonomy_df.filter("content_type = 'feed_title'")
    assert rows_of(titles_df, "content", "classification") == [
        (title, "a, b, a, b") for title in sorted(TITLES)
    ]
    assert general_df.count() == 60 and not [
        table for table in spark.catalog.listTables(bucketed.namespace, "writing*")
    ]


def test_exported_vault_text_is_scanned_once_and_hashed_only_for_taxonomy_links(
    spark, sample_dir, no_broadcasts
):
    view_df = taxonomy_topics(read_exported_vault(spark, sample_dir))
    view_df.collect()
    plan = get_executed_plan(view_df).partition("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet \[sat_content_id", plan)) == 1
    downstream, _, upstream = plan.partition("rangepartitioning")
    assert (
        "sha2" in downstream
        and "sha2" not in upstream
        and "= taxonomy" in upstream
        and "= taxonomy" not in downstream
    )


def test_legacy_warehouse_without_digests_distinguishes_texts(
    spark, folder, monkeypatch
):
    (folder / "generation-0" / "lists=text").make()
    legacy_warehouse = Warehouse(spark, "before_the_digests", folder.path)
    upsert_algorithm(legacy_warehouse, "m", "a model")
    monkeypatch.setattr(
        vault_load,
        "with_text_keys",
        lambda df: df.selectExpr("*", "binary(NULL) AS text_key"),
    )
    VaultLoad(legacy_warehouse, SCORED_ROUTE, "one").run(
        create_df(spark, schemas.SCORED_ROWS, scored_row("A"), scored_row("B"))
    )
    for report_df in (
        spark.table(legacy_warehouse.name(TAXONOMY_VIEW)),
        sorted_taxonomy_topics(read_vault(legacy_warehouse)),
    ):
        assert rows_of(report_df.filter("content_type = 'feed_title'"), "content") == [
            ("A",),
            ("B",),
        ]


def expected_counts(route, written_count, rejected_count):
    return sorted(
        [
            *((table.name, written_count) for table in route.tables),
            (QUARANTINE, rejected_count),
        ]
    )


def test_load_counts_rows_during_write_despite_task_failures(
    spark, warehouse, monkeypatch
):
    upsert_algorithm(warehouse, "m", "a model")
    staged_df = create_df(
        spark,
        schemas.SCORED_ROWS,
        *map(scored_row, TITLES),
        scored_row(model="unknown"),
        scored_row(None),
    )
    publish = Folder.publish
    monkeypatch.setattr(
        Folder,
        "publish",
        lambda self, df, **kwargs: publish(
            self, fail_first_task_attempts(df), **kwargs
        ),
    )
    monkeypatch.setattr(
        type(staged_df),
        "agg",
        lambda *_: pytest.fail("the rows were counted by a scan"),
    )
    VaultLoad(warehouse, SCORED_ROUTE, "one").run(staged_df)
    assert rows_of(
        load_counts(warehouse), "table_name", "row_count"
    ) == expected_counts(SCORED_ROUTE, 90, 2)


@pytest.mark.parametrize(
    "table", [schemas.LINK, schemas.SAT_GENERAL_LINK], ids=lambda table: table.name
)
def test_restarted_load_stores_counts_once(spark, warehouse, crash, table):
    upsert_algorithm(warehouse, "m", "a model")
    staged_df = create_df(spark, schemas.GENERAL_ROWS, *map(general_row, TITLES))
    crash(table, after=True)
    with pytest.raises(OSError):
        VaultLoad(warehouse, GENERAL_ROUTE, "one").run(staged_df)
    assert load_counts(warehouse).isEmpty()
    for _ in range(2):
        VaultLoad(reopen_warehouse(warehouse), GENERAL_ROUTE, "one").run(staged_df)
    assert rows_of(
        load_counts(warehouse), "table_name", "row_count"
    ) == expected_counts(GENERAL_ROUTE, 30, 0)
