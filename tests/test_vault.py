"""Tests for vault loading and maintenance, including failures and retries."""

from uuid import UUID

import pytest

from tests.doubles import (
    count,
    create_df,
    general_row,
    fail_first_task_attempts,
    reopen_warehouse,
    scored_row,
)
from tests.results import get_executed_plan, rows_of
from topicloom import schemas
from topicloom.operators.facts import (
    GENERAL_ROUTE,
    MAX_LISTED_MODELS,
    SCORED_ROUTE,
    screen,
    unpivot_staged_facts,
)
from topicloom.plans.job_runs import record_jobs
from topicloom.plans.registry import upsert_algorithm
from topicloom.plans.vault_load import RejectedRowsError, VaultLoad, load_all
from topicloom.plans.vault_merge import import_vault, merge_staging
from topicloom.plans.vault_upkeep import (
    consolidate_contents,
    retire_algorithm,
    remove_algorithm,
)
from topicloom.queries.vault import general_topics_view, taxonomy_topics_view
from topicloom.reports.loads import reconcile, read_complete_links
from topicloom.reports.vault import with_text_keys
from topicloom.reports.views import GENERAL_VIEW, TAXONOMY_VIEW, skipped_lists
from topicloom.sources.tables import read_table
from topicloom.sources.vault import LINK_ID, read_exported_vault, read_vault


@pytest.fixture
def registered(warehouse):
    upsert_algorithm(warehouse, "m", "a model")
    return warehouse


@pytest.fixture
def scored(spark):
    return create_df(
        spark,
        schemas.SCORED_ROWS,
        scored_row(),
        scored_row(),
        scored_row(model="M"),
        scored_row(feed_content=None),
    )


@pytest.fixture
def general(spark):
    return create_df(spark, schemas.GENERAL_ROWS, general_row())


@pytest.fixture
def exported(spark, awkward_dir):
    return read_exported_vault(spark, awkward_dir)


def test_retry_is_idempotent_and_new_load_appends(spark, registered, scored, general):
    for load_id in ("one", "one", "two"):
        load_all(registered, scored, general, load_id)
    assert set(rows_of(reconcile(registered).drop("table_name"))) == {
        ("taxonomy", 12, 12, 0),
        ("general", 2, 2, 0),
    }
    assert (
        rows_of(spark.table(registered.name(GENERAL_VIEW))) == [("T", "m", '["x"]')] * 2
    )
    assert rows_of(
        spark.table(registered.name(TAXONOMY_VIEW)), "content", "classification"
    ) == [(content, ", ".join(["a, b"] * 4)) for content in ("C", "T", "T.C")]
    rejected_df = VaultLoad(registered, SCORED_ROUTE, "one").quarantine.read()
    assert rows_of(rejected_df, "model_name", "reason") == [
        ("M", "unregistered model"),
        ("m", "missing feed_content"),
    ]


def test_strict_load_fails_before_any_write(spark, registered, general):
    valid_df = create_df(spark, schemas.SCORED_ROWS, scored_row())
    unregistered_df = general.union(
        create_df(spark, schemas.GENERAL_ROWS, general_row(model="m "))
    )
    with pytest.raises(RejectedRowsError, match="unregistered model"):
        VaultLoad(registered, GENERAL_ROUTE, "one").run(unregistered_df, strict=True)
    with pytest.raises(RejectedRowsError, match="unregistered model"):
        load_all(registered, valid_df, unregistered_df, "one", strict=True)
    assert (
        registered.folder.find("*/load_id=*")
        == registered.folder.find("quarantine")
        == []
    )


@pytest.mark.parametrize(
    "table",
    [schemas.SAT_CONTENT, schemas.HUB_CLASSIFICATION, schemas.SAT_SCORED_LINK],
    ids=lambda t: t.name,
)
def test_interrupted_load_is_hidden_from_view_and_resumes_with_same_keys(
    registered, scored, crash, table
):
    crash(table)
    with pytest.raises(OSError):
        VaultLoad(registered, SCORED_ROUTE, "one").run(scored)
    assert count(registered, TAXONOMY_VIEW) == 0
    written_links = rows_of(registered.read(schemas.LINK), *schemas.LINK.columns)

    restarted = reopen_warehouse(registered)
    VaultLoad(restarted, SCORED_ROUTE, "one").run(scored)
    assert (
        rows_of(read_complete_links(restarted, SCORED_ROUTE), *schemas.LINK.columns)
        == written_links
        and len(written_links) == 6
    )


def test_write_task_failures_leave_no_duplicate_or_mismatched_keys(spark, registered):
    staged_df = create_df(
        spark, schemas.GENERAL_ROWS, *[general_row()] * 25_000
    ).coalesce(2)
    VaultLoad(registered, GENERAL_ROUTE, "one").run(fail_first_task_attempts(staged_df))
    assert (
        read_complete_links(registered, GENERAL_ROUTE).count()
        == count(registered, schemas.SAT_CONTENT.name)
        == 25_000
    )


@pytest.mark.parametrize("other_models", [0, MAX_LISTED_MODELS])
def test_validation_is_consistent_for_small_and_large_registries(
    spark, scored, other_models
):
    registry_df = spark.range(other_models + 1).selectExpr(
        "if(id = 0, 'm', string(id)) AS algorithm_id"
    )
    accepted_df, rejected_df = screen(scored, registry_df, SCORED_ROUTE)
    assert accepted_df.columns == scored.columns and accepted_df.count() == 2
    assert rows_of(rejected_df, "reason") == [
        ("missing feed_content",),
        ("unregistered model",),
    ]


def test_load_generates_unique_keys_without_shuffle(spark, registered, plans):
    staged_df = create_df(spark, schemas.GENERAL_ROWS, *[general_row()] * 500)
    for load_id in ("one", "two"):
        VaultLoad(registered, GENERAL_ROUTE, load_id).run(staged_df)
    keys = [
        key
        for table in GENERAL_ROUTE.tables
        for (key,) in rows_of(registered.read(table), table.key)
    ]
    assert len(set(map(UUID, keys))) == 2 * 6 * 500 and not any(
        "hashpartitioning" in plan for plan in plans
    )


def test_skewed_text_is_range_partitioned_and_aggregated_in_link_order_without_rehashing(
    spark, registered
):
    staged_df = create_df(
        spark, schemas.SCORED_ROWS, *(scored_row(labels=f'["{i}"]') for i in range(300))
    )
    VaultLoad(registered, SCORED_ROUTE, "one").run(staged_df)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    view_df = session.table(registered.name(TAXONOMY_VIEW))
    assert "sha2(" not in get_executed_plan(
        view_df
    ) and "rangepartitioning" in get_executed_plan(view_df)
    assert (
        rows_of(view_df, "classification") == [(", ".join(map(str, range(300))),)] * 3
    )


def test_staging_is_unpivoted_in_one_scan(spark, awkward_dir):
    plan = get_executed_plan(
        unpivot_staged_facts(
            read_table(spark, awkward_dir, schemas.SCORED_ROWS), SCORED_ROUTE
        )
    )
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_comma_separated_lists_are_stored_but_skipped_by_view_and_reported(
    spark, registered
):
    VaultLoad(registered, SCORED_ROUTE, "one").run(
        create_df(
            spark,
            schemas.SCORED_ROWS,
            scored_row(labels="a, b"),
            scored_row(labels="[]"),
        )
    )
    assert (
        count(registered, schemas.LINK.name) == 6
        and count(registered, TAXONOMY_VIEW) == 0
    )
    assert (
        rows_of(skipped_lists(read_vault(registered)), "classification")
        == [("a, b",)] * 3
    )


def test_merge_staging_is_idempotent(registered, scored):
    assert (
        rows_of(merge_staging(registered, scored, SCORED_ROUTE, "one"), "staged_rows")
        == [(2,)] * 3
    )
    assert merge_staging(registered, scored, SCORED_ROUTE, "two").isEmpty()
    assert count(registered, schemas.LINK.name) == 3


def test_import_preserves_rows_and_reconcile_detects_orphans(warehouse, exported):
    import_vault(warehouse, exported, "existing")
    expected_vault = exported._replace(contents=with_text_keys(exported.contents))
    assert [rows_of(df) for df in read_vault(warehouse)] == [
        rows_of(df) for df in expected_vault
    ]
    link_ids, model_ids = (
        {key for (key,) in rows_of(df, df.columns[0])}
        for df in (exported.links, exported.algorithms)
    )
    orphan_flags = [
        link_id not in link_ids or model_id not in model_ids
        for link_id, model_id in rows_of(exported.link_algorithms, LINK_ID, "algorithm")
    ]
    assert (
        sum(orphans for (orphans,) in rows_of(reconcile(warehouse), "orphan_rows"))
        == sum(orphan_flags)
        > 0
    )


def test_record_jobs_inserts_only_new_rows(warehouse, exported):
    record_jobs(
        warehouse,
        exported._replace(links=exported.links.filter("provenance = 'general'")),
        "one",
    )
    record_jobs(warehouse, exported, "two")
    jobs = rows_of(record_jobs(warehouse, exported, "three"), "hub_job_id", "job_links")
    for table in (schemas.HUB_JOB, schemas.SAT_JOB):
        assert rows_of(warehouse.read(table), "hub_job_id") == [
            (job_id,) for job_id, _ in jobs
        ]
    assert rows_of(warehouse.read(schemas.LINK_JOB).groupBy("hub_job_id").count()) == [
        job for job in jobs if job[1]
    ]


def test_retire_algorithm_resumes_after_interruption_and_is_idempotent(
    exported, folder
):
    expected_vault = remove_algorithm(exported, "Random Vectors")
    partial_output = (folder / schemas.LINK_ALGORITHMS.name).publish(
        expected_vault.link_algorithms
    )
    updated_vault = retire_algorithm(exported, "Random Vectors", folder)
    assert (folder / schemas.LINK_ALGORITHMS.name).current() == partial_output
    assert list(
        map(rows_of, remove_algorithm(updated_vault, "Random Vectors"))
    ) == list(map(rows_of, expected_vault))


def test_consolidation_preserves_link_to_hub_referential_integrity(exported, folder):
    link_mapping_df = consolidate_contents(exported, folder)
    links_df, hubs_df, contents_df = (
        (folder / table.name).read()
        for table in (schemas.LINKS, schemas.HUB_CONTENT, schemas.CONTENTS)
    )
    assert rows_of(links_df, LINK_ID, "hub_content_id") == rows_of(
        link_mapping_df, LINK_ID, "hub_content_id"
    )
    assert rows_of(links_df.drop("hub_content_id")) == rows_of(
        exported.links.drop("hub_content_id")
    )
    referenced_keys = {
        *rows_of(links_df, "hub_content_id"),
        *rows_of(contents_df, "hub_content_id"),
    }
    assert rows_of(hubs_df, "hub_content_id") == sorted(referenced_keys)


@pytest.mark.parametrize(
    ("query", "view"),
    [(taxonomy_topics_view, TAXONOMY_VIEW), (general_topics_view, GENERAL_VIEW)],
)
def test_views_over_exported_tables_can_be_queried_by_name(
    spark, awkward_dir, query, view
):
    assert (
        rows_of(query(spark, awkward_dir))
        == rows_of(spark.sql(f"SELECT * FROM {view}"))
        != []
    )
