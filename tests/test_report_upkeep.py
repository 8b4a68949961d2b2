"""Test incremental taxonomy report updates against full rebuilds, including retractions, retries and crashes."""

from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.doubles import create_df, reopen_warehouse, scored_row
from tests.results import rows_of
from topicloom.operators.facts import SCORED_ROUTE
from topicloom.plans.registry import upsert_algorithm
from topicloom.plans.report_upkeep import (
    CHANGED_ROWS,
    LEDGER,
    SNAPSHOTS,
    TEXTS,
    AlgorithmRetired,
    LoadsAdded,
    LoadsTakenBack,
    TaxonomyReport,
)
from topicloom.plans.vault_load import VaultLoad
from topicloom.reports.vault import label_counts
from topicloom.reports.views import skipped_lists
from topicloom.schemas import SCORED_ROWS
from topicloom.sources.vault import read_exported_vault

COLUMNS = ("content", "content_type", "algorithm_id", "label", "mentions")
MARCH = datetime(2024, 3, 1, tzinfo=UTC)
MAY = datetime(2024, 5, 1, tzinfo=UTC)
MODEL = "Random Vectors"


def load(warehouse, load_id, *rows):
    """Load scored rows into the vault and return a timestamp taken just before the load."""
    upsert_algorithm(warehouse, "m", "a model")
    start_time = datetime.now(UTC)
    VaultLoad(warehouse, SCORED_ROUTE, load_id).run(
        create_df(warehouse.spark, SCORED_ROWS, *rows)
    )
    return start_time


def collect_title_rows(rows, *columns):
    return rows_of(rows.filter("content_type = 'feed_title'"), *columns)


def test_report_matches_full_rebuild_after_each_change(
    spark, warehouse, sample_dir, no_broadcasts
):
    vault = read_exported_vault(spark, sample_dir)
    report = TaxonomyReport(warehouse, vault, fold_share=0.9)
    loaded_at = F.col("created_at")
    steps = [
        (LoadsAdded(until=MAY), loaded_at < MAY),
        (LoadsAdded(since=MARCH), F.lit(True)),
        (AlgorithmRetired(MODEL), F.lit(True)),
        (LoadsTakenBack(until=MAY), loaded_at >= MAY),
        (LoadsAdded(MARCH, MAY), loaded_at >= MARCH),
    ]
    for change_number, (change, link_filter) in enumerate(steps, 1):
        report.apply(change_number, change)
        active_algorithms = vault.algorithms.filter(
            f"algorithm_id != '{MODEL}' OR {change_number} < 3"
        )
        rebuilt = label_counts(
            vault._replace(
                links=vault.links.filter(link_filter), algorithms=active_algorithms
            )
        )
        assert rows_of(report.rows(), *COLUMNS) == rows_of(rebuilt, *COLUMNS) != []
    assert 1 < len(warehouse.stored(SNAPSHOTS)) < len(steps)
    assert rows_of(report.log().select("change_number").distinct()) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    initial_vault = vault._replace(links=vault.links.filter(loaded_at < MAY))
    assert (
        rows_of(report.skipped(1).read()) == rows_of(skipped_lists(initial_vault)) != []
    )


def test_addition_reads_only_new_loads_and_retraction_reads_none(warehouse):
    load(warehouse, "first", scored_row("T"))
    cutoff = load(warehouse, "second", scored_row("T", labels='["a", ""]'))
    report = TaxonomyReport(warehouse, warehouse)
    report.apply(1, LoadsAdded(until=cutoff))
    # Corrupt the first load's satellite files so that any attempt to read them fails.
    for path in Path(urlparse(warehouse.folder.path).path).glob(
        "sat_*/load_id=first/**/*.parquet"
    ):
        path.write_bytes(b"no longer Parquet")
    report.apply(2, LoadsAdded(since=cutoff))
    change_log = TaxonomyReport(warehouse, source=None).apply(
        3, LoadsTakenBack(until=cutoff)
    )
    expected = [
        (1, "a", 0, 1),
        (1, "b", 0, 1),
        (2, "", 0, 1),
        (2, "a", 1, 2),
        (3, "a", 2, 1),
        (3, "b", 1, 0),
    ]
    assert (
        collect_title_rows(
            change_log, "change_number", "label", "old_count", "new_count"
        )
        == expected
    )


def test_change_is_applied_exactly_once_despite_crash_after_each_write(
    warehouse, crash
):
    load(warehouse, "first", scored_row("T"), scored_row("T"))
    for table in (TEXTS, LEDGER, CHANGED_ROWS):
        crash(table, after=True)
        with pytest.raises(OSError):
            TaxonomyReport(reopen_warehouse(warehouse), warehouse).apply(
                1, LoadsAdded()
            )
    report = TaxonomyReport(reopen_warehouse(warehouse), warehouse)
    for _ in range(2):
        assert collect_title_rows(
            report.apply(1, LoadsAdded()), "label", "old_count", "new_count"
        ) == [("a", 0, 2), ("b", 0, 2)]
    assert collect_title_rows(report.rows(), "content", "label", "mentions") == [
        ("T", "a", 2),
        ("T", "b", 2),
    ]
    for change_number, expected_error in (
        (1, "Change 1 is LoadsAdded"),
        (3, "next change is number 2"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            report.apply(change_number, AlgorithmRetired("m"))
