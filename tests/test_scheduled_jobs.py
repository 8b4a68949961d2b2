"""Test jobs built on both classifiers: catalog runs, fallback, repairs, withdrawals, merges and related entries."""

import numpy as np
import pytest

from tests.doubles import LoggingEmbedder, count, entry, create_df, scored_row
from tests.results import rows_of, run_sql
from topicloom import schemas
from topicloom.operators.taxonomy import Taxonomy
from topicloom.plans.classify import Classifier, classify_catalog_tables
from topicloom.plans.fallback import (
    ROUTED_TOPICS,
    classify_with_fallback,
    get_pending_requests_folder,
)
from topicloom.plans.relabel import merge_labels
from topicloom.plans.vault_repair import repair_vault
from topicloom.plans.withdrawal import (
    FEED_TABLES,
    find_largest_feed,
    withdraw_feed,
    remove_feed,
)
from topicloom.queries import matching, matching_sql
from topicloom.reports.related import related_entries
from topicloom.sources.vault import EXPORTED_TABLES, read_exported_vault


def test_catalog_runs_classify_unstaged_entries_with_current_taxonomy(
    spark, warehouse, calls
):
    tables = warehouse.name("news"), warehouse.name("subjects")

    def append_and_classify(run_id, entries, topics):
        create_df(spark, schemas.ENTRIES, *entries).write.saveAsTable(
            tables[0], mode="append"
        )
        spark.createDataFrame(list(zip(topics)), "topic string").write.saveAsTable(
            tables[1], mode="append"
        )
        staged = classify_catalog_tables(
            spark,
            *tables,
            warehouse.namespace,
            Classifier(LoggingEmbedder(calls)),
            run_id
        )
        return rows_of(staged, "entry_id")

    with pytest.raises(ValueError, match="No topic"):
        append_and_classify("none", [entry(5, "A")], [None])
    assert not warehouse.has(schemas.SCORED_STAGING.name)
    assert append_and_classify("one", [], ["x", "y"]) == [(5,)]
    assert append_and_classify("two", [entry(1, "Late", hours=-9000)], ["z"]) == [(1,)]
    assert calls.items() == ["A", "Late", "x", "x", "y", "y", "z"]
    assert (
        append_and_classify("three", [], []) == []
        and count(warehouse, schemas.SCORED_STAGING.name) == 2
    )


def test_fallback_deduplicates_pending_titles_and_is_idempotent(spark, warehouse):
    entries = create_df(
        spark,
        schemas.ENTRIES,
        *map(entry, range(4), ["Fits", "Answered", "Open", "<b>Open</b>"])
    )
    base_row = {"vector_id": 1, "content_type": schemas.TITLE.content_type}
    vectors = [
        base_row | {"entry_id": 0, "embedding": [1.0, 0.0]},
        base_row | {"entry_id": 2, "embedding": [1.0, 1.0]},
    ]
    topics = (
        {"topic_id": i, "topic": "xy"[i], "topic_emb": [1.0 - i, i]} for i in range(2)
    )
    inputs = (
        create_df(spark, schemas.ENTRY_VECTORS, *vectors),
        create_df(
            spark,
            schemas.COMPLETIONS,
            {"completion_id": 1, "entry_id": 1, "choices": ["a, b"]},
        ),
        Taxonomy.from_topics(create_df(spark, schemas.TOPICS, *topics), 2),
    )
    for _ in range(2):
        routed = classify_with_fallback(warehouse, entries, *inputs, "one", cut_off=0.9)
    assert rows_of(routed, "route", "labels") == [
        ("general", ["a", "b"]),
        *[("pending", None)] * 2,
        ("taxonomy", ["x"]),
    ]
    assert rows_of(
        get_pending_requests_folder(warehouse, "one").read(format="json"), "feed_title"
    ) == [("Open",)]
    assert count(warehouse, ROUTED_TOPICS.name) == 4


def test_vault_repair_is_lossless_resumable_and_idempotent(spark, sample_dir, folder):
    vault = read_exported_vault(spark, sample_dir)
    repaired = repair_vault(vault, folder / "first")
    originals = (folder / "first" / "rewritten_lists").read()
    for table, before, after in zip(EXPORTED_TABLES[:4], vault, repaired):
        if table is schemas.CLASSIFICATIONS:
            after = after.join(originals, table.key, "left_anti").union(
                originals.join(after, table.key, "left_semi")
            )
        quarantined = (
            (folder / "first" / "quarantine" / table.name).read().drop("reason")
        )
        assert not quarantined.isEmpty() and rows_of(
            after.union(quarantined)
        ) == rows_of(before)

    existing_version = (folder / "second" / schemas.LINKS.name).publish(repaired.links)
    assert list(map(rows_of, repair_vault(repaired, folder / "second"))) == list(
        map(rows_of, repaired)
    )
    assert (folder / "second" / schemas.LINKS.name).current() == existing_version


def test_withdraw_feed_preserves_shared_texts_resumes_and_reports_deletions(
    spark, folder
):
    def build_df(table, *rows):
        return create_df(spark, table, *(dict(zip(table.columns, row)) for row in rows))

    entries = [
        (1, 7, "<b>Own</b>", "new body"),
        (2, 7, "Shared", ""),
        (3, 8, "Shared", ""),
        (4, None, "Other", ""),
    ]
    staged = [
        ("Own", "old body"),
        ("Own", "quoted"),
        ("Other", "quoted"),
        ("Shared", ""),
    ]
    texts = [
        ("s1", "own", "old body"),
        ("s2", "own", "second row"),
        ("s3", "kept", "quoted"),
        ("s4", "blank", ""),
    ]
    links = [("l1", "own", "alone"), ("l2", "own", "both"), ("l3", "kept", "both")]
    dfs = (
        build_df(schemas.ENTRIES, *entries),
        build_df(schemas.ENTRY_VECTORS, (10, 1), (11, 3)),
        build_df(schemas.COMPLETIONS, (20, 2), (21, 99)),
        create_df(
            spark,
            schemas.SCORED_ROWS,
            *(scored_row(title, feed_content=body) for title, body in staged)
        ),
        build_df(schemas.GENERAL_ROWS, ["<b>Own</b>"], ["Shared"], [None]),
        build_df(schemas.LINKS, *links),
        build_df(schemas.CONTENTS, *texts),
        build_df(
            schemas.CLASSIFICATIONS,
            ("c1", "alone"),
            ("c2", "both"),
            ("c3", "never linked"),
        ),
        build_df(schemas.LINK_ALGORITHMS, ("a1", "l1"), ("a3", "l3")),
    )
    tables = {table.name: df for table, df in zip(FEED_TABLES, dfs)}
    existing_version = (folder / "entries").publish(
        remove_feed(tables, 7)["entries"].drop("deleted")
    )
    stored = withdraw_feed(tables, find_largest_feed(tables["entries"]), folder)
    assert (folder / "entries").current() == existing_version
    assert [[row[0] for row in rows_of(df)] for df in stored.values()] == [
        *([3, 4], [11], [21], ["Other", "Shared"], [None, "Shared"]),
        *(["l3"], ["s3", "s4"], ["c2", "c3"], ["a3"]),
    ]
    assert dict(rows_of((folder / "deleted_rows").read())) == dict(
        zip(tables, [2, 1, 1, 2, 1, 2, 2, 1, 1])
    )


def test_merge_labels_applies_custom_map_and_rejects_ambiguous_mappings(
    spark, sample_dir, folder
):
    def merge(*pairs):
        label_map = spark.createDataFrame(
            list(pairs), "label string, surviving_label string"
        )
        return rows_of(
            merge_labels(read_exported_vault(spark, sample_dir), label_map, folder)
        )

    *key, (first, second), scores = next(row for row in merge() if len(row[2]) == 2)
    assert (*key, [second], scores[:1]) in merge((first, second))
    assert (
        rows_of((folder / "label_map").read()) == [(first, second)]
        and (folder / "skipped_lists").read().count() > 0
    )
    with pytest.raises(ValueError, match="more than one"):
        merge(("a", "b"), ("a", "c"))


def test_related_entries_have_high_nearest_neighbour_recall(spark, data_dir):
    entry_stories = rows_of(run_sql(matching_sql.ENTRY_STORIES, data_dir))
    unit_vectors = {
        story: np.array(vector) / np.linalg.norm(vector)
        for _, story, vector in entry_stories
    }
    actual = rows_of(matching.related_entries(spark, data_dir))
    matrix = np.array(list(unit_vectors.values()))
    num_correct = 0
    assert [row[:2] for row in actual] == [
        (entry_id, rank) for entry_id, _, _ in entry_stories for rank in range(1, 6)
    ]
    neighbours = {
        actual[i][0]: [row[2:] for row in actual[i : i + 5]]
        for i in range(0, len(actual), 5)
    }
    for entry_id, story, _ in entry_stories:
        neighbour_ids, scores = zip(*neighbours[entry_id])
        assert (
            neighbours[entry_id]
            == sorted(set(neighbours[story]), key=lambda hit: (-hit[1], hit[0]))
            and story not in neighbour_ids
        )
        assert np.allclose(
            scores,
            [unit_vectors[other] @ unit_vectors[story] for other in neighbour_ids],
            rtol=0,
            atol=1e-9,
        )
        num_correct += (
            np.array(scores) >= np.sort(matrix @ unit_vectors[story])[-6] - 1e-6
        ).sum()
    assert num_correct >= 0.93 * len(actual)


def test_related_entries_returns_all_other_stories_when_fewer_than_k(spark):
    embeddings = ([1.0, 0.0], [1.0, 0.0], [-1.0, 0.0], [0.0, 1.0])
    rows = (
        {
            "vector_id": i,
            "entry_id": i,
            "content_type": schemas.TITLE.content_type,
            "embedding": embedding,
        }
        for i, embedding in enumerate(embeddings)
    )
    result = related_entries(
        spark.range(4).toDF("entry_id"),
        create_df(spark, schemas.ENTRY_VECTORS, *rows),
        2,
        accuracy=0,
    )
    assert (
        rows_of(result.filter("entry_id < 2").drop("entry_id"))
        == [(1, 3, 0.0)] * 2 + [(2, 2, -1.0)] * 2
    )
