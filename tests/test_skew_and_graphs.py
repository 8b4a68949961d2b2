"""Test skew handling and graph algorithms with hot keys, long paths and oversized groups."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.doubles import create_df, scored_row
from tests.results import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    rows_of,
    get_reference_sql,
)
from topicloom.cli import named_queries
from topicloom.operators import skew
from topicloom.operators.cells import find_candidate_cells
from topicloom.operators.components import find_connected_components
from topicloom.operators.cosine import VectorBlock
from topicloom.operators.pairs import generate_member_pairs
from topicloom.operators.running import with_running_total
from topicloom.operators.skew import find_hot_keys, salted_join
from topicloom.operators.tiles import map_tiles
from topicloom.reports.answers import frequent_free_topics
from topicloom.reports.staged import label_cooccurrence
from topicloom.reports.synonyms import assign_topics_to_cells, topic_synonym_groups
from topicloom.reports.topic_graph import attach_to_taxonomy, free_topic_centrality
from topicloom.schemas import COMPLETIONS, SCORED_ROWS, TOPICS
from topicloom.sources.tables import read_table


def answers(spark, *topic_lists):
    rows = (
        {"completion_id": i, "choices": [", ".join(topics)]}
        for i, topics in enumerate(topic_lists)
    )
    return create_df(spark, COMPLETIONS, *rows)


def estimated_bytes(rows):
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_distributes_hot_and_null_keys_and_matches_plain_join(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(45_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup = session.range(1_000).selectExpr("id div 2 AS key", "id AS value")
    assert len(find_hot_keys(df, "key")) == 2 and find_hot_keys(df, "id") == []

    joined = salted_join(df, lookup, "key", how, ["id"])
    assert rows_of(joined) == rows_of(df.join(lookup, "key", how))
    hot_key_partitions = (
        joined.select("key", F.spark_partition_id().alias("task"))
        .filter("key = 7")
        .distinct()
    )
    assert hot_key_partitions.count() >= 6


@pytest.mark.parametrize(
    "name",
    [
        "answer_stability",
        "audit_vault_integrity",
        "calibrate_match_scores",
        "classify_by_term_weights",
        "compact_staging_reruns",
        "completion_usage",
        "consolidate_vault_contents",
        "enrich_entries_with_topics",
        "label_confusions",
        "map_free_topics_to_labels",
        "merge_synonym_labels",
        "model_scorecard",
        "repair_vault",
        "retire_algorithm",
        "stream_join_entries_completions",
        "taxonomy_candidates",
        "withdraw_feed",
    ],
)
def test_results_are_unchanged_when_nearly_all_keys_are_salted(
    spark, awkward_dir, monkeypatch, no_broadcasts, plans, name
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 2)
    query = named_queries()[name]
    result = query(spark, awkward_dir)
    assert_matches_sql(result, get_reference_sql(query), awkward_dir)
    assert any("_salt" in plan for plan in [*plans, get_executed_plan(result)])


def test_tiled_self_comparison_skips_symmetric_tiles_and_avoids_join(spark):
    def get_min_ids(left, right):
        return pa.table(
            {"ids": [sorted(min(side["id"].to_pylist()) for side in (left, right))]}
        )

    df = spark.range(400).selectExpr("id", "0 AS cell")
    tiles = map_tiles(df, "id", df, "id", 100, get_min_ids, "ids array<bigint>")
    assert (
        tiles.count() == tiles.distinct().count() == 4 * 5 // 2
        and "Join" not in get_executed_plan(tiles)
    )


def test_tiling_generates_each_member_pair_exactly_once(spark):
    groups = [list(range(size)) for size in (0, 1, 2, 3, 4, 10)]
    pairs = generate_member_pairs(
        spark.createDataFrame(
            [(len(members), members) for members in groups], "n int, members array<int>"
        ),
        "n",
        tile=3,
    )
    assert rows_of(pairs) == sorted(
        (len(members), *pair) for members in groups for pair in combinations(members, 2)
    )


def test_connected_components_handle_chains_with_random_node_ids(spark):
    nodes = random.Random(0).sample(range(-50, 50), 60)
    chains = [nodes[:40], nodes[40:59], nodes[59:]]
    edges = [(chain[0], chain[0]) for chain in chains] + [
        edge for chain in chains for edge in zip(chain, chain[1:])
    ]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert rows_of(
        find_connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    ) == sorted(expected)


def test_size_estimates_stay_bounded_across_iterations_with_hot_node(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 2)
    roots = find_connected_components(spark.range(12).selectExpr("id", "id + 1"))
    assert rows_of(roots) == [(node, 0) for node in range(1, 13)]
    assert estimated_bytes(roots).bit_length() <= 256


@pytest.mark.parametrize("tile_rows", [5, 1000])
def test_synonym_groups_are_transitive_across_tiles(spark, tile_rows):
    angles = [0.4 * step for step in range(10)] + [5.0] * 8
    rows = [
        {
            "topic_id": i,
            "topic": str(i),
            "topic_emb": [math.cos(angle), math.sin(angle)],
        }
        for i, angle in enumerate(angles)
    ]
    groups = topic_synonym_groups(
        create_df(spark, TOPICS, *rows), 2, tile_rows=tile_rows
    )
    assert rows_of(groups) == [
        (i, 0, "0", 10) if i < 10 else (i, 10, "10", 8) for i in range(18)
    ]


def make_topics_df(spark, vectors):
    rows = (
        {"topic_id": i, "topic": str(i), "topic_emb": vector}
        for i, vector in enumerate(vectors.tolist())
    )
    return create_df(spark, TOPICS, *rows)


def pairwise_cosines(vectors):
    unit_vectors = vectors / np.linalg.norm(np.float64(vectors), axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("min_cosine", [-0.5, 0, 0.5, 0.9, 0.99, 1])
def test_candidate_cells_cover_all_similar_pairs(min_cosine):
    rng = np.random.default_rng(1)
    vectors, centroids = (rng.integers(-4, 4, (count, 3)) + 0.5 for count in (600, 40))
    assigned_cells, candidate_mask = find_candidate_cells(
        VectorBlock(vectors), VectorBlock(centroids), min_cosine
    )
    assert candidate_mask[:, assigned_cells][
        pairwise_cosines(vectors) >= min_cosine
    ].all()


def test_synonym_groups_match_brute_force_with_many_duplicate_vectors(spark):
    vectors = np.float32(np.random.default_rng(2).normal(size=(450, 4)))
    vectors[::3] = vectors[0]
    adjacency = pairwise_cosines(vectors) >= 0.96
    group_ids = np.arange(len(vectors))
    for _ in vectors:
        group_ids = np.where(adjacency, group_ids, len(vectors)).min(axis=1)
    result = topic_synonym_groups(
        make_topics_df(spark, vectors), 4, min_cosine=0.96, tile_rows=60
    )
    assert rows_of(result, "topic_id", "group_id") == list(
        enumerate(group_ids.tolist())
    )


def test_topics_do_not_probe_cells_of_distant_clusters(spark):
    vectors = np.repeat(np.eye(8), 50, axis=0) + np.random.default_rng(3).normal(
        0, 0.03, (400, 8)
    )
    assignments = rows_of(
        assign_topics_to_cells(make_topics_df(spark, vectors), 8, 0.9, cells=48),
        "topic_id",
        "cell",
        "visits",
    )
    cluster_by_cell = {cell: topic // 50 for topic, cell, _ in assignments}
    assert all(
        cluster_by_cell.get(cell, topic // 50) == topic // 50
        for topic, _, probes in assignments
        for cell in probes
    )


def test_free_topics_attach_at_any_depth_and_break_ties_by_smallest_anchor(spark):
    chain = ["b", *(f"step {i:02d}" for i in range(1, 19))]
    completions = answers(
        spark, *zip(chain, chain[1:]), ["a", "tie"], ["b", "tie"], ["lost", "too"]
    )
    topics = create_df(
        spark, TOPICS, {"topic_id": 1, "topic": "x: A "}, {"topic_id": 2, "topic": "B"}
    )
    expected = [(topic, "b", hops) for hops, topic in enumerate(chain)]
    expected += [
        ("a", "a", 0),
        ("tie", "a", 1),
        ("lost", None, None),
        ("too", None, None),
    ]
    assert rows_of(attach_to_taxonomy(completions, topics)) == sorted(expected)


def test_deep_traversal_with_hot_topic_does_not_accumulate_driver_state(spark, plans):
    chain = ["a", *(f"step {i}" for i in range(1, 10))]
    leaves = range(skew.MIN_HOT_ROWS)
    completions = answers(
        spark, *zip(chain, chain[1:]), *(["a", str(i)] for i in leaves)
    )
    result = attach_to_taxonomy(
        completions, create_df(spark, TOPICS, {"topic_id": 1, "topic": "A"})
    )
    expected = [(topic, "a", hops) for hops, topic in enumerate(chain)] + [
        (str(i), "a", 1) for i in leaves
    ]
    assert rows_of(result) == sorted(expected)
    assert (
        sum("_salt" in plan for plan in plans) == 1
        and estimated_bytes(result).bit_length() <= 260
    )


def test_centrality_is_unchanged_when_vocabulary_is_too_large_to_broadcast(
    spark, awkward_dir
):
    completions = read_table(spark, awkward_dir, COMPLETIONS)
    without_broadcast = free_topic_centrality(
        completions, steps=2, max_broadcast_bytes=0
    )
    assert_rows_equal(
        rows_of(without_broadcast), rows_of(free_topic_centrality(completions, steps=2))
    )


def test_centrality_avoids_pairwise_expansion_of_large_topic_lists(spark):
    topics = [f"topic {i}" for i in range(60_000)]
    ranked = free_topic_centrality(
        answers(spark, topics[:40_000], topics[20_000:]), steps=1
    )
    summary = ranked.groupBy("neighbours").agg(F.count("*"), F.sum("centrality"))
    assert [row[:2] for row in rows_of(summary)] == [(39_999, 40_000), (59_999, 20_000)]
    assert sum(row[2] for row in rows_of(summary)) == pytest.approx(1)


def test_cooccurrence_avoids_pairwise_expansion_of_large_label_lists(spark):
    oversized_row = scored_row(
        "hot", labels=", ".join(f"label {i}" for i in range(200_000))
    )
    staged = create_df(
        spark,
        SCORED_ROWS,
        oversized_row,
        scored_row("other", labels="label 1, label 2, unshared"),
    )
    assert rows_of(label_cooccurrence(staged)) == [("label 1", "label 2", 2, 2, 2, 1.0)]


def test_frequent_topics_are_detected_in_long_tail_data(spark):
    recurring_exprs = "if(id % 3 = 0, 'hot', NULL), if(id % 200 = 0, 'edge', NULL), if(id % 260 = 0, 'below', NULL)"
    topics_expr = f"concat_ws(', ', 'rare ' || id, {recurring_exprs})"
    completions = spark.range(120_000).selectExpr(
        "id AS completion_id", f"array({topics_expr}) AS choices"
    )
    estimates = dict(
        rows_of(frequent_free_topics(completions.union(completions.limit(5_000))))
    )
    assert estimates == pytest.approx({"hot": 40_000, "edge": 600}, abs=60)


@pytest.mark.parametrize("within", [[], ["kind"]])
def test_running_totals_match_window_function(spark, within):
    df = spark.range(3_000).selectExpr(
        "hash(id) AS place", "if(id % 3 = 0, NULL, id % 50) AS kind", "id % 7 AS size"
    )
    partition_by = "PARTITION BY kind" if within else ""
    expected = df.selectExpr(
        "*",
        f"sum(size) OVER ({partition_by} ORDER BY place) - size",
        f"sum(size) OVER ({partition_by})",
    )
    assert rows_of(with_running_total(df, "size", ["place"], within)) == rows_of(
        expected
    )
