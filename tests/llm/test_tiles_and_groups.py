"""Tests for tiling skewed groups without losing pairs and for finding connected components across tasks."""

import random
from itertools import pairwise, product

import pyarrow as pa
import pytest

from tests.llm.corpora import reference_connected_components
from tests.results import rows_of
from topicloom.llm import tiles
from topicloom.llm.documents import deduplicate_by_id
from topicloom.llm.groups import connected_components


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_bounded_tiles_emit_each_pair_once_unless_both_rows_are_settled(
    spark, monkeypatch, broadcast_bytes
):
    def emit_pairs(batch, offsets):
        for start, stop in pairwise(offsets):
            tile = batch[start:stop].to_pylist()
            pairs = [
                (a["id"], b["id"], len(tile))
                for a, b in product(tile, tile)
                if a["stored"] and b["probing"]
            ]
            if pairs:
                yield pa.record_batch(
                    list(map(list, zip(*pairs))), ["stored", "probe", "rows"]
                )

    monkeypatch.setattr(tiles, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(10)
    rows = [
        (
            max(i - 300, 0) // 5,
            i,
            1,
            i % 3 > 0,
            i % 3 < 2,
            i < 300 and rng.random() < 0.5,
        )
        for i in range(400)
    ]
    df = spark.createDataFrame(
        rows,
        "group long, id long, load int, stored boolean, probing boolean, settled boolean",
    )
    actual = rows_of(
        tiles.map_tiles(df, emit_pairs, "stored long, probe long, rows long", limit=20)
    )
    expected = [
        (a[1], b[1])
        for a, b in product(rows, rows)
        if a[0] == b[0] and a[3] and b[4] and not (a[5] and b[5])
    ]
    assert [pair[:2] for pair in actual] == expected and max(
        size for *_, size in actual
    ) <= 60


def test_groups_are_not_split_across_arrow_batches(spark):
    def emit_group_sizes(batch, offsets):
        yield pa.record_batch({"rows": offsets[1:] - offsets[:-1]})

    df = spark.range(7 * 30_000).selectExpr("id div 7 AS group")
    assert rows_of(
        tiles.map_groups(df, ["group"], emit_group_sizes, "rows long")
        .groupBy("rows")
        .count()
    ) == [(7, 30_000)]


def test_components_spanning_tasks_are_labelled_with_min_node_id(spark):
    rng = random.Random(11)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *((rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task=20
    )
    assert rows_of(components_df) == [
        (node, min_node)
        for node, min_node in reference_connected_components(range(400), edges).items()
        if node != min_node
    ]


def test_logs_counts_of_rows_dropped_for_null_or_duplicate_ids(spark, caplog):
    docs_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (1, "b"), (None, "c")], "doc_id long, text string"
    )
    assert (
        rows_of(deduplicate_by_id(docs_df)) == [(1, "b")]
        and "1 rows without a doc_id and 2 whose" in caplog.text
    )
