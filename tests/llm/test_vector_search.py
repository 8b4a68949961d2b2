"""Tests for exact and approximate vector search against a brute-force reference."""

from itertools import accumulate
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.results import assert_matches_sql, rows_of
from topicloom.llm import block_max_search, queries, queries_sql
from topicloom.llm.block_max_search import BlockIndex, exact_top_k
from topicloom.llm.cross_polytope import CrossPolytopeHash, hadamard
from topicloom.llm.nearest_neighbours import (
    NeighbourIndex,
    nearest_neighbours,
    select_valid_vectors,
)
from topicloom.llm.vector_search import TILE_VALUES, Vectors

VECTORS_SCHEMA = "vec_id long, embedding array<float>"
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 12,
    [1.0, None],
    [nan] * 12,
    [inf] * 12,
    [-inf, 1.0],
    [0.5, -0.25],
    [0.25] * 15,
]


def brute_force_top_k(vectors, k, query_stride):
    for query_id in (vec_id for vec_id in vectors if vec_id % query_stride == 0):
        scores = [
            (
                -[
                    *accumulate(
                        (a * b for a, b in zip(vectors[query_id], vector)), initial=0
                    )
                ][-1],
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def filter_finite_vectors(rows):
    return {
        vec_id: v
        for vec_id, v in rows
        if v is not None and all(x is not None and isfinite(x) for x in v)
    }


def recall(actual, expected):
    return len(
        {(query_id, *hit) for query_id, _, *hit in actual}
        & {(query_id, *hit) for query_id, _, *hit in expected}
    ) / len(expected)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    matrix = np.float32(rng.normal(size=(600, 12)) * rng.uniform(0.1, 1, (600, 1)))
    matrix[::3] = matrix[0]
    return list(enumerate([*EDGE_CASE_VECTORS * 5, *matrix.tolist()]))


@pytest.mark.parametrize("tile_values", [TILE_VALUES, 1_000])
def test_exact_search_matches_brute_force(spark, rows, tile_values):
    rows = [
        *rows,
        (1000, [2.0**24 + 2, 3 / 64]),
        (1001, [2.0**24 + 2, 1 / 64]),
        (2000, [3.0] * 15 + [2.0**100]),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame([*rows, *rows[50:60], (None, [1.0])], VECTORS_SCHEMA)
    )
    top_k_df = exact_top_k(
        df, df.filter("vec_id % 5 = 0"), k=7, block_rows=8, tile_values=tile_values
    )
    quantised = {
        vec_id: [floor(64 * x) for x in vector]
        for vec_id, vector in filter_finite_vectors(rows).items()
    }
    assert rows_of(top_k_df) == list(brute_force_top_k(quantised, 7, 5))


def test_large_components_score_exactly_until_saturation(spark):
    df = spark.createDataFrame(
        [(0, [2.0**50, 1 / 64]), (1, [1.0, 3 / 64]), (2, [-(2.0**40), 0.0])],
        VECTORS_SCHEMA,
    )
    assert rows_of(exact_top_k(df, df.filter("vec_id = 0"))) == [
        (0, 1, 1, 2**62 + 3),
        (0, 2, 2, 1 - 2**63),
    ]


def test_prunes_blocks_with_upper_bound_below_kth_score():
    matrix = np.repeat(np.eye(40) * 50, 16, axis=0) + np.random.default_rng(0).integers(
        -1, 2, (640, 40)
    )
    index = BlockIndex(Vectors(np.arange(640), matrix), block_rows=16, k=5)
    hits = index.search(Vectors(np.array([100]), matrix[[100]]))
    assert set(hits.rows // 16) == {100 // 16} and index.blocks_scored == 1


def test_prunes_tiles_with_upper_bound_below_kth_score(spark, monkeypatch):
    routed_query_dfs = []
    original_search = block_max_search.search_tiles
    rng = np.random.default_rng(0)
    monkeypatch.setattr(
        block_max_search,
        "search_tiles",
        lambda *args: routed_query_dfs.append(args[1]) or original_search(*args),
    )
    rows = list(
        enumerate(
            (
                np.eye(20)[rng.integers(20, size=800)]
                + rng.integers(-2, 3, (800, 20)) / 64
            ).tolist()
        )
    )
    df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    top_k_df = exact_top_k(
        df, df.filter("vec_id % 10 = 0"), k=5, block_rows=8, tile_values=800
    )
    assert rows_of(top_k_df) == list(
        brute_force_top_k(
            {vec_id: [floor(64 * x) for x in vector] for vec_id, vector in rows}, 5, 10
        )
    )
    num_query_tile_pairs = 80 * 20
    assert (
        sum(routed_df.count() for routed_df in routed_query_dfs)
        < num_query_tile_pairs / 3
    )


def test_exact_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_vector_search(spark, sample_dir),
        queries_sql.EXACT_VECTOR_SEARCH,
        sample_dir,
    )


def test_lsh_meets_target_recall_with_split_buckets_and_varying_vector_lengths(
    spark, rows
):
    df = with_conflicting_columns(
        spark.createDataFrame([*rows, *rows[50:60], (None, [1.0])], VECTORS_SCHEMA)
    )
    index = NeighbourIndex.build(df, tile_values=800)
    query_vectors = select_valid_vectors(df.filter("vec_id % 5 = 0"))
    probes, measured_recall = index.tune(query_vectors, k=10, recall=0.95)
    actual = rows_of(index.search(query_vectors, 10, probes))
    expected = list(
        brute_force_top_k(
            {vec_id: v for vec_id, v in filter_finite_vectors(rows).items() if any(v)},
            10,
            5,
        )
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert (
        recall(actual, expected) == pytest.approx(measured_recall)
        and measured_recall >= 0.95
    )


def test_approximate_query_reaches_90_percent_recall(spark, large_sample_dir):
    vectors = filter_finite_vectors(
        queries.read_corpus_table(spark, large_sample_dir, "embeddings")[
            "vec_id", "embedding"
        ].collect()
    )
    actual = rows_of(queries.approximate_vector_search(spark, large_sample_dir))
    assert recall(actual, list(brute_force_top_k(vectors, 20, 20))) >= 0.9


def test_returns_all_candidates_when_fewer_than_k(spark):
    df = spark.createDataFrame(
        [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [1.0, 0.5]), (3, [0.0, 0.0])],
        VECTORS_SCHEMA,
    )
    assert rows_of(nearest_neighbours(df, df.filter("vec_id = 0"), recall=0)) == [
        (0, 1, 2, 1.0),
        (0, 2, 1, -1.0),
    ]


def test_hadamard_is_orthogonal_and_probes_include_primary_bucket():
    assert (hadamard(hadamard(np.eye(16))) == 16 * np.eye(16)).all()
    lsh = CrossPolytopeHash(dims=6, bits=7, tables=3)
    matrix = np.random.default_rng(0).normal(size=(50, 6))
    assert (lsh.buckets(matrix, 5) == lsh.buckets(7 * matrix)).any(axis=2).all()
    assert sorted(lsh.buckets(matrix, 500)[0].ravel()) == list(range(3 << 7))
