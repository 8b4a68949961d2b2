"""Test hard-negative mining against a brute-force reference that scores and sorts all rows for each anchor."""

import math
import random

import pytest

from tests.doubles import fail_first_task_attempts
from tests.llm.corpora import with_conflicting_columns
from tests.results import rows_of
from topicloom.llm import queries
from topicloom.llm.hard_negatives import Mining, mine_hard_negatives
from topicloom.llm.vector_search import MAX_SCORE, TILE_VALUES

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, is_anchor, mining=Mining()):
    valid_rows = {
        vec_id: ([math.floor(mining.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for anchor in sorted(filter(is_anchor, valid_rows)):
        anchor_vector, label = valid_rows[anchor]
        dot_products = {
            vec_id: sum(a * b for a, b in zip(anchor_vector, vector))
            for vec_id, (vector, _) in valid_rows.items()
            if vec_id != anchor
        }
        scores = {
            vec_id: max(min(score, MAX_SCORE), -MAX_SCORE)
            for vec_id, score in dot_products.items()
        }
        ranked_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        for positive in sorted(
            [vec_id for vec_id in ranked_ids if valid_rows[vec_id][1] == label][
                : mining.positives
            ]
        ):
            low, high = (
                mining.low_percent * scores[positive],
                mining.high_percent * scores[positive],
            )
            negatives = [
                vec_id
                for vec_id in ranked_ids
                if valid_rows[vec_id][1] != label
                and low <= 100 * scores[vec_id] <= high
            ]
            for rank, negative in enumerate(negatives[: mining.negatives], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def make_edge_case_rows():
    """Build quantized vectors with many ties, skew (one vector and one label on a third of the rows) and edge cases."""
    rng = random.Random(4)
    rows = [
        (
            vec_id,
            (
                [rng.randint(-9, 9) / 16 for _ in range(3)]
                if vec_id % 3
                else [0.5, 0.25, 0.0]
            ),
            max(rng.randint(-1, 5), 0),
        )
        for vec_id in range(-100, 300)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 3,
        [1.0],
        [1.0, None, 0.0],
        [math.nan] * 3,
        [math.inf, 0.0, 0.0],
        [-(2.0**-30)] * 3,
    ]
    large_vectors = [
        [0.25, 0.25, 0.0, 2.0**100],
        [2.0**45, 1.0, 0.0],
        [2.0**44, 2.0**-8, 0.0],
        [2.0**70, 0.0, 0.0],
    ]
    rows += [
        (1_000 + 10 * i + label, vector, label)
        for i, vector in enumerate(edge_cases + large_vectors)
        for label in (0, 1)
    ]
    opposite_rows = [(2_000, [1.0] * 3, 8), (2_001, [-1.0] * 3, 8)]
    return [
        *rows,
        rows[0],
        *opposite_rows,
        (3_000, [1.0] * 3, 9),
        (4_000, [1.0] * 3, None),
        (None, [1.0] * 3, 1),
    ]


@pytest.mark.parametrize(
    "mining, tile_values",
    [
        (Mining(), TILE_VALUES),
        (Mining(), 600),
        (Mining(2, 400, 0, 100, scale=8), 2_000),
    ],
)
def test_triplets_match_brute_force(spark, mining, tile_values):
    rows = make_edge_case_rows()
    vectors_df = with_conflicting_columns(
        fail_first_task_attempts(spark.createDataFrame(rows, VECTORS_SCHEMA))
    )
    vectors_df = vectors_df.selectExpr("*", "1 AS positives", "2 AS vector")
    result_df = mine_hard_negatives(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), mining, tile_values
    )
    expected = list(brute_force(rows, lambda vec_id: vec_id % 10 == 0, mining))
    assert rows_of(result_df) == expected
    assert (
        any(row[4:] == (0, 0) and row[3] < row[1] for row in expected)
        and max(row[5] for row in expected) > 2**53
    )


def test_score_bounds_are_inclusive_and_string_labels_are_supported(spark):
    scores = {
        1: (1, "a"),
        2: (100, "a"),
        3: (91, "b"),
        4: (90, "b"),
        5: (30, "c"),
        6: (29, "b"),
        7: (50, "a"),
    }
    rows = [
        (vec_id, [float(score)], label) for vec_id, (score, label) in scores.items()
    ]
    vectors_df = spark.createDataFrame(
        [*rows, (4, [1.0], "a")], "vec_id long, embedding array<float>, label string"
    )
    result_df = mine_hard_negatives(
        vectors_df, vectors_df.filter("vec_id = 1"), Mining(positives=1, scale=1)
    )
    assert rows_of(result_df) == [(1, 2, 1, 4, 100, 90), (1, 2, 2, 5, 100, 30)]


def test_triplets_match_brute_force_on_sample_data(spark, large_sample_dir):
    vectors_df = queries.read_corpus_table(spark, large_sample_dir, "embeddings")
    expected = list(brute_force(rows_of(vectors_df), lambda vec_id: vec_id % 100 == 0))
    assert rows_of(queries.hard_negatives(vectors_df)) == expected != []


def test_empty_input_returns_no_triplets(spark):
    assert (
        queries.hard_negatives(spark.createDataFrame([], VECTORS_SCHEMA)).collect()
        == []
    )


@pytest.mark.parametrize(
    "wrong", [{"positives": 0}, {"low_percent": 90}, {"high_percent": 101}]
)
def test_rejects_invalid_mining_config(wrong):
    with pytest.raises(ValueError):
        Mining(**wrong)
