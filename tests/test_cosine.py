"""Tests for in-task cosine scoring, checked against a brute-force pairwise implementation."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from topicloom.operators.cosine import ScoreBand, TopK, TopicBlock

VECTOR = st.lists(st.integers(-3, 3), min_size=3, max_size=3)
TOPICS = st.lists(
    st.tuples(st.sampled_from(["", "a", "b", "c"]), VECTOR.filter(any)),
    min_size=1,
    max_size=12,
)
PERCENT = st.sampled_from([0, 1, 10, 50, 100])
SELECTION = st.builds(ScoreBand, PERCENT, st.booleans()) | st.builds(
    TopK, st.integers(1, 15)
)


def make_topic_block(topics, selection):
    labels, vectors = zip(*topics)
    table = pa.table(
        {
            "topic_id": range(len(topics)),
            "label": labels,
            "topic_emb": list(np.array(vectors, np.float32)),
        }
    )
    return TopicBlock(
        table.take(list(reversed(range(len(topics))))), len(vectors[0]), selection
    )


def brute_force_matches(topics, vector, selection):
    if not any(vector):
        return None
    ranked = sorted(
        (
            -np.dot(vector, topic_emb)
            / (
                math.sqrt(np.dot(vector, vector))
                * math.sqrt(np.dot(topic_emb, topic_emb))
            ),
            topic_id,
            label,
        )
        for topic_id, (label, topic_emb) in enumerate(topics)
    )
    matches = [
        {"topic_id": topic_id, "label": label, "score": -neg_score}
        for neg_score, topic_id, label in ranked
    ]
    if isinstance(selection, TopK):
        return matches[: selection.count]
    max_score = matches[0]["score"]
    min_score = matches[-1]["score"]
    band = [
        match
        for match in matches
        if match["score"]
        > max_score - (max_score - min_score) * selection.percent / 100
    ]
    best_by_label = {match["label"]: match for match in reversed(band)}
    return [
        match
        for match in band
        if not selection.distinct_labels or best_by_label[match["label"]] is match
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(TOPICS, st.lists(VECTOR, min_size=1, max_size=5), SELECTION)
def test_topic_block_matches_brute_force(topics, vectors, selection):
    scored = (
        make_topic_block(topics, selection)
        .score(np.array(vectors, np.float32))
        .to_pylist()
    )
    assert [row and row["matches"] for row in scored] == [
        brute_force_matches(topics, vector, selection) for vector in vectors
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(TOPICS, VECTOR.filter(any))
def test_label_counts_match_brute_force_and_are_monotonic(topics, vector):
    bands = [ScoreBand(percent) for percent in (0, 1, 10, 50, 100)]
    (counts,) = (
        make_topic_block(topics, ScoreBand())
        .count_labels(np.array([vector], np.float32), bands)
        .to_pylist()
    )
    assert (
        counts
        == [len(brute_force_matches(topics, vector, band)) for band in bands]
        == sorted(counts)
    )


def test_scores_are_invariant_to_batching_and_scaling():
    rng = np.random.default_rng(0)
    block = make_topic_block(
        [(str(i), vector) for i, vector in enumerate(rng.normal(size=(301, 67)))],
        ScoreBand(30),
    )
    vectors = rng.normal(size=(300, 67)).astype(np.float32)
    batch_matches = block.score(vectors).field("matches").to_pylist()
    assert batch_matches == [
        block.score(vector[None, :]).field("matches")[0].as_py() for vector in vectors
    ]
    assert batch_matches == block.score(2 * vectors).field("matches").to_pylist()


def test_ranking_resolves_differences_below_float32_precision():
    topics = [
        ("far", [1, 2e-5]),
        ("near", [1, 1e-5]),
        ("nearly opposite", [-1, 2e-5]),
        ("opposite", [-1, 0]),
    ]
    (scored,) = (
        make_topic_block(topics, TopK(1))
        .score(np.array([[1, 0]], np.float32))
        .to_pylist()
    )
    assert (scored["matches"][0]["label"], scored["min_score"]) == ("near", -1)


def test_extreme_magnitudes_do_not_overflow_or_underflow():
    scored = make_topic_block([("a", [3e38, 3e38])], TopK(1)).score(
        np.array([[3e38, 3e38], [1e-44, 1e-44]], np.float32)
    )
    assert scored.field("max_score").to_pylist() == pytest.approx([1, 1])


@pytest.mark.parametrize(
    "make", [lambda: ScoreBand(-1), lambda: ScoreBand(101), lambda: TopK(0)]
)
def test_invalid_selections_raise_value_error(make):
    with pytest.raises(ValueError):
        make()
