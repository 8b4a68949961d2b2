"""Test the masked language model's gradient, probabilities and training behavior."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.results import rows_of
from topicloom.llm import queries
from topicloom.llm.masked_lm import DEFAULT_OPTIMISER, fit_masked_model, token_hashes
from topicloom.llm.window_network import WindowNetwork

WORDS = [f"w{i}" for i in range(30)]
RARE_WORDS = [f"rare{i}" for i in range(40)]
# Small enough that most tokens use hashed context embeddings, share hierarchical softmax node weights
# and get their ranks from the join, and that training spans several shards.
SMALL_MODEL_OPTIONS = {
    "network": WindowNetwork(inputs=16, forks=32),
    "descent": replace(
        DEFAULT_OPTIMISER, rate=0.03, batch_size=32, shard_examples=2_000
    ),
    "averagings": 2,
}


def consecutive_words(start, length):
    return [WORDS[(start + offset) % len(WORDS)] for offset in range(length)]


def make_corpus(spark, num_partitions):
    rng = random.Random(9)
    texts = [" ".join(consecutive_words(rng.randrange(30), 200)) for _ in range(300)]
    return documents(
        spark, [*texts, " ".join(RARE_WORDS), "rare0 rare0", None, ""], num_partitions
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_masked_model(
        with_conflicting_columns(make_corpus(spark, 1)),
        broadcast_tokens=16,
        **SMALL_MODEL_OPTIONS,
    )


def test_gradient_matches_finite_differences():
    network = WindowNetwork(reach=1, inputs=5, width=2, hidden=3, forks=8, tokens=13)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=len(network.initial_weights(np.ones(7))))
    examples = np.array(
        [(rng.integers(0, 9, 2), rank) for rank in range(1, 14)], network.example
    )
    baseline = network.log_probabilities(weights, examples).mean()
    perturbed = [
        network.log_probabilities(weights + step, examples).mean()
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, examples) == pytest.approx(
        (baseline - np.array(perturbed)) / 1e-6, abs=1e-4
    )


def test_perplexity_is_low_for_learned_order_and_high_for_shuffled_text(spark, model):
    ordered = consecutive_words(7, 90)
    shuffled = random.Random(0).sample(ordered, 90)
    (_, ordered_perplexity), (_, shuffled_perplexity) = rows_of(
        model.score(documents(spark, map(" ".join, (ordered, shuffled)))),
        "doc_id",
        "pseudo_perplexity",
    )
    assert ordered_perplexity < 1.5 and shuffled_perplexity > 30


def test_weights_are_unaffected_by_partitioning_broadcast_size_and_null_ids(
    spark, model
):
    docs_df = make_corpus(spark, 48).union(
        spark.createDataFrame([(None, "w1 w1 w1"), (301, "rare0 rare0")], DOCS_SCHEMA)
    )
    assert np.array_equal(
        fit_masked_model(docs_df, **SMALL_MODEL_OPTIONS).weights, model.weights
    )


def test_scores_match_per_token_reference(spark, model):
    text = "w3 w4 rare7, W9 unseen w10 w29 rare0"
    network = model.network
    (
        embeddings,
        hidden_weights,
        hidden_bias,
        output_weights,
        output_bias,
        node_weights,
    ) = network.layers(model.weights.astype(float))
    vocabulary = dict(rows_of(model.vocabulary, "word", "rank"))
    hashes = token_hashes(pa.array([text]))[0].tolist()
    ranks = [vocabulary.get(token_hash, len(vocabulary) + 1) for token_hash in hashes]
    input_ids = [
        0,
        0,
        *(
            rank if rank < 16 else 16 + token_hash % 32
            for token_hash, rank in zip(hashes, ranks)
        ),
        0,
        0,
    ]
    classes = sorted(
        {(len(f"{rank:b}"), f"{rank:b}"[:2]) for rank in range(1, len(vocabulary) + 2)}
    )
    expected = 0
    for pos, rank in enumerate(ranks):
        context = np.concatenate(
            [embeddings[input_ids[pos + offset]] for offset in (0, 1, 3, 4)]
        )
        hidden = np.maximum(context @ hidden_weights + hidden_bias, 0)
        bits = f"{rank:b}"
        exp_logits = np.exp(output_weights @ hidden + output_bias)
        expected += np.log(
            exp_logits[classes.index((len(bits), bits[:2]))] / exp_logits.sum()
        )
        for bit_index in range(2, len(bits)):
            if (
                split_rank := int(f"{bits[:bit_index]}1".ljust(len(bits), "0"), 2)
            ) <= len(vocabulary) + 1:
                logit = (
                    node_weights[network.fork_rows(np.array([split_rank]))[0]] @ hidden
                )
                expected -= np.logaddexp(0, -logit if bits[bit_index] == "1" else logit)
    assert model.score(
        documents(spark, [text])
    ).first().log_likelihood == pytest.approx(expected, rel=1e-4)


def test_learns_from_rare_context_tokens(spark):
    rng = random.Random(4)
    phrases = [f"cue{i} {'left' if i % 2 else 'right'}" for i in range(4)]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(40)]
    frequent_word_texts = [" ".join(WORDS * 5)] * 90
    fitted_model = fit_masked_model(
        documents(spark, texts + frequent_word_texts),
        mask_rate=1.0,
        **SMALL_MODEL_OPTIONS,
    )
    eval_texts = [f"cue{i} {word}" for i in range(4) for word in ("left", "right")]
    scores = np.array(
        rows_of(
            fitted_model.score(documents(spark, eval_texts)), "doc_id", "log_likelihood"
        )
    )[:, 1]
    left_log_odds = scores[::2] - scores[1::2]
    assert left_log_odds[1::2].mean() > left_log_odds[::2].mean() + 1


def test_probabilities_sum_to_one_over_common_rare_and_unknown_tokens(spark, model):
    scored_rows = rows_of(
        model.score(documents(spark, [*WORDS, *RARE_WORDS, "unseen", "unheard"]))
    )
    probs = np.exp([log_likelihood for _, _, log_likelihood, _ in scored_rows])
    assert probs[:-1].sum() == pytest.approx(1, abs=1e-4) and probs[
        -1
    ] == pytest.approx(probs[-2], rel=1e-4)


def test_scoring_handles_edge_case_rows(spark, model):
    rows = [*enumerate([*EDGE_CASE_TEXTS, "w1, " * 300_000]), (None, "w1"), (3, "one")]
    scored_rows = rows_of(
        model.score(with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA)))
    )
    assert scored_rows[:3] == [
        (doc_id, 0, 0, None) for doc_id in range(3)
    ] and scored_rows[3][1:] == pytest.approx(scored_rows[4][1:])
    assert (
        len(scored_rows) == len(EDGE_CASE_TEXTS) + 1
        and scored_rows[-1][1] == 600_000
        and np.isfinite(scored_rows[-1][2])
    )


def test_query_scores_every_sample_document(spark, sample_dir):
    scored_df = queries.pseudo_likelihood_scores(spark, sample_dir).filter(
        "log_likelihood < 0 AND pseudo_perplexity > 1"
    )
    assert rows_of(scored_df, "doc_id") == rows_of(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    )
