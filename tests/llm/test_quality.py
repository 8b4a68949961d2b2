"""Tests for the positive-unlabelled (PU) quality classifier, evaluated on held-out labels."""

import random
import re
import string
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.results import evaluate, rows_of
from topicloom.llm import queries
from topicloom.llm.quality import fit_and_score, fit_quality, risk_gradient


def random_low_quality_text(rng):
    words = random_text(rng, rng.randint(40, 200)).split()
    return rng.choice(
        [
            " ".join(words[:3] * 40),
            " $$ ".join(words),
            " ".join(words).upper(),
            " 4711 ".join(words),
        ]
    )


@pytest.mark.parametrize("prior", [0.5, 0.85])
def test_detects_low_quality_text_without_negative_labels(spark, prior):
    rng = random.Random(8)
    num_positives = int(1_200 * prior)
    texts = [
        *(random_text(rng, rng.randint(40, 200)) for _ in range(num_positives)),
        *(random_low_quality_text(rng) for _ in range(1_200 - num_positives)),
    ]
    docs_df = documents(spark, [*texts, *EDGE_CASE_TEXTS]).union(
        spark.createDataFrame([(None, texts[0]), (1, texts[1])], DOCS_SCHEMA)
    )
    model = fit_quality(
        with_conflicting_columns(docs_df),
        spark.range(300).toDF("doc_id"),
        max_positives=250,
    )
    assert model.prior == pytest.approx(prior, abs=0.05)
    held_out_texts = [
        *(random_text(rng, 100) for _ in range(50)),
        random_text(rng, 2_000),
        *(random_low_quality_text(rng) for _ in range(50)),
    ]
    assert [score >= 0.7 for score in evaluate(spark, model.score, held_out_texts)] == [
        True
    ] * 51 + [False] * 50
    edge_case_scores = evaluate(spark, model.score, [*EDGE_CASE_TEXTS, "x" * 2_000_000])
    assert edge_case_scores[:3] == [0, 0, 0] and all(
        0 <= score <= 1 for score in edge_case_scores
    )


def test_scores_from_stored_features_match_scores_from_text(spark):
    rng = random.Random(3)
    docs_df = documents(
        spark,
        [
            *(random_text(rng, 80) for _ in range(90)),
            *EDGE_CASE_TEXTS,
            *(random_low_quality_text(rng) for _ in range(30)),
        ],
    )
    positives_df = spark.range(40).toDF("doc_id")
    expected_df = docs_df.select(
        "doc_id", fit_quality(docs_df, positives_df).score("text")
    )
    assert rows_of(
        fit_and_score(with_conflicting_columns(docs_df), positives_df)
    ) == rows_of(expected_df)


def test_score_is_neutral_without_positive_labels(spark):
    model = fit_quality(documents(spark, ["some text"]), spark.range(0).toDF("doc_id"))
    assert evaluate(spark, model.score, ["some text", None]) == [0.5, 0]


def test_rejects_text_with_same_style_but_different_vocabulary(spark):
    # Synthetic spam: prose in which a third of the words come from a small spam vocabulary with the same syllables.
    rng = random.Random(2)
    spam_vocab = [word for word in random_text(rng, 3_000).split() if len(word) > 6]
    clean = [random_text(rng, 150) for _ in range(1_050)]
    spam = [
        re.sub(r"\w{8}", lambda _: rng.choice(spam_vocab), random_text(rng, 150))
        for _ in range(350)
    ]
    noise = [
        re.sub(r"\w", lambda _: rng.choice(string.ascii_lowercase), text)
        for text in clean[:50]
    ]
    model = fit_quality(
        documents(spark, [*clean[50:], *spam[50:]]), spark.range(500).toDF("doc_id")
    )
    accepted = (
        np.reshape(
            evaluate(spark, model.score, [*clean[:50], *spam[:50], *noise]), (3, 50)
        )
        >= 0.7
    )
    assert (
        accepted[0].mean() >= 0.95
        and accepted[1].mean() <= 0.05
        and not accepted[2].any()
    )


def test_risk_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    positives = rng.normal(size=(7, 3))
    unlabelled = rng.normal(size=(20, 3))
    weights = rng.normal(size=3)

    def risk(weights):
        def loss(rows, sign):
            return sum(
                np.log(1 + np.exp(-sign * sum(row * weights))) for row in rows
            ) / len(rows)

        return 0.3 * loss(positives, 1) + max(
            loss(unlabelled, -1) - 0.3 * loss(positives, -1), 0
        )

    numerical_gradient = [
        (risk(weights + step) - risk(weights)) / 1e-6 for step in 1e-6 * np.eye(3)
    ]
    assert risk_gradient(weights, positives, unlabelled, 0.3, 0.3) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_query_scores_each_duplicate_row(spark, tmp_path):
    spark.createDataFrame(
        [(1, "text"), (1, "text"), (None, "")], DOCS_SCHEMA
    ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert rows_of(queries.quality_scores(spark, str(tmp_path)), "doc_id", "score") == [
        (None, 0),
        (1, 0.5),
        (1, 0.5),
    ]


def test_gradient_corrects_negative_risk():
    positives = np.array([[1.0, 0]])
    unlabelled = np.array([[0, 1.0]])
    weights = np.array([5.0, -5])
    positive_grad, unlabelled_grad = risk_gradient(
        weights, positives, unlabelled, prior=0.5, positive_weight=0.5
    )
    assert positive_grad > 0 > unlabelled_grad


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    labels = dict(
        rows_of(
            queries.read_corpus_table(spark, sample_dir, "labels"), "doc_id", "quality"
        )
    )
    rows = rows_of(queries.quality_scores(spark, sample_dir))
    assert all(
        is_held_out == (crc32(str(doc_id).encode()) % 4 == 2)
        and prediction == (score >= 0.7)
        for doc_id, is_held_out, score, prediction in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    prediction == label
                    for doc_id, is_held_out, _, prediction in rows
                    if is_held_out and labels.get(doc_id) == label
                ]
            )
            >= 0.95
        )


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, sample_dir):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "labels")
    )
    flipped_df = labels_df.selectExpr(
        "doc_id",
        "if(crc32(binary(string(doc_id))) % 4 = 2, 1 - quality, quality) AS quality",
    )
    weights = [
        queries.quality_model(*args).weights
        for args in ((docs_df, labels_df), (docs_df.repartition(13), flipped_df))
    ]
    assert np.array_equal(*weights)
