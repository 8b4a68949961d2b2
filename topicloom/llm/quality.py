"""Document quality classifier trained with positive-unlabelled (PU) learning, using trusted documents as positives.

The corpus is unlabelled and contains an unknown fraction of positives, the class prior. The negative risk is therefore
estimated as the loss of treating the whole corpus as negative, minus the prior times that loss on trusted documents.
This estimate is unbiased, but a flexible model can drive it below zero by overfitting, so it is kept non-negative
(Kiryo et al., 2017). The prior is estimated from an initial positive-vs-unlabelled classifier: among its top-scoring
documents, the two distributions differ only by that factor (best-bin estimation, Garg et al., 2021).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.descent import AdamOptimiser
from topicloom.llm.text_content import (
    CONTENT_FEATURES,
    extract_content_features,
    fit_ngram_weights,
)
from topicloom.llm.text_style import STYLE_FEATURES, extract_style_features
from topicloom.llm.texts import TextBuffer, chunk_slices
from topicloom.operators.skew import ensure_min_partitions
from topicloom.session import checkpoint_and_clean_shuffles

MAX_POSITIVES = 50_000
MEASURES = (*STYLE_FEATURES, *CONTENT_FEATURES)

_OPTIMISER = AdamOptimiser(
    rate=0.05, batch_size=4_096, epochs=100, shard_examples=50_000
)
_PASSES = 2
_WEIGHT_DECAY = 1e-3
_KNOTS = np.float32([2, 4, 6])
_SHORT_TEXT_WORDS = 30
_BINS = 200
_LOG_WORDS_INDEX = MEASURES.index("log_words")
_PRIOR_PENALTY_WEIGHT = -2.0


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on how far each feature in ``MEASURES`` lies outside its usual range in trusted documents."""

    grams: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def features(self, raw_features: np.ndarray) -> np.ndarray:
        """Build the design matrix: an intercept plus a ramp from 0 to 1 for each raw feature, direction and knot.

        Ratio features are noisy in short texts, so their deviations are shrunk towards zero.
        """
        word_counts = np.expm1(raw_features[:, [_LOG_WORDS_INDEX]])
        deviations = (
            (raw_features - self.centre)
            / self.spread
            * np.sqrt(word_counts / (word_counts + _SHORT_TEXT_WORDS))
        )
        ramps = np.clip(
            (np.hstack([deviations, -deviations])[:, None] - _KNOTS[:, None]) / 2, 0, 1
        )
        return np.hstack(
            [
                np.ones((len(raw_features), 1), np.float32),
                ramps.reshape(len(raw_features), len(self.weights) - 1),
            ]
        )

    def scores(self, raw_features: np.ndarray) -> np.ndarray:
        return _sigmoid(
            (self.features(raw_features) * self.weights).sum(axis=1, dtype=float)
        ) * (raw_features[:, _LOG_WORDS_INDEX] > 0)

    def score(self, text: Column | str) -> Column:
        """Score each text from 0 to 1 (higher is better), without truncation. Null and blank texts score 0."""

        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(self.scores(raw_features))
                for raw_features in _extract_features(batches, self.grams)
            )

        # Marked non-deterministic only so that a filter on the score doesn't evaluate the UDF twice.
        return F.arrow_udf(score_texts, "double").asNondeterministic()(text)


def fit_quality(
    docs: DataFrame, trusted: DataFrame, max_positives: int = MAX_POSITIVES
) -> QualityModel:
    """Fit a model using all ``docs`` as unlabelled data and those whose ``doc_id`` is in ``trusted`` as positives.

    At most ``max_positives`` trusted rows are used, sampled by hash. Features come only from the untruncated text;
    other columns are ignored regardless of name. Rows are not deduplicated, rows with a null id can't be positives, and
    rows with no words are skipped. If there is no trusted text, as with empty input, the model is untrained and scores
    every non-blank text 0.5.
    """
    return _fit(*_extract_corpus_features(docs, trusted, max_positives), max_positives)


def fit_and_score(
    docs: DataFrame, trusted: DataFrame, max_positives: int = MAX_POSITIVES
) -> DataFrame:
    """Fit a model as in ``fit_quality`` and return ``doc_id`` and ``score`` for every row of ``docs``.

    Scoring reuses the features extracted for training, so texts are not read again. Null and blank texts score 0, rows
    with null or duplicate ids are preserved, and empty input returns no rows.
    """
    ngram_weights, rows = _extract_corpus_features(docs, trusted, max_positives)
    model = _fit(ngram_weights, rows, max_positives)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(len(batch))
            scores[np.asarray(batch["examples"].is_valid())] = model.scores(
                _feature_matrix(batch)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return rows.mapInArrow(
        score_batches, rows.selectExpr("doc_id", "0D AS score").schema
    )


def _extract_corpus_features(
    docs: DataFrame, trusted: DataFrame, max_positives: int
) -> tuple[np.ndarray, DataFrame]:
    """Return the n-gram weights and each row's serialised raw features in ``examples`` (null if it has no words)."""
    texts = ensure_min_partitions(docs).selectExpr("doc_id", "string(text) AS text")
    trusted_ids = (
        docs.select("doc_id")
        .join(trusted.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    sampled_ids = checkpoint_and_clean_shuffles(
        trusted_ids.orderBy(F.xxhash64("doc_id"))
        .limit(max_positives)
        .withColumn("trusted", F.lit(True))
    )
    flagged_texts = texts.join(F.broadcast(sampled_ids), "doc_id", "left").fillna(
        {"trusted": False}
    )
    ngram_weights = fit_ngram_weights(flagged_texts.drop("doc_id"))

    @F.arrow_udf("binary")
    def featurise_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for raw_features in _extract_features(batches, ngram_weights):
            yield pa.array(
                list(map(np.ndarray.tobytes, raw_features)),
                pa.binary(),
                mask=raw_features[:, _LOG_WORDS_INDEX] == 0,
            )

    return ngram_weights, checkpoint_and_clean_shuffles(
        flagged_texts.select(
            "doc_id", "trusted", featurise_texts("text").alias("examples")
        )
    )


def _fit(
    ngram_weights: np.ndarray, rows: DataFrame, max_positives: int
) -> QualityModel:
    unlabelled = rows.filter("examples IS NOT NULL").withColumn(
        "lot", F.xxhash64("doc_id", "examples")
    )
    positives = _feature_matrix(
        unlabelled.filter("trusted").orderBy("lot").limit(max_positives).toArrow()
    )
    weights = np.zeros(1 + 2 * len(MEASURES) * len(_KNOTS), np.float32)
    if not len(positives):
        return QualityModel(
            ngram_weights, np.zeros(len(MEASURES)), np.ones(len(MEASURES)), weights, 0.5
        )

    p10, median, p90 = np.float32(np.percentile(positives, [10, 50, 90], axis=0))
    model = QualityModel(
        ngram_weights,
        median,
        np.maximum((p90 - p10) / 2, np.float32(0.01)),
        _prior_weights(),
        0.0,
    )
    broadcast_positives = rows.sparkSession.sparkContext.broadcast(
        model.features(positives)
    )
    initial_model = _minimise_risk(
        model, unlabelled, broadcast_positives, positive_weight=1.0
    )
    model = replace(
        initial_model,
        prior=_estimate_prior(initial_model, unlabelled.select("examples"), positives),
    )
    model = _minimise_risk(
        model, unlabelled, broadcast_positives, positive_weight=model.prior
    )
    broadcast_positives.unpersist()
    return model


def risk_gradient(
    weights: np.ndarray,
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    positive_weight: float,
) -> np.ndarray:
    """Compute the gradient of the non-negative PU logistic risk.

    If the negative-class risk is below zero, return its negated gradient so that the next step raises it. With a prior
    of zero, this reduces to the ordinary logistic risk with all unlabelled rows treated as negatives.
    """
    positive_logits = positives @ weights
    unlabelled_logits = unlabelled @ weights
    negative_risk = (
        np.logaddexp(0, unlabelled_logits).mean()
        - prior * np.logaddexp(0, positive_logits).mean()
    )
    negative_grad = _sigmoid(unlabelled_logits) @ unlabelled / len(
        unlabelled_logits
    ) - prior * _sigmoid(positive_logits) @ positives / len(positive_logits)
    if negative_risk < 0:
        return -negative_grad
    return negative_grad - positive_weight * _sigmoid(
        -positive_logits
    ) @ positives / len(positive_logits)


def _prior_weights() -> np.ndarray:
    """Return the weight decay target, which by default penalises letter trigrams unlike those in trusted documents."""
    ramp_weights = np.zeros((len(_KNOTS), 2, len(MEASURES)), np.float32)
    ramp_weights[:, 1, MEASURES.index("familiar_letter_triples")] = (
        _PRIOR_PENALTY_WEIGHT
    )
    return np.append(np.float32(0), ramp_weights)


def _minimise_risk(
    model: QualityModel,
    unlabelled: DataFrame,
    positives: Broadcast,
    positive_weight: float,
) -> QualityModel:
    prior_weights = _prior_weights()
    num_examples = unlabelled.count()

    def build_features(data: np.ndarray) -> np.ndarray:
        return model.features(data.view(np.float32).reshape(-1, len(MEASURES)))

    def compute_gradient(
        weights: np.ndarray, unlabelled_batch: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        positive_batch = positives.value[
            rng.integers(len(positives.value), size=_OPTIMISER.batch_size // 4)
        ]
        grad = risk_gradient(
            weights, positive_batch, unlabelled_batch, model.prior, positive_weight
        )
        grad[1:] += _WEIGHT_DECAY * (weights - prior_weights)[1:]
        return grad

    weights = model.weights
    for _ in range(_PASSES):
        weights = _OPTIMISER.run(
            unlabelled,
            num_examples,
            4 * len(MEASURES),
            build_features,
            compute_gradient,
            weights,
        )
    return replace(model, weights=weights)


def _estimate_prior(
    model: QualityModel, unlabelled: DataFrame, positives: np.ndarray
) -> float:
    """Estimate the class prior using best-bin estimation.

    Returns the ratio of the unlabelled to the positive tail probability, at the score threshold that minimises the
    ratio's upper confidence bound.
    """
    positive_scores = model.scores(positives)
    edges = np.unique(
        np.quantile(positive_scores, np.arange(_BINS) / _BINS, method="lower")
    )
    histogram = (
        unlabelled.mapInArrow(partial(_bin_scores, model, edges), "bin long")
        .groupBy("bin")
        .count()
        .toArrow()
    )
    unlabelled_counts = np.bincount(
        histogram["bin"], histogram["count"], len(edges) + 1
    )
    positive_counts = np.bincount(
        np.searchsorted(edges, positive_scores, "right"), minlength=len(edges) + 1
    )
    unlabelled_tail, positive_tail = (
        np.cumsum(counts[::-1])[:-1] / counts.sum()
        for counts in (unlabelled_counts, positive_counts)
    )
    error_margin = sum(
        np.sqrt(np.log(40) / (2 * counts.sum()))
        for counts in (unlabelled_counts, positive_counts)
    )
    best_bin = np.argmin((unlabelled_tail + error_margin) / positive_tail)
    return float(min(unlabelled_tail[best_bin] / positive_tail[best_bin], 1))


def _bin_scores(
    model: QualityModel, edges: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {
                "bin": np.searchsorted(
                    edges, model.scores(_feature_matrix(batch)), "right"
                )
            }
        )


def _extract_features(
    batches: Iterator[pa.Array], ngram_weights: np.ndarray
) -> Iterator[np.ndarray]:
    text_chunks = (texts[chunk] for texts in batches for chunk in chunk_slices(texts))
    return (
        np.hstack(
            [
                extract_style_features(texts),
                extract_content_features(texts, ngram_weights),
            ]
        )
        for texts in text_chunks
    )


def _feature_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return (
        TextBuffer.of(pa.array(rows["examples"], pa.binary()))
        .data.view(np.float32)
        .reshape(-1, len(MEASURES))
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
