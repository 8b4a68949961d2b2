"""Calibrate match scores to the probability that the top label is correct, using publisher tags as ground truth."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.operators.cosine import TopK
from topicloom.operators.matching import score_vectors
from topicloom.operators.skew import salted_join
from topicloom.operators.taxonomy import Taxonomy

BUCKETS_PER_UNIT = 50


def score_bucket(score: str) -> Column:
    return F.expr(f"int(floor({BUCKETS_PER_UNIT} * {score} + 0.5))")


def fit_calibration(
    vectors: DataFrame, entries: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Return ``vectors``, ``hits`` and a non-decreasing ``probability`` per content type and ``score_bucket``."""
    tagged_entries = entries.select("entry_id", "tags").filter(
        "exists(tags, tag -> tag != '')"
    )
    top_matches = score_vectors(vectors, taxonomy, TopK(1)).selectExpr(
        "vector_id", "entry_id", "content_type", "inline(matches)"
    )
    counts = (
        salted_join(
            top_matches, tagged_entries, "entry_id", "inner", ["vector_id"], hot=vectors
        )
        .groupBy("content_type", score_bucket("score").alias("score_bucket"))
        .agg(
            F.expr("count(*) AS vectors"),
            F.expr("count_if(array_contains(tags, label)) AS hits"),
        )
    )
    # Cosine similarity is in [-1, 1], so each content type has at most about 100 rows.
    return counts.groupBy("content_type").applyInArrow(
        _isotonic_fit, f"{counts.schema.toDDL()}, probability double"
    )


def _isotonic_fit(counts: pa.Table) -> pa.Table:
    """Fit an isotonic regression to the bucket hit rates using the pool adjacent violators algorithm (PAVA)."""
    counts = counts.sort_by("score_bucket")
    pools: list[tuple[int, int, int]] = []
    for hits, total in zip(counts["hits"].to_pylist(), counts["vectors"].to_pylist()):
        num_buckets = 1
        while pools and pools[-1][0] * total > hits * pools[-1][1]:
            hits, total, num_buckets = (
                sum(pair) for pair in zip(pools.pop(), (hits, total, num_buckets))
            )
        pools.append((hits, total, num_buckets))
    hit_rates = [
        hits / total for hits, total, num_buckets in pools for _ in range(num_buckets)
    ]
    return counts.append_column("probability", pa.array(hit_rates, pa.float64()))


def with_probability(matches: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add the calibrated ``probability`` for each row's ``content_type`` and ``score``.

    Buckets unseen in training fall back to the nearest lower bucket, or to the lowest bucket if there is none.
    """
    bucket_window = "OVER (PARTITION BY content_type ORDER BY score_bucket)"
    bucket_lookup = calibration.selectExpr(
        "content_type",
        "probability",
        f"if(row_number() {bucket_window} = 1, {-BUCKETS_PER_UNIT}, score_bucket) AS low",
        f"lead(score_bucket, 1, {BUCKETS_PER_UNIT + 1}) {bucket_window} - 1 AS high",
    ).selectExpr(
        "content_type", "explode(sequence(low, high)) AS score_bucket", "probability"
    )
    bucketed = matches.withColumn("score_bucket", score_bucket("score"))
    return bucketed.join(
        bucket_lookup, ["content_type", "score_bucket"], "left"
    ).select(*matches.columns, "probability")
