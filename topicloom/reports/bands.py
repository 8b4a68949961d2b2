"""Score band diagnostics. These reports do not shuffle vectors when the taxonomy is broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.operators.cosine import ScoreBand
from topicloom.operators.matching import (
    compute_band_sizes,
    score_columns,
    score_vectors,
)
from topicloom.operators.taxonomy import Taxonomy


def score_thresholds(
    vectors: DataFrame, taxonomy: Taxonomy, percent: float = 10
) -> DataFrame:
    """Return each valid vector's score range, ``threshold`` and number of topics above it (``band_topics``)."""
    band = ScoreBand(percent, distinct_labels=False)
    threshold = band.threshold(F.col("min_score"), F.col("max_score")).alias(
        "threshold"
    )
    scored = score_vectors(vectors, taxonomy, band).filter("max_score IS NOT NULL")
    return scored.select(
        "vector_id",
        "min_score",
        "max_score",
        threshold,
        F.expr("bigint(size(matches)) AS band_topics"),
    )


def band_percent_sweep(
    vectors: DataFrame, taxonomy: Taxonomy, percents: Sequence[int]
) -> DataFrame:
    """Aggregate label counts by content type and band percent in a single pass over the vectors."""
    stack_args = ", ".join(
        f"{percent}, sizes[{index}]" for index, percent in enumerate(percents)
    )
    return (
        compute_band_sizes(
            vectors, taxonomy, [ScoreBand(percent) for percent in percents]
        )
        .selectExpr(
            "content_type", f"stack({len(percents)}, {stack_args}) AS (percent, labels)"
        )
        .groupBy("content_type", "percent")
        .agg(
            F.expr("count(*) AS vectors"),
            F.expr("sum(labels) AS total_labels"),
            F.expr("bigint(max(labels)) AS max_labels"),
            F.expr("count_if(labels = 1) AS single_label_vectors"),
        )
    )


def label_changes(
    vectors: DataFrame, old: Taxonomy, new: Taxonomy, band: ScoreBand = ScoreBand()
) -> DataFrame:
    """Return the labels each vector ``gained`` or ``lost`` between two taxonomies, with their ``score``."""

    def build_diff_sql(left: str, right: str, change_type: str) -> str:
        unmatched = f"filter({left}.matches, m -> array_contains({right}.matches.label, m.label) IS NOT TRUE)"
        change_struct = (
            f"(m.label AS label, '{change_type}' AS change, m.score AS score)"
        )
        return f"ifnull(transform({unmatched}, m -> {change_struct}), array())"

    for output_column, taxonomy in (("old_scores", old), ("new_scores", new)):
        vectors = score_columns(
            vectors, {output_column: F.expr("embedding")}, taxonomy, band
        )
    gained = build_diff_sql("new_scores", "old_scores", "gained")
    lost = build_diff_sql("old_scores", "new_scores", "lost")
    return vectors.selectExpr("vector_id", f"inline({gained} || {lost})")
