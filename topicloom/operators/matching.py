"""Match vectors and texts against a taxonomy by cosine similarity.

A vector's score band depends on its minimum and maximum scores, so it must be compared with every topic. Each task
computes matrix products and reduces them immediately, so (vector, topic) pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.vectors import is_valid_vector, vector_validation_error
from topicloom.models.embedders import Embedder
from topicloom.operators.batches import slice_batches, vector_matrix
from topicloom.operators.cells import IndexedTopicBlock
from topicloom.operators.cosine import SCORES_TYPE, ScoreBand, Selection, TopicBlock
from topicloom.operators.embedding import embed_batch, embedding
from topicloom.operators.taxonomy import Taxonomy
from topicloom.operators.tiled_matching import with_tiled_scores


def score_columns(
    rows: DataFrame,
    columns: Mapping[str, Column],
    taxonomy: Taxonomy,
    selection: Selection = ScoreBand(),
    model: Embedder | None = None,
) -> DataFrame:
    """Add one ``SCORES_TYPE`` column per item of ``columns``. Null or invalid inputs produce null scores.

    The input columns hold vectors, or texts if ``model`` is given. With a broadcast taxonomy, texts are embedded
    and matched in the same step, so their vectors stay local to the task.
    """
    if taxonomy.is_empty:
        no_matches = F.expr(f"CAST(struct(NULL, NULL, NULL, array()) AS {SCORES_TYPE})")
        valid = {
            name: F.isnotnull(name) if model else is_valid_vector(name, taxonomy.dims)
            for name in columns
        }
        return rows.withColumns(dict(columns)).withColumns(
            {name: F.when(valid[name], no_matches) for name in columns}
        )
    if taxonomy.broadcast is not None and (
        taxonomy.index is None or isinstance(selection, ScoreBand)
    ):
        scores = _score_with_broadcast(columns, taxonomy, selection, model)
        return rows.withColumn("_scores", scores).select(*rows.columns, "_scores.*")
    for name, column in columns.items():
        rows = with_tiled_scores(
            rows,
            name,
            embedding(column, model) if model else column,
            taxonomy,
            selection,
        )
    return rows


def score_vectors(
    vectors: DataFrame, taxonomy: Taxonomy, selection: Selection = ScoreBand()
) -> DataFrame:
    """Return rows with a valid ``embedding``, adding ``length``, ``min_score``, ``max_score`` and ``matches``."""
    scored = score_columns(
        vectors, {"scores": F.expr("embedding")}, taxonomy, selection
    )
    return scored.filter("scores IS NOT NULL").selectExpr(
        "* EXCEPT (scores)", "scores.*"
    )


def explode_matches(scored: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``matches`` into rows of ``keep_cols``, ``label``, ``topic_id``, ``rank`` and ``score``."""
    return scored.selectExpr(
        *keep_cols, "posexplode(matches) AS (place, found)"
    ).selectExpr(
        *keep_cols, "found.label", "found.topic_id", "place + 1 AS rank", "found.score"
    )


def match_vectors(
    vectors: DataFrame, taxonomy: Taxonomy, selection: Selection = ScoreBand()
) -> DataFrame:
    """Return one row per ``vector_id`` and selected topic, ranked by score and then by ``topic_id``."""
    return explode_matches(
        score_vectors(vectors.select("vector_id", "embedding"), taxonomy, selection),
        "vector_id",
    )


def entry_labels(
    vectors: DataFrame, taxonomy: Taxonomy, band: ScoreBand = ScoreBand()
) -> DataFrame:
    """Collect the distinct ``labels`` of all vectors per ``entry_id``. The array is bounded by the taxonomy size."""
    return (
        score_vectors(vectors.select("entry_id", "embedding"), taxonomy, band)
        .selectExpr("entry_id", "explode(matches.label) AS label")
        .groupBy("entry_id")
        .agg(F.expr("collect_set(label) AS labels"))
    )


def compute_band_sizes(
    vectors: DataFrame, taxonomy: Taxonomy, bands: Sequence[ScoreBand]
) -> DataFrame:
    """Return rows with a valid ``embedding``, adding a ``sizes`` array with the label count of each band."""
    if taxonomy.broadcast is None or taxonomy.is_empty:
        thresholds = F.array(
            *(band.threshold(F.col("min_score"), F.col("max_score")) for band in bands)
        )
        sizes = F.transform(
            thresholds,
            lambda cutoff: F.size(
                F.filter("matches.score", lambda score: score > cutoff)
            ),
        )
        scored = score_vectors(
            vectors, taxonomy, ScoreBand(max(band.percent for band in bands))
        )
        return scored.select(*vectors.columns, sizes.alias("sizes"))

    # Wide bands contain dozens of labels, so counting them in the UDF is much cheaper than returning them.
    topics, dims = taxonomy.broadcast, taxonomy.dims

    def count_labels(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block = TopicBlock(topics.value, dims, ScoreBand())
        for batch in slice_batches(batches, block.batch_rows):
            yield block.count_labels(vector_matrix(batch, dims), bands)

    sizes = F.arrow_udf(count_labels, "array<int>").asNondeterministic()("embedding")
    return vectors.withColumn("sizes", sizes).filter("sizes IS NOT NULL")


def unusable_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    """Return the rows excluded from matching, with the validation error in ``reason``."""
    return vectors.withColumn(
        "reason", vector_validation_error("embedding", dims)
    ).filter("reason IS NOT NULL")


def _score_with_broadcast(
    columns: Mapping[str, Column],
    taxonomy: Taxonomy,
    selection: Selection,
    model: Embedder | None,
) -> Column:
    names = list(columns)
    topics = taxonomy.broadcast
    dims = taxonomy.dims
    index = taxonomy.index

    def score_topics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if index:
            block = IndexedTopicBlock(topics.value, dims, selection, index)
        else:
            block = TopicBlock(topics.value, dims, selection)
        to_matrix = partial(embed_batch, model.load()) if model else vector_matrix
        for batch in slice_batches(batches, block.batch_rows):
            yield pa.StructArray.from_arrays(
                [block.score(to_matrix(column, dims)) for column in batch.flatten()],
                names,
            )

    result_type = f"struct<{', '.join(f'{name}: {SCORES_TYPE}' for name in names)}>"
    inputs = F.struct(*(column.alias(name) for name, column in columns.items()))
    return F.arrow_udf(score_topics, result_type).asNondeterministic()(inputs)
