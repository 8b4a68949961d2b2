"""Predict a publisher's primary tag from an entry's title embedding.

The model is a nearest-centroid classifier, which works well with hundreds of tags and few examples for most of them.
Training is a single aggregation, and inference uses matrix multiplication.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.vectors import is_valid_vector, vector_sum
from topicloom.operators.batches import vector_matrix
from topicloom.operators.cosine import VectorBlock
from topicloom.operators.tiles import map_tiles
from topicloom.schemas import TITLE

TILE_ROWS = 32_768

_ROWS_PER_STEP = 128
_TEMPERATURE = 0.05


def title_examples(entries: DataFrame, vectors: DataFrame, dims: int) -> DataFrame:
    """Return entries that have a valid title vector, with the latest as ``embedding`` and any primary ``tag``."""
    features = (
        vectors.filter(f"content_type = '{TITLE.content_type}'")
        .filter(is_valid_vector("embedding", dims))
        .groupBy("entry_id")
        .agg(F.expr("max_by(embedding, vector_id) AS embedding"))
    )
    return entries.selectExpr(
        "entry_id", "created_at", "nullif(get(tags, 0), '') AS tag"
    ).join(features, "entry_id")


def fit_tag_model(examples: DataFrame, dims: int) -> DataFrame:
    """Return one row per tag (``label``) with its number of ``examples`` and their centroid (``topic_emb``)."""
    return (
        examples.filter("tag IS NOT NULL")
        .groupBy(F.expr("tag AS label"))
        .agg(
            F.expr("min(entry_id) AS topic_id"),
            F.expr("count(*) AS examples"),
            vector_sum("embedding", dims).alias("total"),
        )
        .selectExpr(
            "* EXCEPT (total)", "transform(total, part -> part / examples) AS topic_emb"
        )
    )


def predict_tags(
    examples: DataFrame, model: DataFrame, dims: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Add ``predicted_tag`` and its ``confidence``, a softmax over all tags. Return no rows if the model is empty.

    For each example, a tile emits its top-scoring tag and a partial sum of the softmax denominator.
    """

    def score_tile(example_tile: pa.Table, tags: pa.Table) -> pa.Table:
        if not len(example_tile) or not len(tags):
            return pa.table({})
        tags, batch_results = tags.sort_by("topic_id"), []
        centroids = VectorBlock(vector_matrix(tags["topic_emb"], dims))
        for batch in example_tile.to_batches(_ROWS_PER_STEP):
            block = VectorBlock(vector_matrix(batch["embedding"], dims))
            exp_scores = np.exp(
                block.values
                @ centroids.values.T
                / np.outer(block.lengths, centroids.lengths)
                / _TEMPERATURE
            )
            batch_results.append(
                (
                    exp_scores.argmax(axis=1),
                    exp_scores.max(axis=1),
                    exp_scores.sum(axis=1),
                )
            )
        top_indices, exp_scores, exp_sums = map(np.concatenate, zip(*batch_results))
        top_tags = {
            name: tags[name].take(top_indices) for name in ("topic_id", "label")
        }
        return pa.table(
            {
                "entry_id": example_tile["entry_id"],
                **top_tags,
                "odds": exp_scores,
                "total": exp_sums,
            }
        )

    vectors = examples.filter(is_valid_vector("embedding", dims)).selectExpr(
        "entry_id", "embedding", "0 AS cell"
    )
    tags = model.filter(is_valid_vector("topic_emb", dims)).selectExpr(
        "topic_id", "label", "topic_emb", "0 AS cell"
    )
    schema = "entry_id bigint, topic_id bigint, label string, odds double, total double"
    predictions = (
        map_tiles(vectors, "entry_id", tags, "topic_id", tile_rows, score_tile, schema)
        .groupBy("entry_id")
        .agg(
            F.expr("min_by(label, (-odds, topic_id)) AS predicted_tag"),
            F.expr("max(odds) / sum(total) AS confidence"),
        )
    )
    fallback_tag = model.selectExpr("max_by(label, (examples, label))").scalar()
    return (
        examples.drop("embedding")
        .join(predictions, "entry_id", "left")
        .withColumn("predicted_tag", F.coalesce("predicted_tag", fallback_tag))
        .filter("predicted_tag IS NOT NULL")
        .fillna(0, "confidence")
    )


def tag_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the count and accuracy of the predictions that have a ground-truth ``tag``."""
    return predictions.selectExpr(
        "count(tag) AS judged", "avg(int(predicted_tag = tag)) AS accuracy"
    )
