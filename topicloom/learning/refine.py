"""Iteratively refine topic vectors towards the centroids of their assigned entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.vectors import dot, l2_normalise, vector_sum
from topicloom.operators.cosine import TopK
from topicloom.operators.matching import score_vectors
from topicloom.operators.taxonomy import Taxonomy, filter_valid_topics
from topicloom.session import checkpoint_and_clean_shuffles


def refine_topic_vectors(
    vectors: DataFrame, topics: DataFrame, dims: int, passes: int = 5
) -> DataFrame:
    """Return topics with refined vectors, their ``members`` count from the last pass and ``cosine_to_original``.

    Topics are deduplicated by vector. Each pass assigns every vector to its nearest topic, then updates the topic to
    the normalised sum of its original unit vector and the mean of its members' unit vectors. Including the original
    limits drift.
    """
    original_topics = checkpoint_and_clean_shuffles(
        filter_valid_topics(topics, dims)
        .groupBy("topic_emb")
        .agg(F.expr("min(struct(topic_id, topic, added_at)) AS kept"))
        .select("kept.*", l2_normalise("topic_emb").alias("original"))
    )
    current_topics = original_topics.selectExpr(
        "*", "original AS topic_emb", "0L AS members"
    )
    for _ in range(passes):
        member_stats = (
            score_vectors(
                vectors.select("embedding"),
                Taxonomy.from_topics(current_topics, dims),
                TopK(1),
            )
            .groupBy(F.expr("get(matches, 0).topic_id AS topic_id"))
            .agg(
                F.expr("count(*) AS members"),
                vector_sum("embedding", dims, "length").alias("total"),
            )
        )
        updated_vector = l2_normalise(
            "zip_with(original, total, (own, pull) -> own + pull / members)"
        )
        current_topics = original_topics.join(
            member_stats, "topic_id", "left"
        ).withColumn("topic_emb", F.coalesce(updated_vector, "original"))
    return current_topics.withColumn(
        "cosine_to_original", dot("topic_emb", "original")
    ).selectExpr(
        "topic_id",
        "topic",
        "added_at",
        "CAST(topic_emb AS array<float>) AS topic_emb",
        "ifnull(members, 0) AS members",
        "cosine_to_original",
    )
