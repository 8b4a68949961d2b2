"""Propose new topics by clustering texts that score poorly against the existing taxonomy."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.vectors import dot, l2_normalise, vector_sum
from topicloom.operators.cosine import TopK
from topicloom.operators.matching import score_vectors
from topicloom.operators.taxonomy import Taxonomy
from topicloom.session import checkpoint_and_clean_shuffles


def cluster_low_score_vectors(
    vectors: DataFrame,
    taxonomy: Taxonomy,
    score_threshold: float = 0.5,
    num_clusters: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Run spherical k-means on the vectors whose ``best_score`` is below ``score_threshold``.

    Each output row includes the unit vector as ``direction`` and its ``cluster_id``.
    """
    low_score_vectors = checkpoint_and_clean_shuffles(
        score_vectors(vectors, taxonomy, TopK(1))
        .filter(F.col("max_score") < score_threshold)
        .selectExpr(
            "vector_id",
            "max_score AS best_score",
            "transform(embedding, part -> part / length) AS direction",
        )
    )
    if low_score_vectors.isEmpty():
        return low_score_vectors.limit(0).withColumn("cluster_id", F.lit(0))
    features = low_score_vectors.withColumn("features", array_to_vector("direction"))
    model = KMeans(
        k=num_clusters, distanceMeasure="cosine", predictionCol="cluster_id", seed=seed
    ).fit(features)
    return model.transform(features).drop("features")


def proposed_topics(clustered: DataFrame, dims: int) -> DataFrame:
    """Return each cluster's ``size`` and centroid (``centre``), the mean of its unit vectors."""
    return (
        clustered.groupBy("cluster_id")
        .agg(F.expr("count(*) AS size"), vector_sum("direction", dims).alias("total"))
        .selectExpr(
            "cluster_id", "size", "transform(total, part -> part / size) AS centre"
        )
    )


def with_centroid_scores(clustered: DataFrame, proposals: DataFrame) -> DataFrame:
    """Add each vector's cosine similarity to its cluster centroid as ``centre_score``."""
    # Safe to broadcast: there is one row per cluster, and the caller sets the number of clusters.
    centroids = F.broadcast(
        proposals.select("cluster_id", l2_normalise("centre").alias("centre"))
    )
    return clustered.join(centroids, "cluster_id").select(
        "vector_id",
        "best_score",
        "cluster_id",
        dot("direction", "centre").alias("centre_score"),
    )
