"""Related-entry recommendations using nearest-neighbour search over entry embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.vectors import is_valid_vector
from topicloom.operators.cosine import TopK
from topicloom.operators.indexing import build_approximate_index
from topicloom.operators.matching import score_columns
from topicloom.operators.skew import salted_join_with_counts
from topicloom.operators.taxonomy import Taxonomy
from topicloom.schemas import COMBINED, TITLE
from topicloom.session import checkpoint_and_clean_shuffles


def related_entries(
    entries: DataFrame,
    vectors: DataFrame,
    dims: int,
    count: int = 5,
    accuracy: float = 0.96,
) -> DataFrame:
    """Return the ``count`` nearest other stories for each embedded entry, with ``rank`` and exact cosine ``score``.

    Each entry uses its latest valid combined-text vector, falling back to its latest valid title vector. Entries with
    identical vectors are deduplicated into one story, identified by the lowest ``entry_id`` and queried once.
    The stories are wrapped in a ``Taxonomy`` and searched through an approximate index with a target recall of
    ``accuracy``. If the probed cells yield too few neighbours, the story falls back to brute-force search.
    """
    entry_embeddings = checkpoint_and_clean_shuffles(
        vectors.filter(
            F.col("content_type").isin(TITLE.content_type, COMBINED.content_type)
            & is_valid_vector("embedding", dims)
        )
        .groupBy("entry_id")
        .agg(
            F.expr(
                f"max_by(embedding, (content_type = '{COMBINED.content_type}', vector_id)) AS embedding"
            )
        )
        .join(entries, "entry_id", "left_semi")
    )
    stories = checkpoint_and_clean_shuffles(
        entry_embeddings.groupBy("embedding").agg(
            F.min("entry_id").alias("story"), F.count("*").alias("count")
        )
    )
    corpus = Taxonomy(
        stories.selectExpr(
            "story AS topic_id", "string(story) AS label", "embedding AS topic_emb"
        ),
        dims,
    )
    top_k = TopK(count + 1)

    def search(queries: DataFrame, candidates: Taxonomy) -> DataFrame:
        neighbours_sql = f"slice(filter(found.matches, match -> match.topic_id != story), 1, {count}) AS others"
        return score_columns(
            queries, {"found": F.col("embedding")}, candidates, top_k
        ).selectExpr(*queries.columns, neighbours_sql)

    ann_results = checkpoint_and_clean_shuffles(
        search(stories, build_approximate_index(corpus, stories, top_k, accuracy))
    )
    has_k_neighbours = f"ifnull(array_size(others), 0) >= {min(count, corpus.size - 1)}"
    neighbours = ann_results.filter(has_k_neighbours).union(
        search(ann_results.filter(f"NOT {has_k_neighbours}").drop("others"), corpus)
    )
    return (
        salted_join_with_counts(
            entry_embeddings,
            checkpoint_and_clean_shuffles(neighbours),
            "embedding",
            "inner",
            ["entry_id"],
        )
        .selectExpr("entry_id", "posexplode(others) AS (place, other)")
        .selectExpr(
            "entry_id",
            "place + 1 AS rank",
            "other.topic_id AS related_entry_id",
            "other.score",
        )
    )
