"""The topics that vectors are matched against, prepared once and reused across matching operations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from topicloom.functions.text import topic_label
from topicloom.functions.vectors import is_valid_vector
from topicloom.models.embedders import Embedder
from topicloom.operators.cells import TopicIndex
from topicloom.operators.embedding import embedding
from topicloom.session import checkpoint_and_clean_shuffles

MAX_BROADCAST_BYTES = 64 << 20


def filter_valid_topics(topics: DataFrame, dims: int) -> DataFrame:
    """Return the topics that have non-null text and a valid vector."""
    return topics.filter("topic IS NOT NULL").filter(is_valid_vector("topic_emb", dims))


class Taxonomy:
    """Topics with a ``topic_id``, a ``label`` and a valid ``topic_emb`` of ``dims`` dimensions.

    A taxonomy no larger than ``max_broadcast_bytes`` is broadcast, so matching needs no shuffle.
    A larger one stays distributed (``broadcast`` is ``None``) and is matched tile by tile with the same results.
    """

    def __init__(
        self,
        labelled_topics: DataFrame,
        dims: int,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.dims = dims
        self.index: TopicIndex | None = None
        self.topics = (
            labelled_topics.selectExpr(
                "bigint(topic_id) AS topic_id", "label", "topic_emb"
            )
            .filter("label IS NOT NULL")
            .filter(is_valid_vector("topic_emb", dims))
        )
        max_rows = max_broadcast_bytes // (4 * dims)
        self.tile_rows = max(max_rows // 4, 1)
        head = self.topics.limit(max_rows + 1).toArrow()
        self.is_empty = len(head) == 0
        if len(head) <= max_rows and head.nbytes <= max_broadcast_bytes:
            self.broadcast = labelled_topics.sparkSession.sparkContext.broadcast(head)
            self.size = len(head)
        else:
            self.broadcast = None
            self.topics = checkpoint_and_clean_shuffles(self.topics)
            self.size = self.topics.count()

    @classmethod
    def from_topics(
        cls,
        topics: DataFrame,
        dims: int,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> Taxonomy:
        """Build a taxonomy from a table of ``topic_id``, ``topic`` and the precomputed embedding ``topic_emb``."""
        return cls(
            topics.withColumn("label", topic_label("topic")), dims, max_broadcast_bytes
        )

    @classmethod
    def embedded(
        cls,
        topics: DataFrame,
        model: Embedder,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> Taxonomy:
        """Build a taxonomy from ``topic_id`` and ``topic``, embedding the full topic text, including its category."""
        vectors = topics.withColumn("topic_emb", embedding("topic", model))
        return cls.from_topics(vectors, model.dims, max_broadcast_bytes)

    def require_topics(self) -> Taxonomy:
        """Raise ``ValueError`` if the taxonomy is empty, which indicates a problem with the topics or the model."""
        if self.is_empty:
            raise ValueError(
                f"No topic can be scored: none has a text and a usable vector of {self.dims} components."
            )
        return self
