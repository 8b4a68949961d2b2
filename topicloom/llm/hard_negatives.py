"""Hard negative mining for contrastive training: find rows with a different label that score just below a positive.

Anchors are scored against the rows in bounded-size tiles, first to find their positives and then their negatives. Each
tile emits only its local top-k candidates for each positive's score window, which does not change the result.

The candidates are packed into (anchor, descending score, id) keys and shuffled with a secondary sort. A single iterator
then streams through each anchor's candidates: a positive opens a window below its own score, and a negative is emitted
for each open window that contains it. Only the open windows are held in memory.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.tiles import map_tiles
from topicloom.llm.vector_search import (
    LOAD_SQL,
    MAX_SCORE,
    TILE_VALUES,
    split_query_blocks,
    compute_exact_inner_products,
    to_padded_matrix,
    rank_top_k,
)
from topicloom.session import checkpoint_and_clean_shuffles, get_parallelism

_SORT_KEY_FORMAT = ">QQ?Q"
_ANCHOR_BYTES = 8
_SIGN_OFFSET = 2**63
_TRIPLES_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class Mining:
    """Mining configuration: the number of ``positives`` per anchor and of ``negatives`` per positive.

    A negative must score between ``low_percent`` and ``high_percent`` of its positive's score: easier negatives give
    little training signal, and harder ones are often mislabelled. Scores are inner products of ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: float = 256

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.low_percent < self.high_percent <= 100
        ):
            raise ValueError(
                "Mining needs a positive, a negative, and 0 <= low_percent < high_percent <= 100."
            )

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive score bounds for a positive's negatives. The range is empty for a score below zero."""
        return (
            -(-positive_score * self.low_percent // 100),
            positive_score * self.high_percent // 100,
        )


def mine_hard_negatives(
    embeddings: DataFrame,
    anchors: DataFrame,
    mining: Mining = Mining(),
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Mine (anchor, positive, negative) triples for the rows of ``embeddings`` whose ``vec_id`` is in ``anchors``.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Positives are the top-ranked
    other rows with the anchor's label, and negatives are the top-ranked rows with a different label in a positive's
    score window. If fewer qualify than requested, all are used. Rows rank by descending score, then ascending id.
    Returns ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Empty input returns no rows.

    Rows are dropped if their id, label, vector or any component is null, or a scaled component isn't finite. Scores are
    clamped to the 64-bit range, and shorter vectors are zero-padded. Rows are deduplicated by id, keeping the one with
    the greatest vector, then label.
    """
    is_finite_sql = (
        f"forall(embedding, x -> abs({mining.scale} * double(x)) < double('inf'))"
    )
    valid_rows = embeddings.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite_sql}"
    )
    max_row = F.expr("max(struct(embedding AS vector, label)) AS row")
    deduplicated = valid_rows.groupBy(F.expr("bigint(vec_id) AS id")).agg(max_row)
    # Materialise the constant group key so that Spark can't constant-fold it and plan a nested loop join.
    rows = checkpoint_and_clean_shuffles(
        deduplicated.selectExpr("id", "row.*", "0 AS everyone")
    )
    queries = checkpoint_and_clean_shuffles(
        rows.join(anchors.selectExpr("bigint(vec_id) AS id").distinct(), "id")
    )
    search = partial(_top_k_per_tile, rows, mining=mining, tile_values=tile_values)

    positive_candidates = search(
        queries.withColumn("positives", F.lit(None).cast("array<long>")),
        same_label=True,
    )
    positives = checkpoint_and_clean_shuffles(
        rank_top_k(positive_candidates, mining.positives).drop("rank")
    )
    positive_scores = positives.groupBy(F.col("query_id").alias("id")).agg(
        F.collect_list("score").alias("positives")
    )
    negatives = search(
        checkpoint_and_clean_shuffles(queries.join(positive_scores, "id")),
        same_label=False,
    )

    pairs = positives.withColumn("is_negative", F.lit(False)).union(
        negatives.withColumn("is_negative", F.lit(True))
    )
    sorted_rdd = pairs.rdd.map(
        lambda pair: (_pack_sort_key(*pair), None)
    ).repartitionAndSortWithinPartitions(
        get_parallelism(embeddings.sparkSession),
        lambda key: zlib.crc32(key[:_ANCHOR_BYTES]),
    )
    return embeddings.sparkSession.createDataFrame(
        sorted_rdd.keys().mapPartitions(partial(_generate_triples, mining)),
        _TRIPLES_SCHEMA,
    )


def _pack_sort_key(anchor_id: int, vec_id: int, score: int, is_negative: bool) -> bytes:
    """Pack a key that sorts bytewise by anchor, descending score and id. On equal scores, positives sort first."""
    return struct.pack(
        _SORT_KEY_FORMAT,
        _SIGN_OFFSET + anchor_id,
        _SIGN_OFFSET - score,
        is_negative,
        _SIGN_OFFSET + vec_id,
    )


def _unpack_sort_key(key: bytes) -> tuple[int, int, int, bool]:
    anchor_id, score, is_negative, vec_id = struct.unpack(_SORT_KEY_FORMAT, key)
    return (
        anchor_id - _SIGN_OFFSET,
        vec_id - _SIGN_OFFSET,
        _SIGN_OFFSET - score,
        is_negative,
    )


@dataclass
class _ScoreWindow:
    positive: int
    score: int
    low: int
    high: int
    taken: int = 0


def _generate_triples(
    mining: Mining, keys: Iterable[bytes]
) -> Iterator[tuple[int, ...]]:
    for anchor_id, pairs in groupby(map(_unpack_sort_key, keys), itemgetter(0)):
        windows: list[_ScoreWindow] = []
        for _, vec_id, score, is_negative in pairs:
            windows = [
                window
                for window in windows
                if score >= window.low and window.taken < mining.negatives
            ]
            if not is_negative:
                windows.append(_ScoreWindow(vec_id, score, *mining.window(score)))
                continue
            for window in windows:
                if score <= window.high:
                    window.taken += 1
                    yield anchor_id, window.positive, window.taken, vec_id, window.score, score


def _top_k_in_windows(
    scores: np.ndarray,
    is_eligible: np.ndarray,
    windows: Iterable[tuple[int, int]],
    count: int,
) -> np.ndarray:
    """Return the indices among the top ``count`` eligible scores of any window, breaking ties by lowest index."""
    sorted_scores = np.sort(scores[is_eligible])
    selected = []
    for low, high in windows:
        end = np.searchsorted(sorted_scores, high, "right")
        min_score = max(low, sorted_scores[end - count]) if end >= count else low
        candidates = np.flatnonzero(
            is_eligible & (scores >= min_score) & (scores <= high)
        )
        selected.append(
            candidates[np.argsort(-scores[candidates], kind="stable")[:count]]
        )
    return np.unique(np.concatenate(selected))


def _top_k_per_tile(
    rows: DataFrame,
    anchors: DataFrame,
    same_label: bool,
    mining: Mining,
    tile_values: int,
) -> DataFrame:
    """Return each tile's top-k rows per anchor: same-label rows, or other-label rows in its positives' windows."""
    count = mining.positives if same_label else mining.negatives

    def get_score_windows(positive_scores: list[int]) -> Iterable[tuple[int, int]]:
        return (
            [(-MAX_SCORE, MAX_SCORE)]
            if same_label
            else map(mining.window, positive_scores)
        )

    def search_tiles(
        batch: pa.RecordBatch, tiles: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        ids = np.asarray(batch["id"])
        is_stored = np.asarray(batch["stored"])
        labels = np.asarray(batch["label"].dictionary_encode().indices)
        matrix = np.floor(mining.scale * to_padded_matrix(batch["vector"]))
        for start, stop in pairwise(tiles.tolist()):
            order = start + np.argsort(ids[start:stop])
            results = []
            corpus_rows = order[is_stored[order]]
            query_rows = order[~is_stored[order]]
            corpus_ids = ids[corpus_rows]
            corpus_labels = labels[corpus_rows]
            for block in (
                split_query_blocks(query_rows, len(corpus_rows))
                if corpus_rows.size and query_rows.size
                else []
            ):
                for anchor, scores in zip(
                    block,
                    compute_exact_inner_products(matrix[block], matrix[corpus_rows]),
                ):
                    is_eligible = ((corpus_labels == labels[anchor]) == same_label) & (
                        corpus_ids != ids[anchor]
                    )
                    top_k = _top_k_in_windows(
                        scores,
                        is_eligible,
                        get_score_windows(batch["positives"][anchor].as_py()),
                        count,
                    )
                    results.append(
                        np.stack(
                            [
                                np.full(len(top_k), ids[anchor]),
                                corpus_ids[top_k],
                                scores[top_k],
                            ]
                        )
                    )
            if results:
                yield pa.record_batch(
                    list(np.hstack(results)), ["query_id", "vec_id", "score"]
                )

    corpus = rows.withColumn("stored", F.lit(True))
    queries = anchors.withColumn("stored", F.lit(False))
    tile_input = corpus.unionByName(queries, allowMissingColumns=True).selectExpr(
        "*",
        f"{'label' if same_label else 'everyone'} AS group",
        "NOT stored AS probing",
        f"{LOAD_SQL} AS load",
    )
    return map_tiles(
        tile_input, search_tiles, "query_id long, vec_id long, score long", tile_values
    )
