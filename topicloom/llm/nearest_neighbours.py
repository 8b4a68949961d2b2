"""Approximate nearest neighbour search using multiprobe cross-polytope LSH with exact reranking.

Each row is hashed into one bucket per table, and the bucket count scales with the row count. Queries are shuffled to
the buckets they probe. The number of probes is tuned until the measured recall reaches the target.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.cross_polytope import CrossPolytopeHash
from topicloom.llm.vector_search import (
    TILE_VALUES,
    Hits,
    Vectors,
    select_finite_vectors,
    to_padded_matrix,
    rank_top_k,
    search_all,
    search_tiles,
)
from topicloom.operators.batches import to_list_array, slice_batches
from topicloom.session import checkpoint_and_clean_shuffles

_PROBES_PER_BATCH = 256


def nearest_neighbours(
    table: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.96
) -> DataFrame:
    """Find each query's approximate top ``k`` rows in ``table`` by inner product, excluding self-matches.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, a one-based
    ``rank``, ``vec_id`` and the exact ``score``, with ties broken by the smaller id. All candidates are returned if
    there are fewer than ``k``, and empty input returns no rows. The target ``recall`` is met approximately.

    Rows with a null id, a null or zero vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Duplicate ids are resolved by keeping the greatest vector.
    """
    index = NeighbourIndex.build(table)
    queries = select_valid_vectors(queries)
    num_probes, _ = index.tune(queries, k, recall)
    return index.search(queries, k, num_probes)


def select_valid_vectors(table: DataFrame) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with a finite, non-zero vector."""
    return checkpoint_and_clean_shuffles(
        select_finite_vectors(table).filter("exists(vector, x -> x != 0)")
    )


@dataclass(frozen=True)
class NeighbourIndex:
    """LSH index of a table's valid ``rows`` and their ``buckets``. Queries must come from ``select_valid_vectors``."""

    rows: DataFrame
    size: int
    hashing: CrossPolytopeHash
    tile_values: int

    @classmethod
    def build(
        cls,
        table: DataFrame,
        num_tables: int = 16,
        rows_per_bucket: int = 128,
        seed: int = 0,
        tile_values: int = TILE_VALUES,
    ) -> NeighbourIndex:
        """Index every valid row in ``num_tables`` hash tables, averaging about ``rows_per_bucket`` rows per bucket."""
        rows = select_valid_vectors(table)
        num_rows, dims = rows.selectExpr(
            "count(*)", "coalesce(max(size(vector)), 1)"
        ).first()
        hasher = CrossPolytopeHash(
            dims, max((num_rows // rows_per_bucket).bit_length(), 5), num_tables, seed
        )
        return cls(_with_buckets(rows, hasher, 1), num_rows, hasher, tile_values)

    def tune(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 256
    ) -> tuple[int, float]:
        """Return a number of probes per table that reaches ``recall``, along with the measured recall.

        Ground truth comes from a brute-force search of all rows for up to ``sample_size`` queries.
        """
        sampled_queries = checkpoint_and_clean_shuffles(
            queries.orderBy(F.xxhash64("id")).limit(sample_size)
        )
        ground_truth = (
            self.brute_force(sampled_queries, k)
            .selectExpr("query_id", "vec_id AS id")
            .join(self.rows, "id")
        )
        neighbour_buckets = ground_truth.groupBy(F.col("query_id").alias("id")).agg(
            F.collect_list("buckets").alias("homes")
        )
        samples = [
            (np.array([vector]), np.array(buckets))
            for _, vector, buckets in sampled_queries.join(
                neighbour_buckets, "id"
            ).collect()
        ]
        num_probes = 1
        while True:
            recalls = [
                np.isin(buckets, self.hashing.buckets(vector, num_probes))
                .any(axis=1)
                .mean()
                for vector, buckets in samples
            ]
            if (mean_recall := float(np.mean(recalls or 1))) >= min(recall, 1):
                return num_probes, mean_recall
            num_probes += num_probes // 4 + 1

    def search(self, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
        """Rerank the candidates in each query's buckets, falling back to brute force if there are fewer than ``k``."""
        sides = (self.rows, _with_buckets(queries, self.hashing, num_probes))
        rows, query_probes = (
            side.selectExpr("id", "vector", "explode(buckets) AS group")
            for side in sides
        )
        neighbours = checkpoint_and_clean_shuffles(
            rank_top_k(
                search_tiles(
                    rows, query_probes, _reranker(k), "double", self.tile_values
                ),
                k,
            )
        )
        complete_ids = neighbours.filter(f"rank = {min(k, self.size)}").select(
            "query_id"
        )
        fallback_queries = checkpoint_and_clean_shuffles(
            queries.join(complete_ids.toDF("id"), "id", "left_anti")
        )
        if fallback_queries.count() == 0:
            return neighbours
        return neighbours.join(complete_ids, "query_id", "left_semi").union(
            self.brute_force(fallback_queries, k)
        )

    def brute_force(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact nearest neighbours by scanning all rows."""
        return rank_top_k(
            search_all(
                self.rows.drop("buckets"),
                queries,
                _reranker(k),
                "double",
                self.tile_values,
            ),
            k,
        )


def _with_buckets(
    rows: DataFrame, hasher: CrossPolytopeHash, num_probes: int
) -> DataFrame:
    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _PROBES_PER_BATCH // num_probes + 1):
            buckets = hasher.buckets(to_padded_matrix(batch["vector"]), num_probes)
            yield batch.append_column(
                "buckets", to_list_array(buckets.reshape(len(batch), -1))
            )

    return checkpoint_and_clean_shuffles(
        rows.mapInArrow(hash_batches, f"{rows.schema.toDDL()}, buckets array<long>")
    )


def _reranker(k: int):
    return lambda rows: partial(_rerank, rows, k=k)


def _rerank(rows: Vectors, queries: Vectors, k: int) -> Hits:
    """Select candidates by matrix product, then rescore in component order so scores are identical across tiles."""
    approx_scores = queries.matrix @ rows.matrix.T
    non_self_mask = queries.ids[:, None] != rows.ids
    approx_scores[~non_self_mask] = -np.inf
    kth = max(len(rows.ids) - k, 0)
    tolerance = 1e-12 * np.abs(queries.matrix).sum(axis=1) * np.abs(rows.matrix).max()
    query_idx, row_idx = np.nonzero(
        non_self_mask
        & (
            approx_scores
            >= (np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance)[:, None]
        )
    )
    scores = np.zeros(len(query_idx))
    for query_values, row_values in zip(queries.matrix.T.copy(), rows.matrix.T.copy()):
        scores += query_values[query_idx] * row_values[row_idx]
    return Hits(query_idx, row_idx, scores).best(k)
