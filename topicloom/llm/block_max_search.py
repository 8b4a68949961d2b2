"""Exact top-k search by integer inner product over blocks of rows.

Uses block-max pruning (Mallia, Suel and Tonellotto, 2024), treating vector components as terms. Rows are sorted by
their dominant terms and split into contiguous blocks. The sum of each term's maximum contribution is an upper bound on
a block's scores, so a query scans blocks in descending order of bound and stops once the bound is below its k-th best
score.

The same pruning applies to tiles, the groups of blocks that tasks search. A query searches the tile with the highest
bound first, then only the tiles whose bound is at least the k-th score from that first tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.arrays import run_offsets
from topicloom.llm.tiles import map_groups
from topicloom.llm.vector_search import (
    LOAD_SQL,
    NO_SCORE,
    TILE_VALUES,
    Hits,
    Vectors,
    select_finite_vectors,
    compute_exact_inner_products,
    to_padded_matrix,
    rank_top_k,
    search_all,
    search_tiles,
)
from topicloom.operators.batches import to_list_array
from topicloom.operators.running import with_running_total
from topicloom.session import checkpoint_and_clean_shuffles

_ROUNDING = 1e-9


def exact_top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 20,
    scale: float = 64,
    block_rows: int = 32,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` corpus rows by inner product of ``floor(scale * x)``, excluding self-matches.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``, with ties broken by the smaller id. If there are fewer than ``k`` candidates, all are
    returned. Empty input produces no rows.

    Rows are dropped if their id, vector or any component is null, or if a scaled component isn't finite. Scores are
    exact when they fit in 64 bits and are clamped to that range otherwise. Shorter vectors are zero-padded. Rows are
    deduplicated by id, keeping the greatest vector.
    """
    dominant_exprs = (
        f"array_position(vector, array_{agg}(vector))" for agg in ("max", "min")
    )
    rows = checkpoint_and_clean_shuffles(
        _quantised(corpus, scale).selectExpr(
            "*", f"array({', '.join(dominant_exprs)}) AS dominant"
        )
    )
    rows_with_offsets = with_running_total(rows, LOAD_SQL, ["dominant", "id"])
    tiles = checkpoint_and_clean_shuffles(
        rows_with_offsets.selectExpr(
            "id", "vector", f"before DIV {tile_values} AS group"
        )
    )
    query_vectors = checkpoint_and_clean_shuffles(_quantised(queries, scale))

    def search(assignments: DataFrame) -> DataFrame:
        assigned_queries = checkpoint_and_clean_shuffles(
            query_vectors.join(assignments, "id")
        )
        return search_tiles(
            tiles,
            assigned_queries,
            lambda tile: BlockIndex(tile, block_rows, k).search,
            "long",
            tile_values,
        )

    bounds = _tile_bounds(tiles, query_vectors, block_rows, tile_values)
    best_tiles = bounds.groupBy("id").agg(
        F.expr("max_by(group, (bound, group)) AS home")
    )
    initial_hits = checkpoint_and_clean_shuffles(
        rank_top_k(search(best_tiles.toDF("id", "group")), k)
    )
    thresholds = initial_hits.filter(f"rank = {k}").selectExpr(
        "query_id AS id", "score AS floor"
    )
    remaining_tiles = (
        bounds.join(best_tiles, "id")
        .join(thresholds, "id", "left")
        .filter("group != home AND (bound < floor) IS NOT TRUE")
    )
    return rank_top_k(
        initial_hits.drop("rank").union(
            search(remaining_tiles.select("id", "group", "floor"))
        ),
        k,
    )


def _quantised(df: DataFrame, scale: float) -> DataFrame:
    """Scale and floor each component, storing the result as a double to avoid integer overflow."""
    scaled = select_finite_vectors(df).selectExpr(
        "id", f"transform(vector, x -> {scale} * double(x)) AS vector"
    )
    finite_rows = scaled.filter("forall(vector, x -> abs(x) < double('inf'))")
    return finite_rows.selectExpr(
        "id",
        f"transform(vector, x -> if(abs(x) < {2**52}D, double(floor(x)), x)) AS vector",
    )


def _tile_bounds(
    tiles: DataFrame, queries: DataFrame, block_rows: int, tile_values: int
) -> DataFrame:
    """Return the maximum block ``bound`` per query ``id`` and tile ``group``, using only the block extrema."""

    def compute_block_extrema(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for start, stop in pairwise(offsets.tolist()):
            tile = batch[start:stop]
            blocks = BlockIndex(
                Vectors(np.asarray(tile["id"]), to_padded_matrix(tile["vector"])),
                block_rows,
                1,
            ).extremes
            yield pa.record_batch(
                {
                    "id": np.full(len(blocks), tile["group"][0].as_py()),
                    "vector": to_list_array(blocks),
                }
            )

    def make_searcher(blocks: Vectors) -> Callable[[Vectors], Hits]:
        return partial(compute_max_bounds, blocks.matrix, run_offsets(blocks.ids)[:-1])

    def compute_max_bounds(
        blocks: np.ndarray, starts: np.ndarray, split_queries: Vectors
    ) -> Hits:
        bounds = np.maximum.reduceat(
            _bounds(split_queries.matrix, blocks), starts, axis=1
        )
        return Hits(
            np.repeat(np.arange(len(bounds)), len(starts)),
            np.tile(starts, len(bounds)),
            bounds.ravel(),
        )

    blocks = map_groups(
        tiles, ["group"], compute_block_extrema, "id long, vector array<double>"
    )
    split_queries = queries.selectExpr(
        "id",
        "flatten(transform(vector, x -> array(greatest(x, 0D), least(x, 0D)))) AS vector",
    )
    return checkpoint_and_clean_shuffles(
        search_all(blocks, split_queries, make_searcher, "double", tile_values).toDF(
            "id", "group", "bound"
        )
    )


def _bounds(split_weights: np.ndarray, extrema: np.ndarray) -> np.ndarray:
    """Compute score upper bounds by multiplying positive weights by maxima and negative weights by minima.

    A margin is added for rounding error. Overflow is treated as unbounded.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        bounds = split_weights @ extrema.T + _ROUNDING * (
            np.abs(split_weights) @ np.abs(extrema).T
        )
    return np.maximum(np.nan_to_num(bounds, nan=np.inf), NO_SCORE)


def _interleaved(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.stack([first, second], axis=2).reshape(len(first), 2 * first.shape[1])


class BlockIndex:
    """A forward index of each block's rows, with each term's maximum and minimum interleaved in ``extremes``."""

    def __init__(self, vectors: Vectors, block_rows: int, k: int):
        self._ids = vectors.ids
        self._k = k
        self.blocks_scored = 0
        padded = np.pad(vectors.matrix, ((0, 0), (0, 1)))
        self._order = np.lexsort((padded.argmin(axis=1), padded.argmax(axis=1)))
        positions = np.arange(-(-len(padded) // block_rows) * block_rows).reshape(
            -1, block_rows
        )
        self._forward = vectors.matrix[self._order.take(positions, mode="clip")]
        self.extremes = _interleaved(
            self._forward.max(axis=1), self._forward.min(axis=1)
        )

    def search(self, queries: Vectors) -> Hits:
        """Find the top-k hits for all queries at once, doubling the number of blocks scanned in each iteration."""
        weights = queries.matrix
        bounds = _bounds(
            _interleaved(np.maximum(weights, 0), np.minimum(weights, 0)), self.extremes
        )
        order = np.argsort(-bounds, axis=1, kind="stable")
        bounds = np.take_along_axis(bounds, order, axis=1)
        top_k, kth_row, num_scanned = (
            Hits(*np.zeros((3, 0), np.int64)),
            np.full(len(weights), len(self._ids)),
            0,
        )
        kth_score = np.full(
            len(weights), NO_SCORE if queries.floors is None else queries.floors
        )
        while (
            is_candidate := bounds[:, num_scanned : 2 * num_scanned + 1]
            >= kth_score[:, None]
        ).any():
            query_indices, block_offsets = np.nonzero(is_candidate)
            hits = self._score(
                weights,
                query_indices,
                order[query_indices, num_scanned + block_offsets],
                kth_score,
            )
            is_self_match = self._ids[hits.rows] == queries.ids[hits.queries]
            qualifies = ~is_self_match & (
                (hits.scores > kth_score[hits.queries])
                | (hits.rows < kth_row[hits.queries])
            )
            top_k = Hits(
                *(
                    np.concatenate([old, new[qualifies]])
                    for old, new in zip(top_k, hits)
                )
            ).best(self._k)
            offsets = run_offsets(top_k.queries)
            kth = offsets[1:][np.diff(offsets) == self._k] - 1
            kth_score[top_k.queries[kth]], kth_row[top_k.queries[kth]] = (
                top_k.scores[kth],
                top_k.rows[kth],
            )
            num_scanned = 2 * num_scanned + 1
        return top_k

    def _score(
        self,
        weights: np.ndarray,
        query_indices: np.ndarray,
        blocks: np.ndarray,
        min_scores: np.ndarray,
    ) -> Hits:
        """Score each block against all its queries at once, and return the hits at or above ``min_scores``."""
        by_block = np.argsort(blocks)
        block_rows = self._forward.shape[1]
        query_indices = query_indices[by_block]
        blocks = blocks[by_block]
        scores = np.empty((len(query_indices), block_rows), np.int64)
        for start, stop in pairwise(run_offsets(blocks).tolist()):
            scores[start:stop] = compute_exact_inner_products(
                weights[query_indices[start:stop]], self._forward[blocks[start]]
            )
        self.blocks_scored += len(query_indices)
        pairs, row_offsets = np.nonzero(scores >= min_scores[query_indices, None])
        positions = blocks[pairs] * block_rows + row_offsets
        is_valid = positions < len(self._ids)
        return Hits(
            query_indices[pairs[is_valid]],
            self._order[positions[is_valid]],
            scores[pairs[is_valid], row_offsets[is_valid]],
        )
