"""Shared vector search utilities for pairing queries with rows in tiles and merging the top-k hits across tiles."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.arrays import flatten_lists, ranges, run_offsets
from topicloom.llm.tiles import map_tiles
from topicloom.session import checkpoint_and_clean_shuffles

TILE_VALUES = 1 << 20
MAX_SCORE = 2**63 - 1
NO_SCORE = -(2**63)
LOAD_SQL = "greatest(size(vector), 16)"

_FLOAT_EXACT_LIMIT = 2.0**52
_SCORES_PER_BLOCK = 1 << 22


class Vectors(NamedTuple):
    """Ascending IDs with one ``matrix`` row each. ``floors`` optionally holds a minimum score per query."""

    ids: np.ndarray
    matrix: np.ndarray
    floors: np.ndarray | None = None


class Hits(NamedTuple):
    """Search results as parallel arrays of query indices, row indices and scores."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray

    def best(self, k: int) -> Hits:
        """Return the top ``k`` hits per query by descending score, breaking ties by lowest row index."""
        order = np.lexsort((self.rows, -self.scores, self.queries))
        offsets = run_offsets(self.queries[order])
        top_indices = order[ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]
        return Hits(*(values[top_indices] for values in self))


Searcher = Callable[[Vectors], Callable[[Vectors], Hits]]


def select_finite_vectors(df: DataFrame) -> DataFrame:
    """Return the greatest ``embedding`` with only finite components per ``vec_id``, as ``id`` and ``vector``."""
    rows = df.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
    finite = rows.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
    )
    return finite.groupBy("id").agg(F.max("vector").alias("vector"))


def to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return a float64 matrix with one row per vector, right-padding shorter vectors with zeros."""
    values, offsets = flatten_lists(vectors)
    mask = np.arange(np.diff(offsets).max()) < np.diff(offsets)[:, None]
    matrix = np.zeros(mask.shape)
    matrix[mask] = values
    return matrix


def compute_exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of integer-valued float64 rows, clipped in magnitude to ``MAX_SCORE``.

    Falls back to Python integers only for pairs whose sums could exceed float64 precision.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        products = (left @ right.T).astype(np.int64)
        if (
            np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
            >= _FLOAT_EXACT_LIMIT
        ):
            for i, j in zip(
                *np.nonzero(np.abs(left) @ np.abs(right).T >= _FLOAT_EXACT_LIMIT)
            ):
                exact = sum(int(a) * int(b) for a, b in zip(left[i], right[j]))
                products[i, j] = max(min(exact, MAX_SCORE), -MAX_SCORE)
    return products


def split_query_blocks(queries: np.ndarray, rows: int) -> list[np.ndarray]:
    """Split queries into blocks to bound the memory used when scoring them against ``rows`` vectors."""
    return np.array_split(
        queries, min(-(-len(queries) * rows // _SCORES_PER_BLOCK), len(queries))
    )


def search_tiles(
    rows: DataFrame,
    queries: DataFrame,
    searcher: Searcher,
    score_type: str,
    tile_values: int,
) -> DataFrame:
    """Run each query against the rows in its ``group``. Queries may set an integer minimum score in ``floor``.

    ``searcher`` indexes the rows of one tile. A tile holds about ``tile_values`` vector components per side.
    """

    def search_batch(
        batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        ids = np.asarray(batch["id"])
        is_stored = np.asarray(batch["stored"])
        results = []
        matrix = to_padded_matrix(batch["vector"])
        min_scores = (
            np.asarray(batch["floor"].fill_null(NO_SCORE))
            if "floor" in batch.column_names
            else None
        )
        for start, stop in pairwise(tile_offsets.tolist()):
            order = start + np.argsort(ids[start:stop])
            row_indices = order[is_stored[order]]
            query_indices = order[~is_stored[order]]
            if row_indices.size and query_indices.size:
                search = searcher(Vectors(ids[row_indices], matrix[row_indices]))
                for block in split_query_blocks(query_indices, len(row_indices)):
                    hits = search(
                        Vectors(
                            ids[block],
                            matrix[block],
                            None if min_scores is None else min_scores[block],
                        )
                    )
                    results.append(
                        (
                            ids[block[hits.queries]],
                            ids[row_indices[hits.rows]],
                            hits.scores,
                        )
                    )
        if results:
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*results)],
                ["query_id", "vec_id", "score"],
            )

    rows = rows.withColumn("stored", F.lit(True))
    queries = queries.withColumn("stored", F.lit(False))
    combined = rows.unionByName(queries, allowMissingColumns=True)
    tile_input = combined.selectExpr(
        "*", "NOT stored AS probing", f"{LOAD_SQL} AS load"
    )
    return map_tiles(
        tile_input,
        search_batch,
        f"query_id long, vec_id long, score {score_type}",
        tile_values,
    )


def search_all(
    rows: DataFrame,
    queries: DataFrame,
    searcher: Searcher,
    score_type: str,
    tile_values: int,
) -> DataFrame:
    """Run every query against all rows by calling ``search_tiles`` with a single group."""
    # Checkpoint the constant group key so that Spark doesn't constant-fold it and plan a nested loop join.
    rows, queries = (
        checkpoint_and_clean_shuffles(df.withColumn("group", F.lit(0)))
        for df in (rows, queries)
    )
    return search_tiles(rows, queries, searcher, score_type, tile_values)


def rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct hits per query. Spark applies the limit in each task before the shuffle."""
    rank_sql = (
        "dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return (
        hits.selectExpr("query_id", rank_sql, "vec_id", "score")
        .filter(f"rank <= {k}")
        .distinct()
    )
