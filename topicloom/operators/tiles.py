"""Cogroup two large sets of vectors into tiles of bounded size."""

from __future__ import annotations

import json
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


def map_tiles(
    left: DataFrame,
    left_id: str,
    right: DataFrame,
    right_id: str,
    tile_rows: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to tiles that cover each pair of left and right rows in the same ``cell`` exactly once.

    Both sides of a cell are hashed into buckets of about ``tile_rows`` rows, so a skewed cell produces more tiles, not
    larger ones. ``compare`` reduces each tile immediately, so pairs are never materialized as rows. One side of a tile
    may be empty. In a self-join (the same DataFrame on both sides), each pair of buckets is compared in one order only.

    Cell ids are small integers, at most one per index centroid. Inputs are read twice, so checkpoint expensive ones.
    """

    def count_buckets_per_cell(rows: DataFrame) -> Column:
        row_counts = dict(rows.groupBy("cell").count().collect())
        bucket_counts = [
            -(-row_counts.get(cell, 0) // tile_rows)
            for cell in range(max(row_counts, default=0) + 1)
        ]
        return F.get(
            F.from_json(F.lit(json.dumps(bucket_counts)), "array<int>"),
            F.col("cell").cast("int"),
        )

    is_self_join = left is right
    bucket_count_cols = {"left_parts": count_buckets_per_cell(left)}
    bucket_count_cols["right_parts"] = (
        bucket_count_cols["left_parts"]
        if is_self_join
        else count_buckets_per_cell(right)
    )

    def group_by_tile(
        rows: DataFrame, row_id: str, side: str, other_side: str
    ) -> GroupedData:
        replicated = (
            rows.withColumns(bucket_count_cols)
            .filter(f"{other_side}_parts > 0")
            .selectExpr(
                # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
                *(f"{name} AS {name}" for name in rows.columns if name != "cell"),
                "int(cell) AS cell",
                f"int(pmod(xxhash64({row_id}), {side}_parts)) AS {side}_part",
                f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part",
            )
        )
        filtered = (
            replicated.filter("left_part <= right_part") if is_self_join else replicated
        )
        return filtered.groupBy("cell", "left_part", "right_part")

    tiles = group_by_tile(left, left_id, "left", "right").cogroup(
        group_by_tile(right, right_id, "right", "left")
    )
    return tiles.applyInArrow(compare, schema)
