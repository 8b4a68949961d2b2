"""Generate pairwise combinations of set members for reports with one row per pair."""

from __future__ import annotations

from pyspark.sql import DataFrame

from topicloom.session import get_parallelism

TILE_MEMBERS = 256


def generate_member_pairs(
    sets: DataFrame, *keep_cols: str, tile: int = TILE_MEMBERS
) -> DataFrame:
    """Return each pair from the sorted array ``members`` once, as ``a`` and the later ``b``, with ``keep_cols``.

    Intended for deduplicated sets drawn from a vocabulary. Aggregate the result immediately, so that duplicate pairs
    are combined before any shuffle. Large sets are split into tiles that are distributed across tasks.
    """
    last_tile = f"(size(members) - 1) div {tile}"

    def slice_sql(index: str) -> str:
        return f"slice(members, int({index}) * {tile} + 1, {tile})"

    tiles = (
        sets.filter("size(members) > 1")
        .selectExpr(*keep_cols, "members", f"explode(sequence(0, {last_tile})) AS low")
        .selectExpr(
            *keep_cols, "members", "low", f"explode(sequence(low, {last_tile})) AS high"
        )
        .selectExpr(
            *keep_cols,
            f"{slice_sql('low')} AS firsts",
            f"if(low < high, {slice_sql('high')}, NULL) AS seconds",
        )
        .repartition(get_parallelism(sets.sparkSession))
    )
    return tiles.selectExpr(
        *keep_cols, "firsts", "seconds", "posexplode(firsts) AS (place, a)"
    ).selectExpr(
        *keep_cols,
        "a",
        f"explode(ifnull(seconds, slice(firsts, place + 2, {tile}))) AS b",
    )
