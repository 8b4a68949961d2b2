"""Tiled pairwise comparison within groups, with bounded task size regardless of skew.

A row is ``stored`` (build side), ``probing`` (probe side) or both. Each probing row must be compared with each stored
row in its ``group``. A group whose ``load`` is within the limit forms one tile. In larger groups, stored rows are
hash-partitioned into ``slice`` buckets and probing rows into ``turn`` buckets. Each (slice, turn) combination is a
tile, so every pair is compared exactly once and pairs are never materialised as rows.

The cost is still quadratic in the group size. Callers can first compare all rows with a group leader and mark rows as
``settled`` if that determines their relation to each other. Pairs of settled rows are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.arrays import run_offsets
from topicloom.operators.skew import salted_join_with_counts
from topicloom.session import checkpoint_and_clean_shuffles, get_parallelism

GroupBatchFn = Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]]

_MAX_BROADCAST_BYTES = 8 << 20
_TILE = ("group", "slice", "turn")


def map_tiles(
    rows: DataFrame, func: GroupBatchFn, schema: str, limit: int
) -> DataFrame:
    """Apply ``func(batch, offsets)`` to batches of complete tiles, each with a load of up to about ``limit`` per side.

    ``rows`` must contain ``group``, ``id``, ``load``, ``stored``, ``probing`` and any columns that ``func`` needs.
    ``settled`` is optional. The input is scanned twice.
    """
    if "settled" not in rows.columns:
        rows = rows.withColumn("settled", F.lit(False))
    partition_counts = (
        F.expr(
            f"int(ceil(sum(if({role} AND {condition}, load, 0)) / {limit})) AS {prefix}_{part}s"
        )
        for role, part in (("stored", "slice"), ("probing", "turn"))
        for condition, prefix in (("NOT settled", "open"), ("settled", "settled"))
    )
    group_stats = rows.groupBy("group").agg(
        F.count("*").alias("count"), *partition_counts
    )
    skewed_groups = checkpoint_and_clean_shuffles(
        group_stats.filter(
            "open_slices > 1 OR open_turns > 1 OR settled_slices + settled_turns > 0"
        )
    )
    assigned = _join_group_stats(rows, skewed_groups, "64").withColumns(
        {
            "own_slice": F.expr(_home_partition_sql("stored", "slice")),
            "own_turn": F.expr(_home_partition_sql("probing", "turn")),
        }
    )
    tiles_sql = f"""inline(if(count IS NULL, array(named_struct('slice', 0, 'turn', 0)), array_union(
        transform({_target_partitions_sql("stored", "turn")}, t -> named_struct('slice', own_slice, 'turn', t)),
        transform({_target_partitions_sql("probing", "slice")}, s -> named_struct('slice', s, 'turn', own_turn)))))"""
    payload_columns = [
        name
        for name in rows.columns
        if name not in ("load", "stored", "probing", "settled")
    ]
    replicated = assigned.selectExpr("*", tiles_sql).selectExpr(
        *payload_columns,
        "slice",
        "turn",
        "slice <=> own_slice AS stored",
        "turn <=> own_turn AS probing",
    )
    return map_groups(replicated, _TILE, func, schema)


def with_leaders(
    rows: DataFrame, columns: Sequence[str], order: str, limit: int, bytes_per_load: int
) -> DataFrame:
    """Add a ``leader`` struct with the ``load`` and ``columns`` of each group's first stored row by ``order``.

    The struct is null unless the group's total load exceeds ``limit``.
    """
    group_stats = rows.groupBy("group").agg(
        F.count("*").alias("count"),
        F.expr(f"min_by(id, if(stored, struct({order}), NULL)) AS id"),
        F.sum("load"),
    )
    skewed_groups = checkpoint_and_clean_shuffles(
        group_stats.filter(f"`sum(load)` > {limit}").select("group", "id", "count")
    )
    leader = F.struct("load", *columns).alias("leader")
    if skewed_groups.count() == 0:
        return rows.withColumn("leader", F.when(F.lit(False), leader))
    leaders = checkpoint_and_clean_shuffles(
        rows.join(skewed_groups, ["group", "id"]).select("group", "count", leader)
    )
    return _join_group_stats(
        rows, leaders, f"64 + {bytes_per_load} * leader.load"
    ).drop("count")


def map_groups(
    rows: DataFrame, keys: Sequence[str], func: GroupBatchFn, schema: str
) -> DataFrame:
    """Apply ``func(batch, offsets)`` to batches of complete groups. The caller must bound the group size."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = run_offsets(*(np.asarray(batch[key]) for key in keys))[:-1]
            if offsets[-1]:
                yield from func(batch.slice(0, offsets[-1]), offsets)
            pending = [batch.slice(offsets[-1])]
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    return (
        rows.repartition(get_parallelism(rows.sparkSession), *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def split_by_group_size(
    rows: DataFrame, key: str, limit: int, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Split the input into rows whose ``key`` occurs at most ``limit`` times and rows with hot keys.

    A small set of hot keys is broadcast to avoid shuffling the rows.
    """
    hot_keys = checkpoint_and_clean_shuffles(
        rows.groupBy(key).count().filter(f"count > {limit}")
    )
    joined = _join_group_stats(rows, hot_keys, "64", key, spread_by)
    return joined.filter("count IS NULL").drop("count"), joined.filter(
        "count IS NOT NULL"
    ).drop("count")


def _join_group_stats(
    rows: DataFrame,
    group_stats: DataFrame,
    row_bytes_sql: str,
    key: str = "group",
    spread_by: str = "id",
) -> DataFrame:
    if (
        group_stats.selectExpr(f"sum({row_bytes_sql})").first()[0] or 0
    ) <= _MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(group_stats), key, "left")
    return salted_join_with_counts(rows, group_stats, key, "left", [spread_by])


def _home_partition_sql(role: str, part: str) -> str:
    return f"""CASE WHEN NOT {role} THEN NULL WHEN count IS NULL THEN 0
        WHEN settled THEN open_{part}s + int(pmod(xxhash64(id), settled_{part}s))
        ELSE int(pmod(xxhash64(id), open_{part}s)) END"""


def _target_partitions_sql(role: str, part: str) -> str:
    count_sql = f"if({role}, open_{part}s + if(settled, 0, settled_{part}s), 0)"
    return f"slice(sequence(0, {count_sql}), 1, {count_sql})"
