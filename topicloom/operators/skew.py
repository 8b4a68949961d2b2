"""Mitigate data skew caused by unevenly partitioned inputs or hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.session import get_parallelism

MAX_HOT_KEYS = 1_000
MIN_HOT_ROWS = 1_000

_SALTS_PER_TASK = 4


def ensure_min_partitions(scan: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions before expensive per-row work. Larger scans aren't shuffled."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if 2 * scan.rdd.getNumPartitions() <= cores else scan


def find_hot_keys(
    rows: DataFrame, key: str, counted_as: str | None = None
) -> list[int]:
    """Return the hashes of the most frequent values of ``key`` that have enough rows to be worth salting.

    If ``rows`` is already grouped by the key, ``counted_as`` is the expression that gives each group's size.
    """
    hashed = F.xxhash64(key)
    counts = (
        rows.select(hashed, F.expr(counted_as).alias("count"))
        if counted_as
        else rows.groupBy(hashed).count()
    )
    hot_key_counts = (
        counts.filter(f"count >= {MIN_HOT_ROWS}")
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return [key_hash for key_hash, _ in hot_key_counts]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    spread_by: Sequence[str],
    hot: Sequence[int] | DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting hot keys to distribute their rows across tasks.

    Adaptive query execution splits skewed joins only when both sides come directly from a shuffle, which rules out
    joining an aggregate back to its rows. Here the rows of a hot key are salted by the ``spread_by`` columns, and
    only that key's ``lookup`` rows are replicated per salt. ``hot`` affects only performance: pass the result of
    ``find_hot_keys`` if available, or a DataFrame in which the keys are cheaper to count. Counting is skipped if
    ``lookup`` will be broadcast anyway.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join can't be a {how} join.")
    if hot is None or isinstance(hot, DataFrame):
        hot = (
            []
            if _will_be_broadcast(lookup)
            else find_hot_keys(rows if hot is None else hot, key)
        )
    if not hot:
        return rows.join(lookup, key, how)
    num_salts = _SALTS_PER_TASK * get_parallelism(rows.sparkSession)
    is_hot = f"xxhash64({key}) IN ({', '.join(f'{key_hash}L' for key_hash in hot)})"
    salted = rows.withColumn(
        "_salt",
        F.expr(f"if({is_hot}, pmod(hash({', '.join(spread_by)}), {num_salts}), 0)"),
    )
    replicated = lookup.withColumn(
        "_salt", F.expr(f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0)))")
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def salted_join_with_counts(
    rows: DataFrame, key_counts: DataFrame, key: str, how: str, spread_by: Sequence[str]
) -> DataFrame:
    """Run ``salted_join`` against a materialized aggregate of ``rows``, using its ``count`` column to find hot keys."""
    return salted_join(
        rows, key_counts, key, how, spread_by, find_hot_keys(key_counts, key, "count")
    )


def _will_be_broadcast(lookup: DataFrame) -> bool:
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )
