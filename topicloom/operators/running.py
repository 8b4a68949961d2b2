"""Compute running totals over ordered rows without moving a whole group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.session import checkpoint_and_clean_shuffles, get_parallelism


def with_running_total(
    rows: DataFrame, amount: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``before``, the sum of the expression ``amount`` over a group's preceding rows, and the group's ``total``.

    The rows are range-partitioned. One window runs within each partition, and another over the subtotals only.
    Nulls sort first and form their own group. ``rows`` is read twice, so persist it if it is expensive to compute.
    """
    ranges = rows.repartitionByRange(
        get_parallelism(rows.sparkSession), *within, *order_by
    )
    partitioned = checkpoint_and_clean_shuffles(
        ranges.withColumn(
            "_piece", F.struct(F.spark_partition_id().alias("_range"), *within)
        )
    )
    group_window = Window.partitionBy(*(f"_piece.{name}" for name in within))
    subtotals = partitioned.groupBy("_piece").agg(F.expr(f"sum({amount}) AS own"))
    offsets = subtotals.select(
        "_piece",
        (F.sum("own").over(group_window.orderBy("_piece._range")) - F.col("own")).alias(
            "before"
        ),
        F.sum("own").over(group_window).alias("total"),
    )
    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_sum = (
        F.col("before") + F.sum(F.expr(amount)).over(running_window) - F.expr(amount)
    )
    return (
        partitioned.join(offsets, "_piece")
        .withColumn("before", preceding_sum)
        .drop("_piece")
    )
