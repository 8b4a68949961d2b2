"""Look up titles in general staging without scanning every run.

Each run partition has a persisted Bloom filter of its titles, using 8 to 16 bytes per title. A lookup probes the
filters and scans only the matching partitions, which also eliminates false positives.

Each filter is a split-block Bloom filter, stored as a table of blocks of eight 64-bit words. A title hashes to one block
and one bit in each of its words. Filters are therefore built with an aggregation and probed with a join, and never need
to fit on one machine. The false positive rate is below one in a million, so even a batch of thousands of titles prunes
nearly every partition that contains none of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.schemas import GENERAL_STAGING, Table
from topicloom.sources.warehouse import Warehouse

_TITLES_PER_BLOCK = 8
_BLOOM_MASK_EXPRS = {
    f"word_{word}": f"shiftleft(1L, int(shiftright(pattern, {6 * word}) & 63))"
    for word in range(8)
}

TITLE_BLOOM_FILTERS = Table(
    "staged_title_filters",
    {
        "blocks": "bigint",
        "block": "bigint",
        **dict.fromkeys(_BLOOM_MASK_EXPRS, "bigint"),
    },
    None,
    ("run_id",),
)


def update_bloom_filters(warehouse: Warehouse) -> None:
    """Build missing Bloom filters for staged runs, regardless of which job wrote them. Runs and filters are immutable."""
    warehouse.create(GENERAL_STAGING, TITLE_BLOOM_FILTERS)
    for (run_id,) in sorted(
        warehouse.attached(GENERAL_STAGING) - warehouse.attached(TITLE_BLOOM_FILTERS)
    ):
        titles = warehouse.read(GENERAL_STAGING, run_id=run_id)
        num_blocks = 1 << (titles.count() // _TITLES_PER_BLOCK).bit_length()
        word_aggs = (
            F.expr(f"bit_or({mask}) AS {word}")
            for word, mask in _BLOOM_MASK_EXPRS.items()
        )
        warehouse.append(
            TITLE_BLOOM_FILTERS,
            _hash_titles(titles, [num_blocks])
            .groupBy("blocks", "block")
            .agg(*word_aggs),
            run_id=run_id,
        )


def find_candidate_runs(warehouse: Warehouse, titles: DataFrame) -> list[str]:
    """Return the IDs of all runs that staged any ``feed_title`` in ``titles``, with rare false positives."""
    update_bloom_filters(warehouse)
    filters = warehouse.read(TITLE_BLOOM_FILTERS)
    # Filter sizes are powers of two, so there are few distinct values to collect.
    filter_sizes = [
        num_blocks for (num_blocks,) in filters.select("blocks").distinct().collect()
    ]
    joined = filters.join(_hash_titles(titles, filter_sizes), ["blocks", "block"])
    matches = joined.filter(
        " AND ".join(
            f"({word} & {mask}) != 0" for word, mask in _BLOOM_MASK_EXPRS.items()
        )
    )
    return sorted(run_id for (run_id,) in matches.select("run_id").distinct().collect())


def staged_rows(warehouse: Warehouse, titles: DataFrame) -> DataFrame:
    """Return general staging rows whose ``feed_title`` is in ``titles``, which must be materialized and distinct."""
    run_ids = find_candidate_runs(warehouse, titles)
    return (
        warehouse.read(GENERAL_STAGING)
        .filter(F.col("run_id").isin(run_ids))
        .join(titles, "feed_title", "left_semi")
    )


def find_unstaged_titles(
    warehouse: Warehouse, titles: DataFrame, model_name: str
) -> DataFrame:
    """Return the titles that no run has staged for the model. ``titles`` must be materialized and distinct."""
    staged = staged_rows(warehouse, titles).filter(F.col("model_name") == model_name)
    return titles.join(
        staged.select("feed_title").distinct(), "feed_title", "left_anti"
    )


def _hash_titles(titles: DataFrame, filter_sizes: list[int]) -> DataFrame:
    """Compute each title's ``block`` index per filter size and the ``pattern`` hash that determines its bit masks."""
    exploded = titles.select(
        "feed_title",
        F.explode(F.lit(filter_sizes).cast("array<bigint>")).alias("blocks"),
    )
    return exploded.selectExpr(
        "blocks",
        "pmod(xxhash64(feed_title), blocks) block",
        "xxhash64(1, feed_title) AS pattern",
    )
