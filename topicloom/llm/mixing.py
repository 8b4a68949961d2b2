"""Temperature-based data mixing: smooth the sources' token shares, then fill each quota from shuffled blocks.

A source's weight is its token share raised to an exponent between 0 (uniform) and 1 (proportional), then normalised.
Documents are hashed into blocks, and each epoch reshuffles the blocks and the documents within them until the quota is
reached. Only block totals are summed across tasks, so no source has to be sorted in a single partition.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.documents import deduplicate_by_id, unwrap_rows, wrap_rows
from topicloom.operators.skew import salted_join_with_counts
from topicloom.session import checkpoint_and_clean_shuffles

_BISECTIONS = 50
_BUCKET_BITS = 12


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, repetition limit and token budget for a mixture.

    ``entropy`` is the normalised entropy of the source weights; shares are smoothed only enough to reach it.
    ``max_epochs`` caps how often any source is repeated and takes precedence over ``entropy``. The budget is ``tokens``
    if set, otherwise ``budget_share`` of the corpus's total token count.
    """

    entropy: float = 0.98
    max_epochs: float = 4.0
    budget_share: float = 1.0
    tokens: int | None = None


@dataclass(frozen=True)
class Mixture:
    """The ``exponent``, per-source stats (``tokens``, ``weight``, ``quota``, ``epochs``) and sampled ``documents``."""

    exponent: float
    sources: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
    block_docs: int = 256,
) -> Mixture:
    """Upsample or downsample each ``source`` to its token quota, to within half a document.

    Output documents keep their columns and gain ``n_tokens``, a zero-based ``epoch`` and a ``position`` between 0 and
    1; sorting by position interleaves the sources evenly. ``tokens`` is the per-document token count and defaults to
    the word count. The result depends on ``seed`` but not on partitioning.

    A null source is treated as a separate source. Documents with no tokens, such as null or blank texts, are dropped.
    Null and duplicate ids are handled by ``deduplicate_by_id``. The added columns overwrite any with the same name, and
    empty input returns no rows. Raises ``ValueError`` if the budget exceeds ``max_epochs`` passes over the corpus.

    Documents are never truncated. A document is included if its midpoint falls within the quota, so a very long one can
    overshoot or underfill it. Equal-sized sources get equal weights. Hash ties are broken by block and ``doc_id``.
    """
    docs = deduplicate_by_id(docs)
    tokens = (
        F.regexp_count(F.col("text").cast("string"), F.lit(r"\S+"))
        if tokens is None
        else tokens
    )
    source_key = F.expr("coalesce(concat('=', source), '') AS pool")
    doc_sizes = checkpoint_and_clean_shuffles(
        docs.select(
            F.expr("bigint(doc_id) AS doc_id"),
            source_key,
            tokens.cast("long").alias("n_tokens"),
        )
    )
    doc_sizes = doc_sizes.filter("n_tokens > 0")
    doc_sizes = doc_sizes.withColumn(
        "block",
        F.expr(
            f"pmod(xxhash64(doc_id, {seed}), {doc_sizes.count() // block_docs + 1})"
        ),
    )
    blocks = checkpoint_and_clean_shuffles(
        doc_sizes.groupBy("pool", "block").agg(F.sum("n_tokens").alias("size"))
    )
    source_stats = checkpoint_and_clean_shuffles(
        blocks.groupBy("pool").agg(
            F.sum("size").alias("tokens"), F.count("*").alias("count")
        )
    )

    # Safe to collect: weights depend only on source size, and n tokens allow at most sqrt(2n) distinct sizes.
    sizes, counts = map(
        np.asarray,
        source_stats.groupBy("tokens").count().toArrow().sort_by("tokens").columns,
    )
    budget = (
        target.budget_share * int(sizes @ counts)
        if target.tokens is None
        else target.tokens
    )
    exponent = solve_exponent(sizes, counts, budget, target)
    weight = F.pow("tokens", F.lit(exponent)) / float(sizes**exponent @ counts)
    source_stats = source_stats.withColumns(
        {"weight": weight, "quota": F.round(weight * budget).cast("long")}
    )

    sampled_docs = checkpoint_and_clean_shuffles(
        _sample_documents(doc_sizes, _sample_blocks(blocks, source_stats, seed), seed)
    )
    sources = source_stats.selectExpr(
        "if(pool = '', NULL, substring(pool, 2)) AS source",
        "tokens",
        "weight",
        "quota",
        "quota / tokens AS epochs",
    )
    return Mixture(
        exponent,
        sources,
        unwrap_rows(
            wrap_rows(docs).join(sampled_docs, "doc_id"),
            "n_tokens",
            "epoch",
            "position",
        ),
    )


def solve_exponent(
    sizes: np.ndarray, counts: np.ndarray, budget: float, target: MixTarget
) -> float:
    """Solve for the mixing exponent, given ``counts[i]`` sources of ``sizes[i]`` tokens each.

    Entropy and repetition both decrease as the exponent increases.
    """
    if budget > target.max_epochs * (sizes @ counts) > 0:
        raise ValueError(
            f"{budget:.0f} tokens would repeat the corpus more than {target.max_epochs} times."
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def is_below_target_entropy(exponent: float) -> bool:
        return (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ counts
            < target.entropy * np.log(counts.sum()) - 1e-12
        )

    def is_within_max_epochs(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / sizes).max() <= target.max_epochs

    return (
        max(
            _bisect_threshold(is_below_target_entropy),
            _bisect_threshold(is_within_max_epochs),
        )
        if len(sizes) > 1
        else 1.0
    )


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest value in [0, 1] that satisfies ``predicate``, or return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _sample_blocks(blocks: DataFrame, source_stats: DataFrame, seed: int) -> DataFrame:
    """Return each epoch's blocks that start within their source's quota, with their token offset as ``spent``.

    The cumulative sum has two stages: blocks are bucketed (``shelf``) by the top bits of their hash sort key (``lot``),
    then summed across and within buckets.
    """
    blocks_with_quota = salted_join_with_counts(
        blocks, source_stats.filter("quota > 0"), "pool", "inner", ["block"]
    )
    epoch_blocks = blocks_with_quota.withColumn(
        "epoch", F.expr("explode(sequence(0, int((quota - 1) div tokens)))")
    )
    hashed_blocks = epoch_blocks.withColumn(
        "lot", F.expr(f"xxhash64(pool, epoch, block, {seed})")
    )
    bucketed_blocks = hashed_blocks.withColumn(
        "shelf", F.shiftright("lot", 64 - _BUCKET_BITS)
    )
    bucket_keys = ["pool", "epoch", "shelf"]
    bucket_sizes = bucketed_blocks.groupBy(bucket_keys).agg(F.sum("size").alias("size"))
    bucket_offsets = bucket_sizes.selectExpr(
        *bucket_keys,
        f"{_exclusive_cumsum_sql('size', 'pool, epoch', 'shelf')} AS earlier",
    )
    offset_sql = f"epoch * tokens + earlier + {_exclusive_cumsum_sql('size', 'pool, epoch, shelf', 'lot, block')} AS spent"
    block_offsets = bucketed_blocks.join(bucket_offsets, bucket_keys).selectExpr(
        "pool", "block", "epoch", "quota", offset_sql
    )
    return block_offsets.filter("spent < quota")


def _sample_documents(
    doc_sizes: DataFrame, sampled_blocks: DataFrame, seed: int
) -> DataFrame:
    """Return the documents in the sampled blocks whose midpoint falls within the quota."""
    offset_sql = _exclusive_cumsum_sql(
        "n_tokens", "pool, block, epoch", f"xxhash64(epoch, doc_id, {seed}), doc_id"
    )
    position_sql = f"(spent + {offset_sql} + n_tokens / 2) / quota AS position"
    candidates = doc_sizes.join(sampled_blocks, ["pool", "block"])
    return candidates.selectExpr("doc_id", "n_tokens", "epoch", position_sql).filter(
        "position <= 1"
    )


def _exclusive_cumsum_sql(value: str, partition: str, order: str) -> str:
    return f"(sum({value}) OVER (PARTITION BY {partition} ORDER BY {order} ROWS UNBOUNDED PRECEDING) - {value})"
