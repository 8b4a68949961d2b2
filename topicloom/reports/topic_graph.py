"""Algorithms on the free-topic co-occurrence graph, where two topics are neighbours if an answer lists both.

The edge count is quadratic in answer length, so edges are never materialized. The algorithms traverse the bipartite
topic-answer graph instead, which needs only one row per listed topic.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.operators.completion import parse_free_topic_lists
from topicloom.operators.skew import find_hot_keys, salted_join
from topicloom.reports.answers import normalize_taxonomy_labels
from topicloom.session import checkpoint_and_clean_shuffles

MAX_BROADCAST_BYTES = 32 << 20

_BYTES_PER_SCORE = 48
_STEPS_PER_CHECKPOINT = 5
_LEVELS_PER_CHECKPOINT = 16


def _explode_topic_lists(completions: DataFrame, min_size: int) -> DataFrame:
    """Explode distinct lists into one row per ``free_topic``, with the list's ``size`` and ``weight`` (call count)."""
    topic_lists = checkpoint_and_clean_shuffles(
        parse_free_topic_lists(completions)
        .groupBy(F.expr("sort_array(topics) AS topics"))
        .agg(F.expr("count(*) AS weight"))
        .withColumn("list_id", F.monotonically_increasing_id())
    )
    return topic_lists.filter(f"size(topics) >= {min_size}").selectExpr(
        "list_id", "weight", "size(topics) AS size", "explode(topics) AS free_topic"
    )


def free_topic_centrality(
    completions: DataFrame,
    steps: int = 10,
    damping: float = 0.85,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Compute the weighted PageRank and number of distinct ``neighbours`` of each non-isolated free topic.

    An edge's weight is the number of calls that list both topics.
    """
    members = _explode_topic_lists(completions, min_size=2)
    strength = F.expr("sum(weight * (size - 1)) AS strength")
    lists_key = F.expr(
        "struct(bit_xor(xxhash64(list_id)), bit_xor(xxhash64(list_id, 1))) AS lists_key"
    )
    topics = checkpoint_and_clean_shuffles(
        members.groupBy("free_topic").agg(strength, lists_key)
    )
    topic_count, estimated_bytes = topics.selectExpr(
        "count(*)", f"sum(octet_length(free_topic) + {_BYTES_PER_SCORE})"
    ).first()
    join_members = _choose_member_join(
        members, (estimated_bytes or 0) <= max_broadcast_bytes
    )

    scores = topics.withColumn("centrality", F.lit(1 / max(topic_count, 1)))
    centrality = F.expr(
        f"{(1 - damping) / max(topic_count, 1)}D + {damping}D * sum(inflow) AS centrality"
    )
    for step in range(steps):
        if step and step % _STEPS_PER_CHECKPOINT == 0:
            scores = checkpoint_and_clean_shuffles(scores)
        scores = (
            join_members(
                scores.selectExpr("free_topic", "centrality / strength AS share")
            )
            .selectExpr(
                "*",
                "weight * (sum(share) OVER (PARTITION BY list_id) - share) AS inflow",
            )
            .groupBy("free_topic")
            .agg(strength, centrality)
        )
    neighbour_counts = _count_neighbours(members, topics, join_members)
    return neighbour_counts.join(
        scores.select("free_topic", "centrality"), "free_topic"
    )


def _choose_member_join(
    members: DataFrame, can_broadcast: bool
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins per-topic values to ``members``: a broadcast join if they fit, else a salted one."""
    if can_broadcast:
        members_by_list = members.repartition("list_id")
        return lambda topic_values: members_by_list.join(
            F.broadcast(topic_values), "free_topic"
        )
    hot_keys = find_hot_keys(members, "free_topic")
    return lambda topic_values: salted_join(
        members, topic_values, "free_topic", "inner", ["list_id"], hot_keys
    )


def _count_neighbours(
    members: DataFrame,
    topics: DataFrame,
    join_members: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Count each topic's distinct neighbours using a bitmap union of its lists, with 64 topics per word.

    Topics are indexed by strength, so frequent neighbours share bitmap words. Topics with identical list membership get
    adjacent indices and share one union, which keeps long answers cheap when their topics appear nowhere else.
    """
    sorted_topics = topics.orderBy(F.desc("strength"), "lists_key")
    topic_indices = checkpoint_and_clean_shuffles(
        sorted_topics.select(
            "free_topic", F.monotonically_increasing_id().alias("number")
        )
    )
    bits = F.expr("bit_or(shiftleft(1L, int(number % 64))) AS bits")
    bitmaps = (
        join_members(topic_indices)
        .groupBy("list_id", F.expr("number div 64 AS word"))
        .agg(bits)
    )
    representatives = join_members(
        topics.groupBy("lists_key").agg(F.expr("min(free_topic) AS free_topic"))
    )
    counts = (
        salted_join(
            representatives, bitmaps, "list_id", "inner", ["free_topic"], hot=members
        )
        .groupBy("lists_key", "word")
        .agg(F.expr("bit_or(bits) AS bits"))
        .groupBy("lists_key")
        .agg(F.expr("sum(bit_count(bits)) - 1 AS neighbours"))
    )
    return salted_join(topics, counts, "lists_key", "inner", ["free_topic"]).select(
        "free_topic", "neighbours"
    )


def attach_to_taxonomy(completions: DataFrame, topics: DataFrame) -> DataFrame:
    """Find each free topic's nearest ``anchor`` (a free topic that is a taxonomy label) and its distance in ``hops``.

    Ties resolve to the smallest anchor, and both values are null if no anchor is reachable. The search is breadth-first
    with no depth limit. Visited lists are dropped, so each level reads less data than the previous one.
    The frontier is never broadcast, so driver memory is independent of vocabulary size and search depth.
    """
    members = _explode_topic_lists(completions, min_size=1).select(
        "list_id", "free_topic"
    )
    hot_keys = find_hot_keys(members, "free_topic")
    anchors = (
        members.join(normalize_taxonomy_labels(topics), "free_topic", "left_semi")
        .select("free_topic")
        .distinct()
    )
    frontier = anchors.selectExpr("free_topic", "free_topic AS anchor")
    visited = frontier.withColumn("hops", F.lit(0))
    for hops in count(1):
        unvisited = checkpoint_and_clean_shuffles(
            salted_join(
                members,
                frontier.hint("merge"),
                "free_topic",
                "left",
                ["list_id"],
                hot_keys,
            )
            .selectExpr("*", "min(anchor) OVER (PARTITION BY list_id) AS nearest")
            .filter("anchor IS NULL")
            .drop("anchor")
        )
        reached = unvisited.filter("nearest IS NOT NULL")
        if reached.isEmpty():
            return visited.unionByName(
                unvisited.select("free_topic").distinct(), allowMissingColumns=True
            )
        frontier = reached.groupBy("free_topic").agg(F.expr("min(nearest) AS anchor"))
        members = unvisited.filter("nearest IS NULL").drop("nearest")
        hot_keys = hot_keys and find_hot_keys(members, "free_topic")
        visited = visited.union(frontier.withColumn("hops", F.lit(hops)))
        if hops % _LEVELS_PER_CHECKPOINT == 0:
            visited = checkpoint_and_clean_shuffles(visited.hint("rebalance"))
