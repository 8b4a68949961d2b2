"""Exact Jaccard similarity self-join of documents on their word shingles, using prefix trees.

1. Documents with identical shingle sets are deduplicated into one set with a copy count.
2. A set with too many shingles that occur in no other set can't match. Counting these in a slice of the hash range is
   enough to prune most sets, and only the remaining candidates are expanded in full.
3. Their shingles are sorted in one global order, rarest first. Matching sets share a token in their prefixes.
4. Each set is indexed in the trie of one home group, and probes the groups that index any of its prefix tokens.
5. Tasks return a link count and one edge per set instead of materialising pairs.

Shingles are compared by 64-bit hash and whole sets by 128-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_lists,
    filtered_offsets,
    counts_to_offsets,
    ranges,
    scramble,
    segment_sums,
)
from topicloom.llm.documents import (
    deduplicate_by_id,
    select_texts,
    unwrap_rows,
    wrap_rows,
)
from topicloom.llm.groups import connected_components, merge_components
from topicloom.llm.set_trie import SetTrie
from topicloom.llm.texts import TextBuffer, chunk_batches
from topicloom.llm.tiles import map_tiles, with_leaders
from topicloom.operators.skew import (
    find_hot_keys,
    salted_join_with_counts,
    salted_join,
    ensure_min_partitions,
)
from topicloom.session import checkpoint_and_clean_shuffles

TILE_TOKENS = 1 << 19

_ROW_TOKENS = 128
_SCREEN_MARGIN = 1.5


def jaccard_join(
    docs: DataFrame, words: int = 5, percent: int = 80, tile_tokens: int = TILE_TOKENS
) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected
    component) and ``n_links`` (the number of other documents it matches, including exact duplicates).

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``words`` words is a single shingle.
    Null or blank texts have no shingles or links. Texts are never truncated. Null and duplicate ids are resolved by
    ``deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
    """
    return _join(
        select_texts(deduplicate_by_id(docs)),
        words,
        percent,
        tile_tokens,
        count_links=True,
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, tile_tokens: int = TILE_TOKENS
) -> DataFrame:
    """Keep the document with the minimum id in each ``jaccard_join`` component, preserving all its columns."""
    docs = deduplicate_by_id(docs)
    components = _join(
        select_texts(docs), words, percent, tile_tokens, count_links=False
    )
    duplicate_ids = checkpoint_and_clean_shuffles(
        components.filter("doc_id != component_id").select("doc_id")
    )
    return unwrap_rows(wrap_rows(docs).join(duplicate_ids, "doc_id", "left_anti"))


def _join(
    texts: DataFrame, words: int, percent: int, tile_tokens: int, count_links: bool
) -> DataFrame:
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs a word at least, and percent must be above 0 and at most 100."
        )
    compute_sketches = partial(
        _sketch, words=words, share=_SCREEN_MARGIN * (100 - percent) / 100
    )
    schema = "doc_id long, size long, digest binary, screened array<long>"
    sketches = checkpoint_and_clean_shuffles(
        ensure_min_partitions(texts).mapInArrow(compute_sketches, schema)
    )
    distinct_sets = checkpoint_and_clean_shuffles(
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("count"))
    )
    candidates = texts.withColumnRenamed("doc_id", "id").join(
        _prune_candidates(sketches, distinct_sets, percent), "id"
    )
    sets = checkpoint_and_clean_shuffles(
        candidates.mapInArrow(
            partial(_shingle_batches, words=words),
            "id long, copies long, shingles array<long>",
        )
    )
    matches = _verify_candidates(
        _build_probes(_sort_tokens_by_frequency(sets), percent),
        percent,
        tile_tokens,
        count_links,
    )

    link_counts = matches.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(matches.select("id", "root")).withColumnRenamed(
        "node", "id"
    )
    set_results = distinct_sets.join(link_counts, "id", "left").join(
        roots, "id", "left"
    )
    doc_results = salted_join(
        sketches,
        set_results,
        "digest",
        "left",
        ["doc_id"],
        _find_hot_digests(distinct_sets),
    )
    return doc_results.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, id, doc_id) AS component_id",
        *["coalesce(count - 1, 0) + coalesce(links, 0) AS n_links"] * count_links,
    )


def _find_hot_digests(distinct_sets: DataFrame) -> list[int]:
    """Find the hot join keys: digests of heavily duplicated sets, plus the digest shared by all empty sets."""
    empty_digest = distinct_sets.sparkSession.range(1).selectExpr(
        "unhex(repeat('00', 16)) AS digest", f"{2**62} AS count"
    )
    return find_hot_keys(
        distinct_sets.select("digest", "count").union(empty_digest), "digest", "count"
    )


def _prune_candidates(
    sketches: DataFrame, distinct_sets: DataFrame, percent: int
) -> DataFrame:
    """Filter out sets that provably have too many unshared shingles to reach the similarity threshold."""
    sets = sketches.selectExpr("doc_id AS id", "size", "screened").join(
        distinct_sets, "id"
    )
    by_shingle = sets.selectExpr("id", "explode(screened) AS shingle").groupBy(
        "shingle"
    )
    unshared = by_shingle.agg(
        F.min("id").alias("id"), F.count("*").alias("owners")
    ).filter("owners = 1")
    set_sizes = sketches.selectExpr("doc_id AS id", "size").join(distinct_sets, "id")
    set_stats = set_sizes.join(
        unshared.groupBy("id").agg(F.count("*").alias("unshared")), "id", "left"
    )
    candidates = set_stats.filter(
        f"100 * (size - coalesce(unshared, 0)) >= {percent} * size"
    )
    return checkpoint_and_clean_shuffles(candidates.selectExpr("id", "count AS copies"))


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Encode each set's shared shingles as sorted ``tokens``: a frequency bucket in the high bits, then the hash."""
    exploded = sets.selectExpr("id", "explode(shingles) AS shingle")
    shared_counts = checkpoint_and_clean_shuffles(
        exploded.groupBy("shingle").count().filter("count > 1")
    )
    token_sql = "shiftleft(bigint(log2(count)), 57) | shiftrightunsigned(shingle, 7)"
    encoded = salted_join_with_counts(
        exploded, shared_counts, "shingle", "inner", ["id"]
    ).selectExpr("id", f"{token_sql} AS token")
    tokens = (
        encoded.repartition("id")
        .groupBy("id")
        .agg(F.expr("sort_array(collect_list(token)) AS tokens"))
    )
    return checkpoint_and_clean_shuffles(
        sets.selectExpr("id", "copies", "bigint(size(shingles)) AS size").join(
            tokens, "id"
        )
    )


def _build_probes(sets: DataFrame, percent: int) -> DataFrame:
    """Build one row per set and group that it probes, with ``stored`` true in its home group.

    A pair is found when the larger set probes the smaller set's home group. For a threshold ``t``, the overlap must
    cover ``2t / (1 + t)`` of the smaller set and ``t`` of the larger, which determines their prefix lengths.
    A set's home group is its most frequent prefix token, so that near-duplicates are co-located.
    """

    def explode_prefix(numerator: int, denominator: int) -> DataFrame:
        overlap_sql = f"(size * {numerator} + {denominator - 1}) div {denominator}"
        return sets.selectExpr(
            "id",
            f"explode(slice(tokens, 1, greatest(int(size(tokens) - {overlap_sql}) + 1, 0))) token",
        )

    index_tokens = explode_prefix(2 * percent, 100 + percent)
    token_counts = checkpoint_and_clean_shuffles(index_tokens.groupBy("token").count())
    with_counts = salted_join_with_counts(
        index_tokens, token_counts, "token", "inner", ["id"]
    )
    home_groups = checkpoint_and_clean_shuffles(
        with_counts.groupBy("id").agg(
            F.expr("max_by(token, struct(count, token)) AS home")
        )
    )
    inverted_index = (
        index_tokens.join(home_groups, "id")
        .selectExpr("token", "home AS group")
        .distinct()
    )
    probe_groups = (
        salted_join(
            explode_prefix(percent, 100), inverted_index, "token", "inner", ["id"]
        )
        .select("id", "group")
        .distinct()
    )
    probes = probe_groups.join(sets.join(home_groups, "id", "left"), "id")
    tile_columns = (
        "group <=> home AS stored",
        "true AS probing",
        f"size(tokens) + {_ROW_TOKENS} AS load",
    )
    return checkpoint_and_clean_shuffles(
        probes.selectExpr("group", "id", "copies", "size", "tokens", *tile_columns)
    )


def _verify_candidates(
    probes: DataFrame, percent: int, tile_tokens: int, count_links: bool
) -> DataFrame:
    """Verify candidates and return rows of ``id``, a partial ``links`` count and a ``root`` that it is connected to.

    In a skewed group, sets so similar to the leader that they must form a clique are never compared pairwise, which
    keeps the cost linear for a huge group of near-duplicates. If links aren't counted, matching the leader is enough.
    """
    overlap_sql = "size(array_intersect(tokens, leader.tokens))"
    if count_links:
        near_leader_sql = f"{100 + percent}L * (2 * {overlap_sql} - size(leader.tokens)) >= {2 * percent} * size"
    else:
        near_leader_sql = f"id = leader.id OR {100 + percent}L * {overlap_sql} >= {percent} * (size + leader.size)"
    probes_with_leaders = with_leaders(
        probes,
        ["id", "size", "tokens"],
        "size - size(tokens), id",
        tile_tokens,
        bytes_per_load=8,
    )
    flagged = checkpoint_and_clean_shuffles(
        probes_with_leaders.withColumn(
            "settled", F.expr(f"stored AND leader IS NOT NULL AND ({near_leader_sql})")
        ).drop("leader")
    )
    trie_matches = map_tiles(
        flagged,
        partial(_probe_tiles, percent=percent),
        "id long, links long, root long",
        tile_tokens,
    )

    clique_members = flagged.filter("settled").select("group", "id", "copies")
    aggregates = (
        F.min("id").alias("root"),
        F.sum("copies").alias("members"),
        F.count("*").alias("count"),
    )
    cliques = salted_join_with_counts(
        clique_members,
        checkpoint_and_clean_shuffles(clique_members.groupBy("group").agg(*aggregates)),
        "group",
        "inner",
        ["id"],
    )
    return checkpoint_and_clean_shuffles(
        trie_matches.union(cliques.selectExpr("id", "members - copies", "root"))
    )


def _shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    texts = TextBuffer.of(pc.ascii_lower(column))
    hashes, offsets = texts.word_hashes(texts.not_blank())
    lengths = np.diff(offsets)
    # Pad each text so that shingles don't cross document boundaries.
    starts = counts_to_offsets(lengths + words)
    padded = np.zeros(starts[-1], np.uint64)
    padded[ranges(starts[:-1], lengths)] = hashes
    rolling_hashes = padded.copy()
    for shift in range(1, words):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes[:-shift] += padded[shift:]
    counts = np.maximum(lengths - words + 1, lengths > 0)
    shingles = scramble(rolling_hashes[ranges(starts[:-1], counts)])
    offsets = counts_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_distinct = np.ones(len(shingles), bool)
    is_distinct[1:] = shingles[1:] != shingles[:-1]
    is_distinct[offsets[:-1][counts > 0]] = True
    return shingles[is_distinct], filtered_offsets(is_distinct, offsets)


def _sketch(
    batches: Iterable[pa.RecordBatch], words: int, share: float
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        shingles, offsets = _shingle_sets(batch["text"], words)
        digest_halves = np.column_stack(
            [segment_sums(values, offsets) for values in (shingles, scramble(shingles))]
        )
        is_sampled = (shingles >> 48) < share * (1 << 16)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": np.diff(offsets),
                "digest": TextBuffer(
                    digest_halves.view(np.uint8).ravel(), 16 * np.arange(len(offsets))
                ).to_arrow(),
                "screened": pa.ListArray.from_arrays(
                    filtered_offsets(is_sampled, offsets),
                    shingles[is_sampled].view(np.int64),
                ),
            }
        )


def _shingle_batches(
    batches: Iterable[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        shingles, offsets = _shingle_sets(batch["text"], words)
        shingle_lists = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
        yield batch.select(["id", "copies"]).append_column("shingles", shingle_lists)


def _probe_tiles(
    batch: pa.RecordBatch, tiles: np.ndarray, percent: int
) -> Iterator[pa.RecordBatch]:
    ids, copies, sizes, is_stored, is_probing = map(
        np.asarray, batch.select(["id", "copies", "size", "stored", "probing"])
    )
    tokens, offsets = flatten_lists(batch["tokens"])
    link_counts = np.zeros(len(batch), np.int64)
    roots = ids.copy()
    size_ranks = np.argsort(np.lexsort((ids, sizes)))
    for start, stop in pairwise(tiles.tolist()):
        indexed, probes = (
            start + np.flatnonzero(mask[start:stop]) for mask in (is_stored, is_probing)
        )
        if (
            not indexed.size
            or not probes.size
            or size_ranks[probes].max() <= size_ranks[indexed].min()
        ):
            continue
        token_ids = np.unique(
            tokens[offsets[start] : offsets[stop]], return_inverse=True
        )[1]
        sets = dict(
            enumerate(
                np.split(token_ids, offsets[start + 1 : stop] - offsets[start]), start
            )
        )
        trie = SetTrie([sets[row] for row in indexed], sizes[indexed])
        labels = np.arange(stop - start)
        for leaf, probe_indices in trie.matches(
            [sets[row] for row in probes], sizes[probes], percent
        ):
            row, matched_rows = indexed[leaf], probes[probe_indices]
            matched_rows = matched_rows[size_ranks[matched_rows] > size_ranks[row]]
            link_counts[row] += copies[matched_rows].sum()
            link_counts[matched_rows] += copies[row]
            merge_components(labels, np.append(matched_rows, row) - start)
        roots[start:stop] = ids[start + labels]
    yield pa.record_batch({"id": ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )
