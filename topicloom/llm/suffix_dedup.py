"""Exact substring deduplication using a sparse suffix array sorted in buckets.

Each window of ``length`` bytes has an anchor (its minimizer): the short substring with the smallest hash. Identical
windows have the same anchor at the same offset, so only suffixes that start at an anchor occurring more than once need
sorting. An excerpt is a run of consecutive windows that share an anchor.

Excerpts are bucketed by anchor. Sorting a bucket by the suffix from the anchor, and by the reversed prefix before it,
gives the longest common extensions in both directions. A window is a duplicate if another excerpt matches it on both
sides. Identical excerpts are sorted only once, and oversized buckets are split on a longer substring around the anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_lists,
    counts_to_offsets,
    run_offsets,
    segment_sums,
)
from topicloom.llm.documents import deduplicate_by_id, select_texts
from topicloom.llm.suffix_sort import sort_suffixes
from topicloom.llm.texts import (
    TextBuffer,
    chunk_slices,
    chunk_batches,
    read_uint64_windows,
)
from topicloom.llm.tiles import map_groups, split_by_group_size
from topicloom.operators.skew import (
    find_hot_keys,
    salted_join_with_counts,
    salted_join,
    ensure_min_partitions,
)
from topicloom.session import checkpoint_and_clean_shuffles

BUCKET_ROWS = 2_048

_CODE_BYTES = 4
_DIGEST_BYTES = 16
_STRIDE = 1 << 15
_SPLIT = 8
_EXCERPT_COLUMNS = ("digest", "bucket", "lead", "copies", "bytes")


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 400,
    max_bucket_rows: int = BUCKET_ROWS,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a document. Matches never cross document boundaries.
    Returns one row per document with ``doc_id``, ``n_bytes``, the merged removed ``spans`` (``start`` and exclusive
    ``end`` byte offsets), the ``kept`` bytes, and their decoded ``text``, where partial characters become U+FFFD.

    If ``passage_words`` is set, a second pass adds ``n_passage_words``: the number of words in duplicate sequences of
    that many words, split on ASCII whitespace. This pass does not remove anything.

    Null text is treated as empty, and texts are never truncated. Null and duplicate ids are handled by
    ``deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
    """
    if length < 8 or (passage_words is not None and passage_words < 2):
        raise ValueError(
            "Repeats must be at least 8 bytes long, and passages two words."
        )
    texts = select_texts(deduplicate_by_id(docs)).withColumn(
        "text", F.col("text").cast("binary")
    )
    with_spans = texts.join(
        _find_duplicate_spans(texts, length, max_bucket_rows), "doc_id", "left"
    )
    with_spans = with_spans.select("doc_id", "text", "spans.start", "spans.end")
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    if passage_words is not None:
        with_spans = with_spans.join(
            _find_duplicate_word_spans(texts, passage_words, max_bucket_rows),
            "doc_id",
            "left",
        ).fillna(0)
        schema += ", n_passage_words long"
    return with_spans.mapInArrow(_remove_spans, schema).withColumn(
        "text", F.expr("make_valid_utf8(string(kept))")
    )


def _find_duplicate_word_spans(
    texts: DataFrame, words: int, max_bucket_rows: int
) -> DataFrame:
    """Count words in duplicate passages by encoding each word as a fixed-width hash and reusing the byte search."""

    @F.arrow_udf("binary")
    def hash_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in (
            TextBuffer.of(column[rows])
            for column in batches
            for rows in chunk_slices(column)
        ):
            hashes, offsets = chunk.word_hashes(chunk.not_blank())
            yield TextBuffer(
                hashes.astype(f"u{_CODE_BYTES}").view(np.uint8), offsets * _CODE_BYTES
            ).to_arrow()

    spans = _find_duplicate_spans(
        texts.withColumn("text", hash_words("text")),
        words * _CODE_BYTES,
        max_bucket_rows,
    )
    start = f"(span.start + {_CODE_BYTES - 1}) DIV {_CODE_BYTES}"
    end = f"greatest(span.end DIV {_CODE_BYTES}, sum.end)"
    merge_expr = (
        f"struct(sum.words + {end} - greatest({start}, sum.end) AS words, {end} AS end)"
    )
    word_count = f"aggregate(sort_array(spans), struct(0L AS words, 0L AS end), (sum, span) -> {merge_expr}).words"
    return spans.selectExpr("doc_id", f"{word_count} AS n_passage_words")


def _find_duplicate_spans(
    texts: DataFrame, length: int, max_bucket_rows: int
) -> DataFrame:
    """Return each ``doc_id`` that has duplicate substrings, with the possibly overlapping ``spans`` covering them."""
    positions = _find_shared_anchor_positions(texts, length)
    distinct_excerpts = checkpoint_and_clean_shuffles(
        positions.groupBy("digest").agg(
            F.expr("min(struct(doc_id, start, size, bucket, lead)) AS first"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("count"),
        )
    )
    covered = _find_covered_ranges(
        _read_excerpts(texts, distinct_excerpts), length, length, max_bucket_rows
    )
    matches = salted_join(
        positions,
        covered,
        "digest",
        "inner",
        ["doc_id", "start"],
        find_hot_keys(distinct_excerpts, "digest", "count"),
    )
    spans = matches.groupBy("doc_id").agg(
        F.expr(
            "collect_list(struct(start + low AS start, end - size + high AS end)) spans"
        )
    )
    return checkpoint_and_clean_shuffles(spans)


def _find_shared_anchor_positions(texts: DataFrame, length: int) -> DataFrame:
    schema = "doc_id long, start int, end int, size int, lead int, bucket long, digest binary"
    positions = checkpoint_and_clean_shuffles(
        ensure_min_partitions(texts).mapInArrow(
            partial(_find_excerpts, length=length), schema
        )
    )
    positions = positions.withColumn("copies", F.expr("if(end - start > size, 2, 1)"))
    shared_anchors = checkpoint_and_clean_shuffles(
        positions.groupBy("bucket")
        .agg(F.sum("copies").alias("count"))
        .filter("count > 1")
    )
    return checkpoint_and_clean_shuffles(
        salted_join_with_counts(
            positions, shared_anchors, "bucket", "left_semi", ["doc_id", "start"]
        )
    )


def _read_excerpts(texts: DataFrame, distinct_excerpts: DataFrame) -> DataFrame:
    positions_by_doc = distinct_excerpts.groupBy("first.doc_id").agg(
        F.expr("collect_list(struct(digest, copies, first.*)) AS wanted")
    )
    excerpt_struct = "struct(w.digest, w.bucket, w.lead, w.copies, substring(whole, w.start + 1, w.size) AS bytes)"
    # Binding the text to a lambda variable copies it out of its row once instead of once per excerpt.
    excerpts = f"inline(transform(array(text), whole -> transform(wanted, w -> {excerpt_struct}))[0])"
    return checkpoint_and_clean_shuffles(
        texts.join(positions_by_doc, "doc_id")
        .selectExpr(excerpts)
        .toDF(*_EXCERPT_COLUMNS)
    )


def _find_covered_ranges(
    excerpts: DataFrame, length: int, width: int, max_bucket_rows: int
) -> DataFrame:
    """Return the byte range from ``low`` to ``high`` that duplicate windows cover in each distinct excerpt.

    Within a bucket, the distances from a window's start to its anchor span at most ``width``.
    """
    find_duplicates = partial(
        _find_duplicate_windows, length=length, rows=max_bucket_rows
    )
    schema = "digest binary, low int, high int"
    small_buckets, oversized_buckets = split_by_group_size(
        excerpts, "bucket", max_bucket_rows, spread_by="digest"
    )
    if width == 1 or oversized_buckets.isEmpty():
        return checkpoint_and_clean_shuffles(
            map_groups(excerpts, ["bucket"], find_duplicates, schema)
        )
    width = -(-width // _SPLIT)
    sub_excerpts = checkpoint_and_clean_shuffles(
        _bucket_windows(oversized_buckets, length, width)
    )
    distinct = sub_excerpts.groupBy("digest", "bucket", "lead", "bytes").agg(
        F.sum("copies").alias("copies")
    )
    sub_ranges = _find_covered_ranges(
        checkpoint_and_clean_shuffles(distinct), length, width, max_bucket_rows
    )
    joined = salted_join(
        sub_excerpts.select("digest", "whole", "skipped"),
        sub_ranges,
        "digest",
        "inner",
        ["whole"],
    )
    merged = joined.groupBy("whole").agg(
        F.expr("min(skipped + low)"), F.expr("max(skipped + high)")
    )
    return checkpoint_and_clean_shuffles(
        map_groups(small_buckets, ["bucket"], find_duplicates, schema).union(merged)
    )


def _bucket_windows(excerpts: DataFrame, length: int, width: int) -> DataFrame:
    """Bin each excerpt's windows by distance to the anchor, then bucket each bin by the substring its windows share."""
    bins = excerpts.selectExpr(
        "*", f"lead - length(bytes) + {length} AS nearest"
    ).selectExpr(
        "*",
        f"explode(sequence(int(nearest div {width}), int(lead div {width}))) AS cell",
    )
    with_bounds = bins.selectExpr(
        "*",
        f"least(lead, cell * {width} + {width - 1}) AS far",
        f"greatest(nearest, cell * {width}) AS near",
    )
    sub_excerpts = with_bounds.selectExpr(
        "digest AS whole",
        "lead - far AS skipped",
        f"xxhash64(cell, substring(bytes, lead - cell * {width} + 1, {length - width + 1})) AS bucket",
        "far AS lead",
        "copies",
        f"substring(bytes, lead - far + 1, far - near + {length}) AS bytes",
    )
    return sub_excerpts.withColumn(
        "digest", F.expr(f"substring(unhex(sha2(bytes, 256)), 1, {_DIGEST_BYTES})")
    )


def _find_anchors(data: np.ndarray, length: int, anchor_size: int) -> np.ndarray:
    """Return the start of each window's minimum-hash substring of ``anchor_size`` bytes, taking the leftmost on ties."""
    keys = read_uint64_windows(data)[:-7] * GOLDEN_RATIO_64
    span = 8
    while span < anchor_size:
        keys = ((keys[:-span] >> 29) ^ keys[:-span] ^ keys[span:]) * GOLDEN_RATIO_64
        span = 2 * span
    position_mask = np.uint64((1 << len(data).bit_length()) - 1)
    keys = keys & ~position_mask | np.arange(len(keys), dtype=np.uint64)
    span, n_candidates = 1, length - anchor_size + 1
    while step := min(span, n_candidates - span):
        keys = np.minimum(keys[:-step], keys[step:])
        span = span + step
    return (keys & position_mask).view(np.int64)


def _find_excerpts(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    anchor_size = 8 << min((length // 64).bit_length(), 3)
    for batch in chunk_batches(batches):
        texts = TextBuffer.of(batch["text"])
        if np.diff(texts.offsets).max() < length:
            continue
        run_starts, anchors = [], []
        for start in range(0, len(texts.data) - length + 1, _STRIDE):
            chunk_anchors = _find_anchors(
                texts.data[start : start + _STRIDE + length - 1], length, anchor_size
            )
            runs = run_offsets(chunk_anchors)[:-1]
            run_starts.append(start + runs)
            anchors.append(start + chunk_anchors[runs])
        run_starts = np.concatenate(run_starts)
        anchors = np.concatenate(anchors)
        runs = run_offsets(anchors)[:-1]
        yield _build_excerpt_batch(
            batch["doc_id"], texts, run_starts[runs], anchors[runs], length, anchor_size
        )


def _build_excerpt_batch(
    doc_ids: pa.Array,
    texts: TextBuffer,
    run_starts: np.ndarray,
    anchors: np.ndarray,
    length: int,
    anchor_size: int,
) -> pa.RecordBatch:
    """Split same-anchor window runs at document boundaries, merging consecutive identical excerpts into one row."""
    splits = np.unique(
        np.concatenate(
            [run_starts, texts.offsets, np.maximum(texts.offsets - length + 1, 0)]
        )
    )
    doc_idx = np.searchsorted(texts.offsets, splits[:-1], "right") - 1
    in_bounds = splits[:-1] + length <= texts.offsets[doc_idx + 1]
    starts = splits[:-1][in_bounds]
    ends = splits[1:][in_bounds] + length - 1
    doc_idx = doc_idx[in_bounds]
    data = memoryview(texts.data)
    digests = b"".join(
        [
            sha256(data[start:end]).digest()[:_DIGEST_BYTES]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
    )
    runs = run_offsets(doc_idx, np.frombuffer(digests, f"V{_DIGEST_BYTES}"))
    first, last = runs[:-1], runs[1:] - 1
    anchors = anchors[np.searchsorted(run_starts, starts[first], "right") - 1]
    doc_starts = texts.offsets[doc_idx[first]]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx[first]),
            "start": np.int32(starts[first] - doc_starts),
            "end": np.int32(ends[last] - doc_starts),
            "size": np.int32(ends[first] - starts[first]),
            "lead": np.int32(anchors - starts[first]),
            "bucket": texts.span_hashes(anchors, anchors + anchor_size).view(np.int64),
            "digest": TextBuffer(
                np.frombuffer(digests, np.uint8),
                _DIGEST_BYTES * np.arange(len(doc_idx) + 1),
            )
            .to_arrow()
            .take(first),
        }
    )


def _find_duplicate_windows(
    batch: pa.RecordBatch, buckets: np.ndarray, length: int, rows: int
) -> Iterator[pa.RecordBatch]:
    for start, stop in pairwise(run_offsets(buckets[:-1] // rows)):
        chunk = batch[buckets[start] : buckets[stop]]
        offsets = buckets[start : stop + 1] - buckets[start]
        texts = TextBuffer.of(chunk["bytes"])
        anchor_offsets = np.asarray(chunk["lead"])
        sizes = np.diff(texts.offsets)
        is_duplicate = np.asarray(chunk["copies"]) > 1
        symbols = texts.data.astype(np.int16) + 1
        anchors = texts.offsets[:-1] + anchor_offsets
        forward = _LcpIndex(symbols, anchors, sizes - anchor_offsets, offsets)
        backward = _LcpIndex(
            symbols[::-1], len(symbols) - anchors, anchor_offsets, offsets
        )
        low = np.where(is_duplicate, 0, sizes)
        high = np.where(is_duplicate, sizes, 0)
        for distance in range(
            max(length - forward.longest.max(), 0), backward.longest.max() + 1
        ):
            candidates = np.flatnonzero(
                (backward.longest >= distance) & (forward.longest >= length - distance)
            )
            window_keys = backward.classes(distance, candidates) * (
                len(chunk) + 1
            ) + forward.classes(length - distance, candidates)
            _, inverse, counts = np.unique(
                window_keys, return_inverse=True, return_counts=True
            )
            duplicates = candidates[counts[inverse] > 1]
            low[duplicates] = np.minimum(
                low[duplicates], anchor_offsets[duplicates] - distance
            )
            high[duplicates] = np.maximum(
                high[duplicates], anchor_offsets[duplicates] - distance + length
            )
        yield pa.record_batch(
            {"digest": chunk["digest"], "low": np.int32(low), "high": np.int32(high)}
        ).filter(high > 0)


class _LcpIndex:
    """A suffix array and longest common prefix (LCP) array over the given slices of ``symbols``."""

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        buckets: np.ndarray,
    ):
        width = lengths.max() + 1
        suffixes = sliding_window_view(np.pad(symbols, (0, width)), width)[starts]
        suffixes *= np.arange(width) < lengths[:, None]
        order, lcp = sort_suffixes(suffixes, buckets)
        self._shared = np.minimum(lcp, lengths[order])
        self._ranks = np.argsort(order)
        self.longest = np.maximum(self._shared, np.append(self._shared[1:], -1))[
            self._ranks
        ]

    def classes(self, length: int, rows: np.ndarray) -> np.ndarray:
        """Return equivalence class ids: rows in a bucket share an id if their first ``length`` symbols match."""
        return np.cumsum(self._shared < length)[self._ranks[rows]]


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        texts = TextBuffer.of(batch["text"])
        (starts, offsets), (ends, _) = flatten_lists(batch["start"]), flatten_lists(
            batch["end"]
        )
        doc_idx = np.repeat(np.arange(len(batch)), np.diff(offsets))
        starts = np.sort(starts + texts.offsets[doc_idx])
        ends = np.sort(ends + texts.offsets[doc_idx])
        is_boundary = np.ones(len(doc_idx) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]
        doc_idx = doc_idx[is_boundary[:-1]]
        offsets = np.searchsorted(doc_idx, np.arange(len(batch) + 1))
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        deduplicated = TextBuffer(
            texts.data[keep_mask],
            texts.offsets - counts_to_offsets(segment_sums(ends - starts, offsets)),
        )
        spans = pa.StructArray.from_arrays(
            [starts - texts.offsets[doc_idx], ends - texts.offsets[doc_idx]],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(texts.offsets),
                "spans": pa.ListArray.from_arrays(offsets, spans),
                "kept": deduplicated.to_arrow(),
                **{name: batch[name] for name in batch.column_names[4:]},
            }
        )
