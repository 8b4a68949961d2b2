"""Finding benchmark passages in training documents, and removing the passages or the documents.

The benchmark is cut into word n-grams, which are broadcast as a hash set. One pass without a shuffle then hashes every
window of every document, and compares each hit byte by byte with its n-gram, so a hash collision marks nothing.

If the n-grams measure too much for that, only a Bloom filter of bounded size is broadcast, and its hits are verified by
a join. The results are the same.

Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.keys import hex_digest
from topicloom.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_lists,
    counts_to_offsets,
    ranges,
    run_offsets,
    scramble,
    segment_sums,
)
from topicloom.llm.documents import unwrap_rows
from topicloom.llm.texts import TextBuffer, chunk_slices, chunk_batches
from topicloom.operators.skew import salted_join, ensure_min_partitions
from topicloom.session import checkpoint_and_clean_shuffles

MAX_BROADCAST_BYTES = 64 << 20

_ROW_BYTES = 24
_GRAMS_AT_ONCE = 1 << 15
_FILTER_SHIFTS = (40, 46, 52, 58)
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_FOUND = "struct<n_words: long, n_hit: long, item_ids: array<string>, spans: array<struct<start: long, end: long>>>"

# A number of words, and the first words and the hashes of some windows of that length.
_Windows = Iterator[tuple[int, np.ndarray, np.ndarray]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    words: int = 10,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Mark each word of ``docs`` that lies in an occurrence of ``words`` consecutive words of a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, and ``benchmark`` has ``item_id`` and ``text``. An item with fewer words must
    occur whole, and one without any matches nothing. An item without an id marks words but isn't listed.

    Returns every row with all its columns and four more, which replace any of their names: ``n_words``, the marked
    ``n_hit``, the distinct ``item_ids`` as sorted strings, and the maximal marked ``spans`` (``start`` and exclusive
    ``end`` in UTF-8 bytes). Each row is judged by its own whole text, also if it repeats or has no id. A null text has
    no words, an empty benchmark marks nothing, and an empty table gives no rows.
    """
    if words < 1:
        raise ValueError("An n-gram needs at least one word.")
    items = benchmark.selectExpr("string(item_id) AS owner", "string(text) AS text")
    grams = checkpoint_and_clean_shuffles(
        _explode_windows(items, partial(_item_windows, words)).drop("start").distinct()
    )
    count, size, lengths = grams.selectExpr(
        "count(*)",
        f"sum({_ROW_BYTES} + length(gram) + ifnull(octet_length(owner), 0))",
        "collect_set(length)",
    ).first()
    rows = ensure_min_partitions(docs).selectExpr("struct(*) AS row")
    if (size or 0) <= max_broadcast_bytes:
        found = _match_by_broadcast(rows, grams, lengths)
    else:
        found = _match_by_join(
            rows,
            grams,
            lengths,
            filter_words=max(min(count, max_broadcast_bytes // 8), 1),
        )
    listed = found.select("row", "found.*").withColumn(
        "item_ids", F.array_sort(F.array_compact("item_ids"))
    )
    return unwrap_rows(listed, "n_words", "n_hit", "item_ids", "spans")


def remove_spans(found: DataFrame) -> DataFrame:
    """Cut the ``spans`` of ``find_contamination`` out of ``text``. Their separators stay, so no words fuse."""
    gaps = """zip_with(array_prepend(spans.end, 0L), array_append(spans.start, bigint(length(bytes))),
                       (low, high) -> string(substring(bytes, int(low) + 1, int(high - low))))"""
    cut = f"transform(array(binary(text)), bytes -> concat_ws('', {gaps}))[0]"
    return found.withColumn("text", F.expr(f"if(n_hit = 0, text, {cut})"))


def remove_documents(found: DataFrame, max_share: float = 0.0) -> DataFrame:
    """The rows of ``find_contamination`` in which at most ``max_share`` of the words are marked."""
    return found.where(F.col("n_hit") <= max_share * F.col("n_words"))


class _TokenizedTexts:
    """The words of some texts, numbered through. Those of text ``i`` start at ``offsets[i]``."""

    def __init__(self, column: pa.Array):
        raw = TextBuffer.of(column)
        self._texts = TextBuffer(raw.translated(_WORD_BYTES), raw.offsets)
        self._starts, self._ends = self._texts.word_spans(self._texts.data != 0)
        self.offsets = np.searchsorted(self._starts, raw.offsets)
        self.owners = np.repeat(np.arange(len(column)), np.diff(self.offsets))

    def windows(self, lengths: Sequence[int]) -> _Windows:
        """All windows of the given ``lengths`` that lie within one text."""
        words = self._texts.span_hashes(self._starts, self._ends)
        hashes = np.zeros(len(words) + 1, np.uint64)
        for length in range(1, max(lengths, default=0) + 1):
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + words[length - 1 :]
            if length in lengths:
                starts = np.flatnonzero(
                    self.owners[: len(hashes)] == self.owners[length - 1 :]
                )
                yield length, starts, scramble(hashes[starts]).view(np.int64)

    def grams(self, starts: np.ndarray, length: int) -> pa.Array:
        """The words of some windows, joined by single spaces."""
        chosen = (starts[:, None] + np.arange(length)).ravel()
        sizes = self._ends[chosen] - self._starts[chosen]
        words = TextBuffer(
            self._texts.data[ranges(self._starts[chosen], sizes)],
            counts_to_offsets(sizes),
        ).to_arrow()
        return pc.binary_join(
            pa.ListArray.from_arrays(np.arange(len(starts) + 1) * length, words), b" "
        )

    def report(
        self, starts: np.ndarray, lengths: np.ndarray, item_ids: pa.Array
    ) -> pa.Array:
        """One ``_FOUND`` value per text, given the verified windows."""
        is_hit = np.zeros(len(self.owners), bool)
        size = len(self.offsets) - 1
        for step in range(lengths.max(initial=0)):
            is_hit[starts[lengths > step] + step] = True
        runs = run_offsets(is_hit, self.owners)
        first = runs[:-1][is_hit[runs[:-1]]]
        last = runs[1:][is_hit[runs[:-1]]] - 1
        origins = self._texts.offsets[self.owners[first]]
        bounds = [self._starts[first] - origins, self._ends[last] - origins]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        columns = {
            "n_words": np.diff(self.offsets),
            "n_hit": segment_sums(is_hit.astype(np.int64), self.offsets),
            "item_ids": item_ids,
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(self.owners[first], np.arange(size + 1)), spans
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))


class _NgramIndex:
    """The distinct n-grams in the order of their hashes, each with its ``holders``: positions among the item ids."""

    def __init__(
        self,
        hashes: pa.Array,
        grams: pa.Array,
        holders: pa.ListArray,
        item_ids: pa.Array,
    ):
        self._runs = run_offsets(np.asarray(hashes))
        self._grams = grams
        self._item_ids = item_ids
        self._hashes = pd.Index(np.asarray(hashes)[self._runs[:-1]])
        self._items, self._item_offsets = flatten_lists(holders)

    def scan(self, words: _TokenizedTexts, lengths: Sequence[int]) -> pa.Array:
        verified = [np.zeros((3, 0), np.int64)]
        for length, starts, hashes in words.windows(lengths):
            runs = self._hashes.get_indexer(hashes)
            for hits in _iter_chunks(np.flatnonzero(runs >= 0)):
                first = self._runs[runs[hits]]
                counts = self._runs[runs[hits] + 1] - first
                places = np.repeat(starts[hits], counts)
                grams = ranges(first, counts)
                is_equal = np.asarray(
                    pc.equal(words.grams(places, length), self._grams.take(grams))
                )
                verified.append(
                    np.stack([places, np.full(len(places), length), grams])[:, is_equal]
                )
        starts, lengths, grams = np.hstack(verified)
        order = np.argsort(starts)
        return words.report(
            starts,
            lengths,
            self._holders(grams[order], np.searchsorted(starts[order], words.offsets)),
        )

    def _holders(self, grams: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The ids of the items that hold any n-gram of each stretch. No stretch can list more than the set has."""
        found = [self._items[:0]] * (len(offsets) - 1)
        for text in np.flatnonzero(np.diff(offsets)):
            own = np.unique(grams[offsets[text] : offsets[text + 1]])
            first = self._item_offsets[own]
            found[text] = np.unique(
                self._items[ranges(first, self._item_offsets[own + 1] - first)]
            )
        return pa.ListArray.from_arrays(
            counts_to_offsets(list(map(len, found))),
            self._item_ids.take(np.concatenate(found)),
        )


def _match_by_broadcast(
    rows: DataFrame, grams: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    table = grams.toArrow()
    items = table["owner"].combine_chunks().dictionary_encode("encode")
    listed = (
        table.append_column("item", items.indices)
        .group_by(["hash", "gram"])
        .aggregate([("item", "list")])
    )
    columns = listed.select(["hash", "gram", "item_list"]).sort_by("hash").columns
    shared = rows.sparkSession.sparkContext.broadcast(
        [*(part.combine_chunks() for part in columns), items.dictionary]
    )

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _NgramIndex(*shared.value)
        return (
            known.scan(_TokenizedTexts(texts[part]), lengths)
            for texts in batches
            for part in chunk_slices(texts)
        )

    # Marked non-deterministic only so that a filter on the result doesn't scan twice.
    return rows.withColumn(
        "found",
        F.arrow_udf(scan, _FOUND).asNondeterministic()(F.expr("string(row.text)")),
    )


def _match_by_join(
    rows: DataFrame, grams: DataFrame, lengths: Sequence[int], filter_words: int
) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(
        _bloom_filter(grams, filter_words)
    )

    def passing(words: _TokenizedTexts) -> _Windows:
        for length, starts, hashes in words.windows(lengths):
            masks = np.bitwise_or.reduce(
                [1 << (hashes >> shift & 63) for shift in _FILTER_SHIFTS]
            )
            passes = shared.value[hashes % filter_words] & masks == masks
            yield length, starts[passes], hashes[passes]

    def report(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, starts, sizes, item_ids in batches:
            for part in chunk_slices(texts):
                words, (places, offsets) = _TokenizedTexts(texts[part]), flatten_lists(
                    starts[part]
                )
                numbered_through = places + np.repeat(
                    words.offsets[:-1], np.diff(offsets)
                )
                yield words.report(
                    numbered_through, flatten_lists(sizes[part])[0], item_ids[part]
                )

    keyed = rows.withColumn("owner", hex_digest("string(row.doc_id)", "row.text"))
    suspects = checkpoint_and_clean_shuffles(
        _explode_windows(
            keyed.selectExpr("owner", "string(row.text) AS text"), passing
        ).distinct()
    )
    verified = salted_join(
        suspects,
        grams.selectExpr("gram", "owner AS item_id"),
        "gram",
        "inner",
        ["owner"],
    )
    hits = verified.groupBy("owner").agg(
        F.expr("collect_set(struct(start, length)) AS hits"),
        F.collect_set("item_id").alias("item_ids"),
    )
    inputs = map(
        F.expr,
        ("string(row.text)", "hits.start", "hits.length", "ifnull(item_ids, array())"),
    )
    found = F.arrow_udf(report, _FOUND).asNondeterministic()(*inputs)
    return keyed.join(checkpoint_and_clean_shuffles(hits), "owner", "left").withColumn(
        "found", found
    )


def _bloom_filter(grams: DataFrame, size: int) -> np.ndarray:
    """``size`` words of 64 bits. A hash chooses one word, and four bits in it."""
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    places, bits = (
        grams.groupBy(F.pmod("hash", F.lit(size)))
        .agg(F.expr(f"bit_or({mask})"))
        .toArrow()
        .columns
    )
    words = np.zeros(size, np.int64)
    words[np.asarray(places)] = bits
    return words


def _item_windows(longest: int, words: _TokenizedTexts) -> _Windows:
    own_length = np.minimum(np.diff(words.offsets), longest)[words.owners]
    for length, starts, hashes in words.windows(np.unique(own_length).tolist()):
        wanted = own_length[starts] == length
        yield length, starts[wanted], hashes[wanted]


def _explode_windows(
    texts: DataFrame, choose: Callable[[_TokenizedTexts], _Windows]
) -> DataFrame:
    """The chosen windows of each ``owner``'s ``text`` as rows. ``start`` counts words from 0."""

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            words = _TokenizedTexts(batch["text"])
            for length, starts, hashes in choose(words):
                for part, hashed in zip(_iter_chunks(starts), _iter_chunks(hashes)):
                    owners = words.owners[part]
                    gram = {"hash": hashed, "gram": words.grams(part, length)}
                    place = {
                        "start": part - words.offsets[owners],
                        "length": np.full(len(part), length),
                    }
                    yield pa.record_batch(
                        {"owner": batch["owner"].take(owners), **place, **gram}
                    )

    return texts.mapInArrow(
        spell, "owner string, start long, length long, hash long, gram binary"
    )


def _iter_chunks(values: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[start : start + _GRAMS_AT_ONCE]
        for start in range(0, len(values), _GRAMS_AT_ONCE)
    )
