"""SentencePiece encoding and decoding of whole corpora.

Texts are split into words at boundaries that no piece spans, and each distinct word is segmented once by the lattice.
A bounded lookup table of the most frequent words, keyed by 64-bit hash, is then broadcast. The remaining words are
joined back to their documents, with the texts compressed for the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.documents import unwrap_rows
from topicloom.llm.piece_lattice import MAX_WORD_CHARS, segment_words
from topicloom.llm.piece_model import PieceModel
from topicloom.llm.texts import TextBuffer, chunk_slices, chunk_batches
from topicloom.llm.word_counts import build_top_count_filter, preaggregate_word_counts
from topicloom.operators.batches import slice_batches
from topicloom.operators.skew import salted_join_with_counts, ensure_min_partitions
from topicloom.session import checkpoint_and_clean_shuffles, get_parallelism

COMMON_WORDS = 500_000

_MAX_COMMON_BYTES = 32
_IDS = pa.list_(pa.int32())


def encode(
    docs: DataFrame,
    model: PieceModel,
    max_common_words: int = COMMON_WORDS,
    verify: bool = False,
) -> DataFrame:
    """Replace ``text`` with token ``ids`` that match the SentencePiece library's, without BOS or EOS tokens.

    Every row is encoded regardless of its other columns, and duplicates are preserved. If present, ``doc_id`` spreads
    duplicate texts across tasks. An existing ``ids`` column is overwritten, and empty input returns no rows.

    Null text encodes to null and empty text to an empty array. Invalid UTF-8 is read as U+FFFD, and the whitespace
    marker as a space. Segmentation ties are broken as in the library. Texts are never truncated: words over 255 bytes
    fall back to the library. ``max_common_words`` limits the broadcast size and doesn't affect the result.

    With ``verify``, the ids are decoded in the same task, and ``round_trip`` reports whether they reproduce the text.
    """
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() != "text"
    ]
    rows = ensure_min_partitions(docs).selectExpr(
        "struct(*) AS row", "make_valid_utf8(string(text)) AS text"
    )
    join_key = (
        F.xxhash64("row.doc_id", "text")
        if "doc_id" in docs.columns
        else F.xxhash64("text")
    )
    rows = rows.select(
        join_key.alias("key"), "text", F.struct(*passthrough_cols).alias("row")
    )

    lexicon = _build_lexicon(rows.select("text"), model)
    is_short = F.octet_length("word") <= _MAX_COMMON_BYTES
    is_common = is_short & build_top_count_filter(
        lexicon.where(is_short), max_common_words
    )
    words, ids = (
        column.combine_chunks()
        for column in lexicon.where(is_common).drop("count").toArrow().columns
    )
    common = docs.sparkSession.sparkContext.broadcast((_hashes(words), ids.cast(_IDS)))
    rare_ids = _join_rare_word_ids(
        rows.select("key", "text"), lexicon.where(~is_common), model, common
    )

    @F.arrow_udf("struct<ids: array<int>, round_trip: boolean>")
    def encode_texts(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return _encode_batches(model, common, verify, batches)

    compressed = rows.withColumn("text", F.arrow_udf(_compress, "binary")("text"))
    # Force a shuffle; otherwise compression and encoding could share a task and double the number of Python workers.
    repartitioned = compressed.repartition(get_parallelism(docs.sparkSession), "key")
    encoded = repartitioned.join(rare_ids, "key", "left").select(
        "row", encode_texts("text", "rare").alias("encoded")
    )
    return unwrap_rows(
        encoded.select("row", "encoded.*"),
        *(("ids", "round_trip") if verify else ("ids",)),
    )


def decode_ids(ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text, preserving nulls. Ids with no text are skipped, and invalid UTF-8 becomes U+FFFD."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.decode, slice_batches(batches, 256))

    return F.make_valid_utf8(F.arrow_udf(decode, "binary")(ids).cast("string"))


def _build_lexicon(texts: DataFrame, model: PieceModel) -> DataFrame:
    partial_counts = texts.mapInArrow(
        partial(_count_words, model), "word string, count long"
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    # Each word expands to dozens of lattice edges, so use more partitions than other stages to avoid spilling.
    num_partitions = 4 * get_parallelism(texts.sparkSession)
    return checkpoint_and_clean_shuffles(
        segment_words(word_counts.repartition(num_partitions, "word"), model)
    )


def _join_rare_word_ids(
    texts: DataFrame, rare_lexicon: DataFrame, model: PieceModel, common: Broadcast
) -> DataFrame:
    """For each ``key``, collect the token ids of its text's rare words into ``rare``, in order of occurrence."""
    occurrences = texts.mapInArrow(
        partial(_rare_words, model, common), "key long, place int, word string"
    )
    encoded_words = salted_join_with_counts(
        occurrences, rare_lexicon, "word", "inner", ["key", "place"]
    )
    ordered_ids = F.expr(
        "transform(sort_array(collect_set(struct(place, ids))), found -> found.ids) AS rare"
    )
    return checkpoint_and_clean_shuffles(
        encoded_words.repartition("key").groupBy("key").agg(ordered_ids)
    )


def _count_words(
    model: PieceModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partial_counts = preaggregate_word_counts(
        model.words(batch["text"]).values for batch in chunk_batches(batches)
    )
    return (counts.filter(_fits_lattice(counts["word"])) for counts in partial_counts)


def _fits_lattice(words: pa.Array) -> np.ndarray:
    return np.asarray(pc.binary_length(words)) <= MAX_WORD_CHARS


def _hashes(words: pa.Array) -> np.ndarray:
    texts = TextBuffer.of(words)
    return texts.span_hashes(texts.offsets[:-1], texts.offsets[1:])


def _look_up_words(
    words: pa.Array, common: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's index in ``common`` (-1 if missing), and the positions of the rare and oversized words."""
    lookup_idx = common.get_indexer(_hashes(words))
    missing_idx = np.flatnonzero(lookup_idx < 0)
    fits_lattice = _fits_lattice(words.take(missing_idx))
    return lookup_idx, missing_idx[fits_lattice], missing_idx[~fits_lattice]


def _rare_words(
    model: PieceModel, common: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    common_hashes = pd.Index(common.value[0])
    for batch in chunk_batches(batches):
        words = model.words(batch["text"])
        _, rare_idx, _ = _look_up_words(words.values, common_hashes)
        doc_idx = np.searchsorted(words.offsets, rare_idx, "right") - 1
        positions = np.int32(
            np.arange(len(rare_idx)) - np.searchsorted(doc_idx, doc_idx)
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(doc_idx),
                "place": positions,
                "word": words.values.take(rare_idx),
            }
        )


def _compress(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    compress = zstandard.ZstdCompressor(level=1).compress
    for texts in slice_batches(batches, 256):
        values = texts.cast(pa.binary()).to_pylist()
        yield pa.array(
            [None if text is None else compress(text) for text in values], pa.binary()
        )


def _encode_batches(
    model: PieceModel,
    common: Broadcast,
    verify: bool,
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    decompress = zstandard.ZstdDecompressor().decompress
    common_hashes = pd.Index(common.value[0])
    common_ids = common.value[1]
    for compressed, rare_ids in batches:
        for chunk in chunk_slices(compressed):
            texts = pa.array(
                [
                    value and decompress(value)
                    for value in compressed[chunk].to_pylist()
                ],
                pa.binary(),
            )
            words = model.words(texts.view(pa.string()))
            lookup_idx, rare_idx, oversized_idx = _look_up_words(
                words.values, common_hashes
            )
            lookup_idx[np.concatenate([rare_idx, oversized_idx])] = len(
                common_hashes
            ) + np.arange(len(rare_idx) + len(oversized_idx))
            id_arrays = [common_ids, rare_ids[chunk].flatten().cast(_IDS)]
            if oversized_idx.size:
                id_arrays.append(model.encode_alone(words.values.take(oversized_idx)))
            ids = pa.concat_arrays(id_arrays).take(lookup_idx)
            ids = pa.ListArray.from_arrays(
                ids.offsets.take(words.offsets), ids.values, mask=texts.is_null()
            )
            round_trip_ok = (
                pc.equal(model.decode(ids), texts).fill_null(True)
                if verify
                else pa.nulls(len(ids), pa.bool_())
            )
            yield pa.StructArray.from_arrays(
                [ids, round_trip_ok], ["ids", "round_trip"]
            )
