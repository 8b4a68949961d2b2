"""Content features based on the frequencies of hashed character trigrams, word unigrams and word bigrams.

N-grams are counted over the whole corpus and separately over trusted documents. Texts are split into two folds by
content hash, and each text is scored against the other fold's counts. This prevents leakage from a text or its
duplicates into its own features, so trusted texts are scored on the same basis as all others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from topicloom.llm.arrays import GOLDEN_RATIO_64, ranges, scramble, segment_sums
from topicloom.llm.texts import TextBuffer, chunk_batches, read_uint64_windows
from topicloom.llm.vector_sums import (
    VECTOR_CHUNK_SCHEMA,
    to_vector_chunks,
    sum_vector_chunks,
)

_NGRAM_TYPES = ("letter_triples", "words", "word_pairs")
_BUCKET_BITS = 16
# Axes: n-gram type, trusted flag, fold, hash bucket.
_COUNTS_SHAPE = (len(_NGRAM_TYPES), 2, 2, 1 << _BUCKET_BITS)

# Mean log relative frequency of a text's n-grams in trusted texts, and mean log ratio of trusted to corpus frequency.
CONTENT_FEATURES = tuple(
    f"{metric}_{ngram_type}"
    for ngram_type in _NGRAM_TYPES
    for metric in ("familiar", "preferred")
)


def fit_ngram_weights(texts: DataFrame) -> np.ndarray:
    """Fit weights from the ``text`` and ``trusted`` columns, indexed by n-gram type, metric and flattened fold/bucket."""
    counts = sum_vector_chunks(
        texts.mapInArrow(_count_ngrams, VECTOR_CHUNK_SCHEMA), prod(_COUNTS_SHAPE)
    ).reshape(_COUNTS_SHAPE)[:, :, ::-1]
    trusted_counts = counts[:, 1]
    corpus_counts = counts.sum(axis=1)
    expected = corpus_counts * (
        trusted_counts.sum(axis=2, keepdims=True)
        / np.maximum(corpus_counts.sum(axis=2, keepdims=True), 1)
    )
    frequencies = (trusted_counts + 0.01) / (trusted_counts + 0.01).sum(
        axis=2, keepdims=True
    )
    return np.float32(
        np.log(np.stack([frequencies, (trusted_counts + 1) / (expected + 1)], axis=1))
    ).reshape(len(_NGRAM_TYPES), 2, -1)


def extract_content_features(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return one row of ``CONTENT_FEATURES`` per text."""
    means = (
        segment_sums(table.take(indices), offsets) / np.maximum(np.diff(offsets), 1)
        for (indices, offsets), tables in zip(_grams(column), weights)
        for table in tables
    )
    return np.column_stack(list(means)).astype(np.float32)


def _grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the flattened fold/bucket index of every n-gram and the per-text offsets."""
    texts = TextBuffer.of(pc.ascii_lower(column))
    unigrams, offsets = texts.word_hashes(texts.not_blank())
    previous = np.append(np.uint64(0), unigrams)
    previous[offsets] = 0
    bigrams = scramble(previous[:-1] * GOLDEN_RATIO_64 + unigrams)
    # The multiplier's low byte is zero, so the fourth byte of each window does not affect the hash.
    trigrams = read_uint64_windows(texts.data).astype(np.uint32)
    trigrams *= np.uint32(GOLDEN_RATIO_64 >> 40 << 8)
    # Replace windows that run past the end of a text with its first trigram, or with zero if it has none.
    sizes = np.diff(texts.offsets)
    tail_sizes = np.minimum(sizes, 2)
    text_idx = np.repeat(np.arange(len(sizes)), np.minimum(sizes, 2))
    trigrams[ranges(texts.offsets[1:] - tail_sizes, tail_sizes)] = trigrams[
        texts.offsets[text_idx]
    ] * (sizes[text_idx] > 2)
    fold_offsets = np.intp(segment_sums(bigrams, offsets) & 1) << _BUCKET_BITS
    for hashes, ngram_offsets in (
        (trigrams, texts.offsets),
        (unigrams, offsets),
        (bigrams, offsets),
    ):
        indices = np.repeat(fold_offsets, np.diff(ngram_offsets))
        indices += np.uint16(hashes >> 8 * hashes.itemsize - _BUCKET_BITS)
        yield indices, ngram_offsets


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_COUNTS_SHAPE, np.int64)
    for batch in chunk_batches(batches):
        for is_trusted in (False, True):
            texts = batch["text"].filter(pc.equal(batch["trusted"], is_trusted))
            for ngram_type, (indices, _) in enumerate(_grams(texts)):
                np.add.at(counts[ngram_type, int(is_trusted)].ravel(), indices, 1)
    if counts.any():
        yield to_vector_chunks(counts.ravel())
