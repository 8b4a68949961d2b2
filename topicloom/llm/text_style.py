"""Language-independent style features computed over a whole text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from topicloom.llm.arrays import GOLDEN_RATIO_64, run_offsets, scramble, segment_sums
from topicloom.llm.texts import TextBuffer

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops_and_commas": ".,",
    "exclamations": "!?",
    "quotes_and_dashes": "'\"()-:;",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
    "line_feeds": "\n",
    "blanks": " \t\r\v\f",
}
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (
            code
            for code, chars in enumerate(_BYTE_CLASSES.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)

STYLE_FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "repeated_words",
    "repeated_triples",
    "commonest_word",
)


def extract_style_features(column: pa.Array) -> np.ndarray:
    """Return one row of ``STYLE_FEATURES`` per text. Non-``log`` features are fractions of its byte or word count."""
    texts = TextBuffer.of(column)
    codes = texts.translated(_BYTE_CLASS_LOOKUP)
    sizes = np.maximum(np.diff(texts.offsets), 1)
    matched = np.flatnonzero(codes != 0)
    text_ids = np.repeat(
        np.arange(len(sizes)), np.diff(np.searchsorted(matched, texts.offsets))
    )
    class_counts = np.bincount(
        text_ids * len(_BYTE_CLASSES) + codes[matched] - 1,
        minlength=len(sizes) * len(_BYTE_CLASSES),
    )

    starts, ends = texts.word_spans(texts.not_blank())
    offsets = np.searchsorted(starts, texts.offsets)
    lengths = ends - starts
    hashes = texts.span_hashes(starts, ends)
    text_ids = np.repeat(np.arange(len(sizes)), np.diff(offsets))
    word_counts = np.maximum(np.diff(offsets), 1)
    same_text = text_ids[2:] == text_ids[:-2]
    trigrams = scramble(
        (hashes[:-2] * GOLDEN_RATIO_64 + hashes[1:-1]) * GOLDEN_RATIO_64 + hashes[2:]
    )
    repeated_words, max_repeats = _count_duplicates(hashes, text_ids, len(sizes))
    repeated_trigrams, _ = _count_duplicates(
        trigrams[same_text], text_ids[2:][same_text], len(sizes)
    )
    short, long = (
        segment_sums(np.int64(mask), offsets)
        for mask in ((lengths > 1) & (lengths < 4), lengths > 20)
    )
    return np.column_stack(
        [
            class_counts.reshape(len(sizes), -1) / sizes[:, None],
            np.log1p(np.diff(offsets)),
            np.log1p(segment_sums(lengths, offsets) / word_counts),
            *(
                count / word_counts
                for count in (
                    short,
                    long,
                    repeated_words,
                    repeated_trigrams,
                    max_repeats,
                )
            ),
        ]
    ).astype(np.float32)


def _count_duplicates(
    hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicate hashes per text, in total and for its most frequent hash. First occurrences are excluded."""
    keys = np.sort(text_ids << 40 | (hashes >> 24).view(np.int64))
    offsets = run_offsets(keys)
    text_ids = keys[offsets[:-1]] >> 40
    repeats = np.diff(offsets) - 1
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, text_ids, repeats)
    return np.bincount(text_ids, repeats, num_texts), max_repeats
