"""Store a batch of texts in a contiguous UTF-8 buffer for vectorised tokenisation and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicloom.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    ranges,
    run_offsets,
    scramble,
    segment_sums,
)

CHUNK_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Build a buffer from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def word_hashes(
        self, byte_classes: np.ndarray, breaks: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one hash per word and the offsets of each text's words. See ``word_spans``."""
        starts, ends = self.word_spans(byte_classes, breaks)
        return self.span_hashes(starts, ends), np.searchsorted(starts, self.offsets)

    def word_spans(
        self, byte_classes: np.ndarray, breaks: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets for runs of the same non-zero byte class. ``breaks`` marks forced run starts."""
        boundaries = np.zeros(len(self.data) + 1, bool)
        boundaries[1:-1] = byte_classes[1:] != byte_classes[:-1]
        if breaks is not None:
            boundaries[:-1] |= breaks
        boundaries[self.offsets] = True
        in_word = byte_classes != 0
        return (
            np.flatnonzero(boundaries[:-1] & in_word),
            np.flatnonzero(boundaries[1:] & in_word) + 1,
        )

    def not_blank(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != 32) & (self.data - 9 > 4)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each full span, reading eight bytes at a time."""
        windows = read_uint64_windows(self.data)
        lengths = ends - starts
        hashes = scramble(
            windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_spans = np.flatnonzero(lengths > 8)
        counts = (lengths[long_spans] - 1) >> 3
        offsets = ranges(1, counts) << 3
        span_ids = np.repeat(long_spans, counts)
        blocks = (
            windows[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_spans] += segment_sums(
            scramble(blocks + offsets.view(np.uint64) * GOLDEN_RATIO_64),
            counts_to_offsets(counts),
        )
        return scramble(hashes)


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def chunk_slices(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a string or binary column into row slices of about ``chunk_bytes`` bytes each."""
    starts = counts_to_offsets(np.asarray(pc.binary_length(column).fill_null(0)))[:-1]
    return (
        slice(start, stop)
        for start, stop in pairwise(run_offsets(starts // chunk_bytes).tolist())
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by ``text`` size so that intermediate arrays fit in the CPU cache."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"], chunk_bytes)
    )
