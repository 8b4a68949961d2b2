"""Small NumPy idioms for ragged data inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sized
from typing import TypeVar

import numpy as np
import pyarrow as pa

Part = TypeVar("Part", bound=Sized)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_PAIRS_PER_BATCH = 1 << 17


def scramble(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several consecutive stretches starts, and then where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for each pair, end to end."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def iter_pair_batches(
    rows: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each row beside each position of its range, a bounded number of pairs at a time."""
    for part in np.split(
        np.arange(len(rows)),
        run_offsets(counts_to_offsets(counts)[:-1] // _PAIRS_PER_BATCH)[1:-1],
    ):
        yield np.repeat(rows[part], counts[part]), ranges(starts[part], counts[part])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and then where the last ends."""
    changes = np.zeros(len(keys[0]) + 1, bool)
    changes[[0, -1]] = True
    for key in keys:
        changes[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(changes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each stretch, zero for an empty one."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    filled = offsets[1:] > offsets[:-1]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def filtered_offsets(kept: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The offsets of the same stretches once only the ``kept`` values remain."""
    return counts_to_offsets(kept)[offsets]


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a list column, in which null counts as empty."""
    return np.asarray(lists.flatten()), counts_to_offsets(
        np.asarray(lists.value_lengths().fill_null(0))
    )


def batch_by_size(parts: Iterable[Part], size: int) -> Iterator[list[Part]]:
    """The non-empty parts of a stream, in lists that end as soon as their lengths add up to ``size``."""
    held, total = [], 0
    for part in filter(len, parts):
        held.append(part)
        if (total := total + len(part)) >= size:
            yield held
            held, total = [], 0
    if held:
        yield held
