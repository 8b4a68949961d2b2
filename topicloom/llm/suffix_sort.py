"""Suffix merge sort with logarithmic-time comparisons, regardless of common prefix length.

Polynomial prefix hashes test in constant time whether two suffixes match up to a given length. Binary search then finds
their longest common prefix (LCP), and the next byte determines their order. A hash collision could corrupt both
results, so adjacent sorted rows are verified byte by byte and the sort is retried with a new base until they pass.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np

MODULUS = (1 << 31) - 1


def sort_suffixes(
    suffixes: np.ndarray, offsets: np.ndarray, modulus: int = MODULUS
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a symbol matrix within each bucket delimited by ``offsets``. The last column must be all zero.

    Returns the sort order and the LCP array: the length of each sorted row's common prefix with the previous row, or -1
    for the first row of a bucket.
    """
    rng = np.random.default_rng(0)
    while True:
        order = _merge_sort(
            _HashedSuffixes(suffixes, int(rng.integers(2, modulus)), modulus), offsets
        )
        lcp = _compute_verified_lcp(suffixes, order, offsets)
        if lcp is not None:
            return order, lcp


class _HashedSuffixes:
    def __init__(self, suffixes: np.ndarray, base: int, modulus: int):
        self._suffixes = suffixes.ravel()
        self._modulus = modulus
        self._width = suffixes.shape[1]
        powers = accumulate(
            range(self._width - 1), lambda power, _: power * base % modulus, initial=1
        )
        hashes = suffixes * np.fromiter(powers, np.int64)
        self._hashes = np.cumsum(hashes, axis=1, out=hashes).ravel()

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare each pair of rows lexicographically, returning a negative, zero or positive value per pair."""
        left, right, lcp = (
            left * self._width,
            right * self._width,
            np.zeros(len(left), int),
        )
        for bit in reversed(range((self._width - 1).bit_length())):
            last = np.minimum(lcp + (1 << bit), self._width - 1) - 1
            hashes_match = (
                self._hashes[left + last] - self._hashes[right + last]
            ) % self._modulus == 0
            lcp = np.where(hashes_match, last + 1, lcp)
        return self._suffixes[left + lcp] - self._suffixes[right + lcp]


def _merge_sort(suffixes: _HashedSuffixes, offsets: np.ndarray) -> np.ndarray:
    """Run a bottom-up merge sort, vectorised per level, placing each row by binary search in its sibling run."""
    sizes = np.diff(offsets)
    order = np.arange(offsets[-1])
    positions = np.arange(offsets[-1])
    starts = np.repeat(offsets[:-1], sizes)
    ends = np.repeat(offsets[1:], sizes)
    for level in range(int(sizes.max() - 1).bit_length()):
        run_length = 1 << level
        midpoints = (
            starts
            + (positions - starts) // (2 * run_length) * (2 * run_length)
            + run_length
        )
        active = np.flatnonzero(midpoints < ends)
        active_midpoints = midpoints[active]
        rows = order[active]
        is_right = active >= active_midpoints
        sibling_starts = active_midpoints - run_length * is_right
        low = sibling_starts.copy()
        high = np.minimum(sibling_starts + run_length, ends[active])
        while (unresolved := np.flatnonzero(low < high)).size:
            mid = (low[unresolved] + high[unresolved]) >> 1
            precedes = (
                suffixes.compare(order[mid], rows[unresolved]) < is_right[unresolved]
            )
            low[unresolved[precedes]] = mid[precedes] + 1
            high[unresolved[~precedes]] = mid[~precedes]
        order[active - run_length * is_right + low - sibling_starts] = rows
    return order


def _compute_verified_lcp(
    suffixes: np.ndarray, order: np.ndarray, offsets: np.ndarray
) -> np.ndarray | None:
    rows = suffixes[order]
    mismatches = rows[1:] != rows[:-1]
    mismatches[:, -1] = True
    lcp = np.concatenate([[-1], mismatches.argmax(axis=1)])
    lcp[offsets[:-1]] = -1
    successors = np.flatnonzero(lcp >= 0)
    is_sorted = (
        rows[successors - 1, lcp[successors]] <= rows[successors, lcp[successors]]
    ).all()
    return lcp if is_sorted and len(np.unique(order)) == len(order) else None
