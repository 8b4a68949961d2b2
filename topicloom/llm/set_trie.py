"""A trie of sorted token sets for batched Jaccard similarity search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from topicloom.llm.arrays import counts_to_offsets

_MAX_CELLS = 1 << 25


@dataclass
class _Node:
    """A trie node with its edge ``label`` and subtree pruning bounds: minimum set size and maximum remaining tokens."""

    label: np.ndarray
    smallest: int
    most_left: int
    ending: list[int] = field(default_factory=list)
    children: list[_Node] = field(default_factory=list)


class SetTrie:
    """A path-compressed trie of non-empty sets of token ids, each sorted in ascending order.

    A set's size may exceed its number of stored tokens, because tokens unique to that set are counted but not stored.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        order = sorted(
            range(len(sets)), key=lambda index: sets[index].astype(">u4").tobytes()
        )
        paths = [sets[index] for index in order]
        self._sizes = sizes
        self._roots = []
        lengths = np.array([len(path) for path in paths])
        sizes = sizes[order]
        lcp = np.array(
            [_common_prefix_length(*neighbours) for neighbours in pairwise(paths)], int
        )
        stack = [(_Node(paths[0][:0], 0, 0, children=self._roots), 0, len(paths), 0)]
        while stack:
            parent, first, last, depth = stack.pop()
            splits = first + 1 + np.flatnonzero(lcp[first : last - 1] == depth)
            for start, stop in pairwise([first, *splits, last]):
                if lengths[start] == depth:
                    parent.ending.append(order[start])
                    continue
                child_depth = lcp[start : stop - 1].min(initial=lengths[start])
                node = _Node(
                    paths[start][depth:child_depth],
                    sizes[start:stop].min(),
                    lengths[start:stop].max() - child_depth,
                )
                parent.children.append(node)
                stack.append((node, start, stop, child_depth))

    def matches(
        self, probes: list[np.ndarray], sizes: np.ndarray, percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set index, probe indices) for probes no smaller than the set with Jaccard similarity >= ``percent``."""
        vocab_size = max(probe[-1] for probe in probes) + 2
        step = max(_MAX_CELLS // vocab_size, 1)
        for start in range(0, len(probes), step):
            for set_index, matched in self._walk(
                probes[start : start + step],
                sizes[start : start + step],
                vocab_size,
                percent,
            ):
                yield set_index, start + matched

    def _walk(
        self, probes: list[np.ndarray], sizes: np.ndarray, vocab_size: int, percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        probe_ids = np.arange(len(probes))
        lengths = np.array([len(probe) for probe in probes])
        token_probe_ids = np.repeat(probe_ids, lengths)
        tokens = np.concatenate(probes)
        membership = np.zeros((vocab_size, len(probes)), np.uint8)
        membership[tokens, token_probe_ids] = 1
        sorted_keys = token_probe_ids * vocab_size + tokens
        ends = counts_to_offsets(lengths)[1:]

        def meets_threshold(
            overlap: np.ndarray, active: np.ndarray, size: int
        ) -> np.ndarray:
            return ((100 + percent) * overlap >= percent * (sizes[active] + size)) & (
                sizes[active] >= size
            )

        stack = [(root, probe_ids, np.zeros(len(probes), int)) for root in self._roots]
        while stack:
            node, active, overlap = stack.pop()
            overlap = (
                overlap
                + membership.take(node.label, axis=0, mode="clip").sum(
                    axis=0, dtype=np.int32
                )[active]
            )
            remaining = ends[active] - np.searchsorted(
                sorted_keys,
                active * vocab_size + min(node.label[-1], vocab_size - 1),
                "right",
            )
            can_match = meets_threshold(
                overlap + np.minimum(remaining, node.most_left), active, node.smallest
            )
            active, overlap = active[can_match], overlap[can_match]
            if active.size:
                yield from (
                    (
                        index,
                        active[meets_threshold(overlap, active, self._sizes[index])],
                    )
                    for index in node.ending
                )
                stack.extend((child, active, overlap) for child in node.children)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if mismatches.size else length
