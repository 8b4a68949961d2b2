"""A small neural network that predicts a masked token from its left and right context.

Tokens are identified by 1-based frequency rank, and the output is a hierarchical softmax over the rank's bits.
A softmax predicts the bit length together with the two leading bits, and a logistic unit predicts each remaining bit.
Every token has a unique path and every step depends on the context, while frequent tokens have short paths and no
per-token lookup table is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import prod

import numpy as np

from topicloom.llm.arrays import GOLDEN_RATIO_64, counts_to_offsets, ranges


@dataclass(frozen=True)
class WindowNetwork:
    """A network with embeddings for ``reach`` tokens per side, one ReLU layer and an output over ``tokens`` ranks.

    All weights are stored in one flat vector. The embedding table has ``inputs`` dedicated rows followed by ``buckets``
    shared hash buckets. Likewise, of the ``forks`` weight rows for internal tree nodes, the first half are dedicated
    and the rest are shared by hash.
    """

    reach: int = 2
    inputs: int = 4_096
    width: int = 16
    hidden: int = 32
    forks: int = 4_096
    tokens: int = 1

    @property
    def buckets(self) -> int:
        return 2 * self.inputs

    @property
    def example(self) -> np.dtype:
        """The structured dtype of an example: the context tokens' input IDs and the target rank."""
        return np.dtype([("context", "<u2", (2 * self.reach,)), ("rank", ">i8")])

    def initial_weights(self, class_counts: np.ndarray, seed: int = 0) -> np.ndarray:
        """Initialise weights that ignore the context and predict the class priors, with even odds at each tree node."""
        weights = (
            np.random.default_rng(seed)
            .normal(0, 0.15, sum(map(prod, self._shapes())))
            .astype(np.float32)
        )
        *_, w_class, b_class, w_nodes = self.layers(weights)
        w_class[:], w_nodes[:], b_class[:] = (
            0,
            0,
            np.log((class_counts + 0.5) / (class_counts + 0.5).sum()),
        )
        return weights

    def log_probabilities(
        self, weights: np.ndarray, examples: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each example's target token."""
        _, hidden, logits = self._forward(weights, examples)
        classes, example_ids, rows, signs = self._paths(
            examples["rank"].astype(np.int64)
        )
        margins = (
            np.einsum(
                "ij,ij->i",
                self.layers(weights)[-1].take(rows, 0),
                hidden.take(example_ids, 0),
            )
            * signs
        )
        node_log_probs = np.minimum(margins, 0) - np.log(1 + np.exp(-np.abs(margins)))
        scores = logits[classes, np.arange(len(examples))] + np.bincount(
            example_ids, node_log_probs, len(examples)
        )
        return scores - np.log(np.exp(logits, out=logits).sum(axis=0))

    def gradient(self, weights: np.ndarray, examples: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood."""
        embeddings, w_hidden, _, w_class, _, w_nodes = self.layers(weights)
        context, hidden, logits = self._forward(weights, examples)
        classes, example_ids, rows, signs = self._paths(
            examples["rank"].astype(np.int64)
        )
        class_grads = np.exp(logits, out=logits)
        class_grads /= class_grads.sum(axis=0)
        class_grads[classes, np.arange(len(examples))] -= 1
        w_path = w_nodes.take(rows, 0)
        path_inputs = hidden.take(example_ids, 0)
        node_grads = (
            (np.tanh(np.einsum("ij,ij->i", w_path, path_inputs) / 2) - signs) / 2
        )[:, None]
        hidden_grads = (
            class_grads.T @ w_class
            + _sum_rows(example_ids, node_grads * w_path, hidden)
        ) * (hidden > 0)
        gradients = (
            _sum_rows(
                examples["context"].ravel(), hidden_grads @ w_hidden.T, embeddings
            ),
            context.T @ hidden_grads,
            hidden_grads.sum(axis=0),
            class_grads @ hidden,
            class_grads.sum(axis=1),
            _sum_rows(rows, node_grads * path_inputs, w_nodes),
        )
        return np.concatenate(gradients, axis=None) / len(examples)

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return views of the embeddings, hidden weights and bias, class weights and bias, and tree node weights."""
        starts = counts_to_offsets(list(map(prod, self._shapes())))
        return [
            weights[start : start + prod(shape)].reshape(shape)
            for start, shape in zip(starts, self._shapes())
        ]

    def fork_rows(self, splits: np.ndarray) -> np.ndarray:
        """Map tree nodes to weight row indices. A node is identified by the first rank in its upper branch."""
        num_dedicated = self.forks // 2
        buckets = (splits.view(np.uint64) * GOLDEN_RATIO_64 >> 32) * num_dedicated >> 32
        return np.where(
            splits < num_dedicated, splits, num_dedicated + buckets.view(np.int64)
        )

    def _paths(self, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each rank's class, plus the example index, weight row and branch sign (1 or -1) of each path node."""
        classes, depths = rank_classes(ranks)
        example_ids = np.repeat(np.arange(len(ranks)), depths)
        shifts = ranges(0, depths)
        prefixes = np.repeat(ranks, depths)
        prefixes >>= shifts
        splits = (prefixes | 1) << shifts
        # Skip nodes whose upper branch has no tokens, since only one outcome is possible.
        if not (is_valid := splits <= self.tokens).all():
            example_ids = example_ids[is_valid]
            prefixes = prefixes[is_valid]
            splits = splits[is_valid]
        return (
            classes,
            example_ids,
            self.fork_rows(splits),
            2 * (prefixes & 1).astype(np.float32) - 1,
        )

    def _forward(
        self, weights: np.ndarray, examples: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        embeddings, w_hidden, b_hidden, w_class, b_class, _ = self.layers(weights)
        context = embeddings.take(examples["context"], axis=0).reshape(
            len(examples), len(w_hidden)
        )
        hidden = np.maximum(context @ w_hidden + b_hidden, 0)
        logits = w_class @ hidden.T
        logits += b_class[:, None]
        logits -= logits.max(axis=0)
        return context, hidden, logits

    def _shapes(self) -> list[tuple[int, ...]]:
        num_classes = int(rank_classes(np.int64(self.tokens))[0]) + 1
        return [
            (self.inputs + self.buckets, self.width),
            (2 * self.reach * self.width, self.hidden),
            (self.hidden,),
            (num_classes, self.hidden),
            (num_classes,),
            (self.forks, self.hidden),
        ]


def rank_classes(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each rank's 0-based class and the number of trailing bits that the class does not determine."""
    depths = np.maximum(np.frexp(ranks)[1] - 2, 0)
    return (ranks >> depths) + 2 * depths - 1, depths


def _sum_rows(rows: np.ndarray, values: np.ndarray, like: np.ndarray) -> np.ndarray:
    flat_indices = rows.astype(np.intp)[:, None] * like.shape[1] + np.arange(
        like.shape[1]
    )
    sums = np.zeros_like(like)
    np.add.at(sums.ravel(), flat_indices.ravel(), values.ravel())
    return sums
