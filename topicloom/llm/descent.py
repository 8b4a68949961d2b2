"""Data-parallel training: each shard trains its own copy of the weights, and Spark averages the copies.

Examples are sharded and ordered deterministically from the data, so the weights don't depend on input partitioning,
cluster size or task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicloom.llm.arrays import scramble
from topicloom.llm.texts import TextBuffer
from topicloom.llm.vector_sums import (
    VECTOR_CHUNK_SCHEMA,
    to_vector_chunks,
    sum_vector_chunks,
)

Gradient = Callable[[np.ndarray, np.ndarray, np.random.Generator], np.ndarray]

_FIXED_POINT_SCALE = 1 << 32


@dataclass(frozen=True)
class AdamOptimiser:
    """Minibatch Adam optimiser that runs ``epochs`` passes over each shard of about ``shard_examples`` examples."""

    rate: float
    batch_size: int
    epochs: int
    shard_examples: int

    def run(
        self,
        rows: DataFrame,
        count: int,
        example_bytes: int,
        decode: Callable[[np.ndarray], np.ndarray],
        gradient_fn: Gradient,
        initial_weights: np.ndarray,
    ) -> np.ndarray:
        """Train on all ``rows`` and return the average of the shard weights, weighted by example count.

        Each row has a random shard key, ``lot``, and a few serialised ``examples``. ``count`` is the approximate total
        number of examples. ``example_bytes`` must be a multiple of four.
        """
        num_shards = count // self.shard_examples + 1

        def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            data = np.concatenate(
                [TextBuffer.of(batch["examples"]).data for batch in batches]
            )
            records = data.reshape(-1, example_bytes).view(np.uint32)
            hashes = records @ scramble(
                np.arange(1, records.shape[1] + 1, dtype=np.uint64)
            )
            examples = decode(records[np.argsort(hashes)].ravel())
            deltas = np.append(
                self.descend(examples, gradient_fn, initial_weights) - initial_weights,
                1.0,
            )
            yield to_vector_chunks(
                np.rint(
                    deltas * (_FIXED_POINT_SCALE * len(examples) / self.shard_examples)
                ).astype(np.int64)
            )

        sharded = rows.filter("length(examples) > 0").selectExpr(
            "examples", f"int(pmod(xxhash64(lot), {num_shards})) shard"
        )
        shard_deltas = (
            sharded.repartitionById(num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(train_shard, VECTOR_CHUNK_SCHEMA)
        )
        totals = sum_vector_chunks(shard_deltas, len(initial_weights) + 1)
        return (initial_weights + totals[:-1] / max(totals[-1], 1)).astype(
            initial_weights.dtype
        )

    def descend(
        self, examples: np.ndarray, gradient_fn: Gradient, initial_weights: np.ndarray
    ) -> np.ndarray:
        weights = initial_weights.copy()
        first_moment = np.zeros_like(initial_weights)
        second_moment = np.zeros_like(initial_weights)
        rng = np.random.default_rng(0)
        num_batches = -(-len(examples) // self.batch_size)
        epochs = (
            np.array_split(rng.permutation(len(examples)), num_batches)
            for _ in range(self.epochs)
        )
        for step, batch_indices in enumerate(
            (batch_indices for epoch in epochs for batch_indices in epoch), 1
        ):
            # The tiny offset keeps moments with zero gradient from decaying into slow denormal numbers.
            grad = gradient_fn(weights, examples[batch_indices], rng) + 1e-15
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            weights -= (
                self.rate
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )
        return weights
