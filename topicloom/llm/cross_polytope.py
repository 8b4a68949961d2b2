"""Cross-polytope hashing with multiprobe (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROTATION_ROUNDS = 3


@dataclass(frozen=True)
class CrossPolytopeHash:
    """A family of ``tables`` hash functions, each producing ``bits`` bits, for vectors of up to ``dims`` dimensions.

    A unit vector is rotated and assigned to its nearest signed axis. If one rotation yields too few bits, the codes of
    several rotations are concatenated. The last rotation uses only as many axes as the remaining bits require.
    """

    dims: int
    bits: int
    tables: int
    seed: int = 0

    def buckets(self, matrix: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the ``probes`` buckets most likely to contain neighbours, for each vector and table.

        The most likely bucket is the vector's own. The cost of an axis is the squared gap between its projection and
        the largest projection, and the cost of a bucket is the sum over its rotations. Bucket ids are unique across
        tables.
        """
        shape = (len(matrix), self.tables, -1)
        codes = np.tile(np.arange(self.tables), len(matrix)).reshape(shape)
        costs = np.zeros(codes.shape, np.float32)
        for rotated in self._rotations(matrix):
            projections = np.concatenate([rotated, -rotated], axis=2)
            axes = _smallest_k_indices(-projections, probes)
            gaps = projections.max(axis=2, keepdims=True) - np.take_along_axis(
                projections, axes, axis=2
            )
            codes = (
                codes[..., None] * projections.shape[2] + axes[:, :, None]
            ).reshape(shape)
            costs = (costs[..., None] + gaps[:, :, None] ** 2).reshape(shape)
            best_probes = _smallest_k_indices(costs, probes)
            codes, costs = (
                np.take_along_axis(values, best_probes, axis=2)
                for values in (codes, costs)
            )
        return codes

    def _rotations(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        bits_per_rotation = (self.dims - 1).bit_length() + 1
        padded_dims = 1 << bits_per_rotation - 1
        rng = np.random.default_rng(self.seed)
        scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((padded_dims, 1, len(matrix)), np.float32)
        unit_vectors[: matrix.shape[1], 0] = scaled.T[:padded_dims] / np.linalg.norm(
            scaled, axis=1
        )
        for bits_left in range(self.bits, 0, -bits_per_rotation):
            rotated = unit_vectors
            for signs in rng.choice(
                [-1, 1], (_ROTATION_ROUNDS, padded_dims, self.tables, 1)
            ):
                rotated = hadamard(rotated * np.float32(signs / padded_dims**0.5))
            yield rotated[: 1 << min(bits_left, bits_per_rotation) - 1].transpose()


def hadamard(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalised Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    values, buffer = np.array(values, order="C"), np.empty(values.shape, values.dtype)
    for level in range(len(values).bit_length() - 1):
        halves = values.reshape(1 << level, 2, -1)
        result = buffer.reshape(1 << level, 2, -1)
        np.add(halves[:, 0], halves[:, 1], out=result[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=result[:, 1])
        values, buffer = buffer, values
    return values


def _smallest_k_indices(values: np.ndarray, count: int) -> np.ndarray:
    if count == 1:
        return values.argmin(axis=2, keepdims=True)
    return np.argpartition(values, min(count, values.shape[2]) - 1, axis=2)[..., :count]
