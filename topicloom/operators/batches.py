"""Conversions between Spark's Arrow batches and NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_batches(batches: Iterable[pa.Array], rows: int) -> Iterator[pa.Array]:
    """Split each batch into slices of at most ``rows`` values."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def vector_matrix(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Stack vectors into a matrix. Null or wrong-length vectors become zero rows, and null components become NaN."""
    is_valid = pc.fill_null(pc.equal(pc.list_value_length(vectors), dims), False)
    values = np.asarray(pc.list_flatten(vectors.filter(is_valid)))
    matrix = np.zeros((len(vectors), dims), values.dtype)
    matrix[np.asarray(is_valid)] = values.reshape(-1, dims)
    return matrix


def to_list_array(matrix: np.ndarray, is_null: pa.Array | None = None) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel(), mask=is_null
    )


def scatter_with_nulls(values: pa.Array, is_valid: np.ndarray) -> pa.Array:
    """Scatter values to the positions where ``is_valid`` is true, filling the rest with nulls."""
    return values.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))
