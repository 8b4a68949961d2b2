"""Sum large integer vectors across tasks in chunks, so that the driver collects only the result."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicloom.llm.texts import TextBuffer

VECTOR_CHUNK_SCHEMA = "at long, values binary"

_VALUES_PER_CHUNK = 1 << 13


def to_vector_chunks(vector: np.ndarray) -> pa.RecordBatch:
    """Split a task's int64 vector into rows matching ``VECTOR_CHUNK_SCHEMA``."""
    offsets = range(0, len(vector), _VALUES_PER_CHUNK)
    return pa.record_batch(
        {
            "at": offsets,
            "values": [vector[i : i + _VALUES_PER_CHUNK].tobytes() for i in offsets],
        }
    )


def sum_vector_chunks(chunks: DataFrame, size: int) -> np.ndarray:
    """Return the element-wise sum of all vectors. The result is independent of task completion order."""

    def sum_group(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = (
            TextBuffer.of(batch["values"])
            .data.view(np.int64)
            .reshape(len(batch), -1)
            .sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch({"at": [key[0].as_py()], "values": [sum(sums).tobytes()]})

    total = np.zeros(size, np.int64)
    for offset, values in (
        chunks.groupBy("at").applyInArrow(sum_group, VECTOR_CHUNK_SCHEMA).collect()
    ):
        total[offset : offset + _VALUES_PER_CHUNK] = np.frombuffer(values, np.int64)
    return total
