"""Count words over an open vocabulary and select a bounded number of the most frequent ones."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.arrays import batch_by_size

_MAX_BUFFERED_WORDS = 2_000_000


def preaggregate_word_counts(arrays: Iterable[pa.Array]) -> Iterator[pa.RecordBatch]:
    """Yield a partial ``count`` per ``word`` within a task, so that frequent words add few rows to the shuffle."""
    for words in batch_by_size(arrays, _MAX_BUFFERED_WORDS):
        yield pa.record_batch(
            pa.chunked_array(words).value_counts().flatten(), ["word", "count"]
        )


def build_top_count_filter(counts: DataFrame, limit: int) -> Column:
    """Build a filter on ``count`` using the lowest threshold that keeps at most ``limit`` rows.

    Only distinct counts are collected and sorted, and n word occurrences produce at most sqrt(2n) of them.
    """
    total_words = 0
    for count, num_words in sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        if (total_words := total_words + num_words) > limit:
            return F.col("count") > count
    return F.lit(True)
