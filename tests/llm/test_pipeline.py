"""Tests that the corpus pipeline queries handle empty input tables."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from topicloom.llm import queries

QUERIES = [
    queries.near_duplicate_components,
    queries.exact_vector_search,
    queries.approximate_vector_search,
    queries.piece_round_trip,
    queries.repeated_byte_removal,
    queries.temperature_mix,
    queries.quality_scores,
    queries.pseudo_likelihood_scores,
    queries.benchmark_contamination,
]


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "embeddings", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
