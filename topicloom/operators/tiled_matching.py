"""Match against a taxonomy that is too large to broadcast by scoring tiles and merging the results per vector."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.vectors import is_valid_vector
from topicloom.operators.batches import slice_batches, vector_matrix
from topicloom.operators.cells import find_nearest_centroids
from topicloom.operators.cosine import (
    SCORES_TYPE,
    ScoreBand,
    TopK,
    Selection,
    TopicBlock,
    VectorBlock,
)
from topicloom.operators.regions import (
    assign_cell_regions,
    score_region,
    group_visits_by_region,
)
from topicloom.operators.taxonomy import Taxonomy
from topicloom.operators.tiles import map_tiles
from topicloom.session import checkpoint_and_clean_shuffles

_VECTORS_AT_ONCE = 1_024
_FEWEST_REGIONS = 16
# A region's tile may hold as many topics as a broadcast, and regions target 75% of that size.
_TILES_PER_REGION = 4
_PARTS = f"_row bigint, part {SCORES_TYPE}"


def with_tiled_scores(
    rows: DataFrame, name: str, vector: Column, taxonomy: Taxonomy, selection: Selection
) -> DataFrame:
    """Add the ``SCORES_TYPE`` column ``name``.

    No single tile has a vector's full score range, so a band needs two passes: one to compute the range and one to
    select the topics above its threshold. This ensures that a tile never emits a topic outside the band.
    """
    rows_with_id = checkpoint_and_clean_shuffles(
        rows.withColumn("_vector", vector).withColumn(
            "_row", F.monotonically_increasing_id()
        )
    )
    vectors = rows_with_id.select("_row", "_vector").filter(
        is_valid_vector("_vector", taxonomy.dims)
    )
    if isinstance(selection, ScoreBand):
        threshold = selection.threshold(F.col("min_score"), F.col("max_score")).alias(
            "threshold"
        )
        vectors = checkpoint_and_clean_shuffles(
            vectors.join(
                _score_tiles(vectors, taxonomy, TopK(1)).select("_row", threshold),
                "_row",
            )
        )
        best_per_label = "filter(found, (topic, place) -> array_position(found.label, topic.label) > place)"
        matches = best_per_label if selection.distinct_labels else "found"
    else:
        matches = f"slice(found, 1, {selection.count})"
    scores = f"struct(length, min_score, max_score, {matches} AS matches) AS {name}"
    merged = _score_tiles(vectors, taxonomy, selection).selectExpr("_row", scores)
    return rows_with_id.join(merged, "_row", "left").drop("_row", "_vector")


def _score_tiles(
    vectors: DataFrame, taxonomy: Taxonomy, selection: Selection
) -> DataFrame:
    """Aggregate tile scores per ``_row`` into its ``length``, score range and ``found`` matches, best first."""
    partial_scores = (
        _score_indexed_partitions if taxonomy.index else _score_unindexed_partitions
    )(vectors, taxonomy, selection)
    return partial_scores.groupBy("_row").agg(
        F.expr("max(part.length) AS length"),
        F.expr("min(part.min_score) AS min_score"),
        F.expr("max(part.max_score) AS max_score"),
        F.expr(
            "sort_array(transform(flatten(collect_list(part.matches)), m -> (-m.score, m.topic_id, m))).m AS found"
        ),
    )


def _score_unindexed_partitions(
    vectors: DataFrame, taxonomy: Taxonomy, selection: Selection
) -> DataFrame:
    """Score each vector against every partition of the taxonomy."""
    dims = taxonomy.dims

    def score_tile(left: pa.Table, topics: pa.Table) -> pa.Table:
        if not len(left) or not len(topics):
            return pa.table({})
        block = TopicBlock(topics, dims, selection)
        scores = []
        for batch in left.to_batches(block.batch_rows):
            thresholds = (
                np.asarray(batch["threshold"])
                if isinstance(selection, ScoreBand)
                else None
            )
            scores.append(
                block.score(vector_matrix(batch["_vector"], dims), thresholds)
            )
        return pa.table({"_row": left["_row"], "part": pa.concat_arrays(scores)})

    left, right = (
        side.withColumn("cell", F.lit(0)) for side in (vectors, taxonomy.topics)
    )
    return map_tiles(
        left, "_row", right, "topic_id", taxonomy.tile_rows, score_tile, _PARTS
    )


def _score_indexed_partitions(
    vectors: DataFrame, taxonomy: Taxonomy, selection: Selection
) -> DataFrame:
    """Score each vector against the index cells that it probes, region by region."""
    dims, index = taxonomy.dims, taxonomy.index

    def normalize_batches(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
        return (
            VectorBlock(vector_matrix(batch, dims)).units
            for batch in slice_batches(batches, _VECTORS_AT_ONCE)
        )

    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for unit_vectors in normalize_batches(batches):
            yield pa.array(
                find_nearest_centroids(unit_vectors, index.centres), pa.int32()
            )

    topics = checkpoint_and_clean_shuffles(
        taxonomy.topics.withColumn(
            "home", F.arrow_udf(assign_cells, "int")("topic_emb")
        )
    )
    counts = topics.groupBy("home").count().toArrow()
    cell_sizes = np.zeros(len(index.centres), int)
    cell_sizes[np.asarray(counts["home"])] = counts["count"]
    required_regions = (
        taxonomy.size // ((_TILES_PER_REGION - 1) * taxonomy.tile_rows) + 1
    )
    regions = assign_cell_regions(
        index.centres, cell_sizes, max(required_regions, _FEWEST_REGIONS)
    )

    def find_region(cell_ids: pa.Array) -> pa.Array:
        return pa.array(regions).take(cell_ids)

    def find_probed_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for unit_vectors in normalize_batches(batches):
            yield group_visits_by_region(
                index.visitors(unit_vectors, selection), regions
            )

    def score_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        partial_scores = (
            list(score_region(left, right, dims, selection))
            if len(left) and len(right)
            else []
        )
        return pa.concat_tables(partial_scores) if partial_scores else pa.table({})

    probe_udf = F.arrow_udf(
        find_probed_cells, "array<struct<region: int, visits: array<int>>>"
    ).asNondeterministic()
    left = vectors.select("*", F.inline(probe_udf("_vector"))).withColumnRenamed(
        "region", "cell"
    )
    right = topics.withColumn(
        "cell", F.arrow_udf(find_region, "int").asNondeterministic()("home")
    )
    return map_tiles(
        left,
        "_row",
        right,
        "topic_id",
        _TILES_PER_REGION * taxonomy.tile_rows,
        score_tile,
        _PARTS,
    )
