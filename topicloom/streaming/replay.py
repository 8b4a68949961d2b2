"""Backfill a streaming job from stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from topicloom.schemas import Table
from topicloom.session import run_concurrently
from topicloom.sources.folders import scratch_folder
from topicloom.sources.tables import read_table, stream_table
from topicloom.streaming.runner import await_all

StreamStarter = Callable[..., Iterable[StreamingQuery]]


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[Table],
    start_queries: StreamStarter,
    count: int = 3,
) -> None:
    """Replay all rows of ``tables``, unchanged, through a streaming job in ``count`` batches.

    ``start_queries`` takes one stream per table and starts queries that process all available data and stop. The job
    resumes from its checkpoints for each batch, as it would under a scheduler. The data is copied once to create the
    batches; a job that monitors its own input folder needs no replay and can use ``stream_table`` directly.
    """
    folder = scratch_folder(spark, "replay")
    input_folder = folder / "inbox"

    def prepare_stream(table: Table) -> DataFrame:
        batched_df = read_table(spark, data_dir, table).selectExpr(
            "*", f"int(rand(0) * {count}) AS delivery"
        )
        batched_df.write.partitionBy("delivery").parquet((folder / table.name).path)
        (input_folder / table.file_name).make()
        return stream_table(spark, input_folder.path, table)

    streams = run_concurrently(
        spark, *(partial(prepare_stream, table) for table in tables)
    )
    for partition_dir in (f"delivery={index}" for index in range(count)):
        for table in tables:
            if (folder / table.name).find(partition_dir):
                (folder / table.name / partition_dir).move_to(
                    input_folder / table.file_name / partition_dir
                )
        await_all(start_queries(*streams))
