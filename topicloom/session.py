"""Spark session settings and the helpers that depend on them."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SIZE_ESTIMATE_LIMIT = 1 << 256


def build_session(
    app_name: str = "topicloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for this library. All jobs also run on externally created sessions."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``. Only local mode may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="topicloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Run ``reliable_checkpoint`` and remove its shuffle files without waiting for garbage collection.

    Safe to call in a loop: planning cost does not grow with the number of iterations.
    """
    fresh_df = rows.select("*")
    checkpointed_df = reliable_checkpoint(fresh_df)
    fresh_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return _reset_inflated_size_estimate(checkpointed_df)


def _reset_inflated_size_estimate(df: DataFrame) -> DataFrame:
    """Return ``df``, resetting its size estimate to unknown if it has reached ``_SIZE_ESTIMATE_LIMIT``.

    A checkpoint inherits its plan's estimate, and a join's estimate is the product of both sides. Each self-join
    therefore doubles the number of digits, until the multiplication exhausts the driver's CPU and memory.
    """
    query_execution = df._jdf.queryExecution()
    spark = df.sparkSession
    if query_execution.optimizedPlan().stats().sizeInBytes() < _SIZE_ESTIMATE_LIMIT:
        return df
    jdf = spark._jsparkSession.internalCreateDataFrame(
        query_execution.toRdd(), df._jdf.schema(), False
    )
    return DataFrame(jdf, spark)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for expensive stages: at least one per core and one per shuffle partition."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
