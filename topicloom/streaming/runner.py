"""Helpers to start streaming queries and await their termination."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topicloom.session import is_local
from topicloom.sources.warehouse import Warehouse

# State grows with the data, so keep it in RocksDB rather than on the heap, unless the session overrides this.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_START_LOCK = threading.Lock()


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every: str | None = None
) -> StreamingQuery:
    """Start a query with the trigger interval ``every``, such as ``'1 minute'``, or with ``availableNow`` if unset.

    The checkpoint is stored in the warehouse under ``name`` to keep the query's progress consistent with its output.
    """
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_state_store_defaults(warehouse.spark):
        return writer.start(
            checkpointLocation=(warehouse.folder / "checkpoints" / name).path
        )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults. Queries copy the session config at startup and need them only then."""
    settings = dict(_STATE_STORE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and Spark's default of 200 is meant for clusters.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _STREAM_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def batch_run_id(name: str, batch_id: int) -> str:
    """Return a deterministic run ID for a micro-batch, so that replaying it after a restart is idempotent."""
    return f"{name}.{batch_id:010d}"


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    started: list[StreamingQuery] = []
    try:
        started.extend(queries)
        running = started
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in started:
            query.stop()
