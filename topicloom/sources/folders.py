"""Versioned, append-only output folders.

Each write goes to a new ``version-N`` subfolder and is committed once Spark writes its ``_SUCCESS`` marker.
An interrupted job therefore leaves the previous version readable, on any Hadoop file system and without
renames. Nothing is deleted: cleanup of old and incomplete versions is left to the storage retention policy.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import closing
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicloom.session import get_shared_folder

logger = logging.getLogger(__name__)

_VERSION_PREFIX = "version-"
_RECORDS_FILE = "records.json"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class BucketSpec(NamedTuple):
    """A layout of ``count`` sorted buckets hashed on ``key``. Tables with the same spec join without a shuffle."""

    key: str
    count: int


@dataclass(frozen=True)
class Folder:
    """A path in shared storage. ``folder / "name"`` is a subfolder."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def find(self, pattern: str) -> list[list[str]]:
        """Return the sorted paths matching a glob pattern, each as a list of segments relative to this folder."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        statuses = (
            self._file_system().globStatus(
                self._hadoop_path(f"{escaped_path}/{pattern}")
            )
            or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            status.getPath().toString().split("/")[-depth:] for status in statuses
        )

    def make(self) -> None:
        self._file_system().mkdirs(self._hadoop_path(self.path))

    def move_to(self, target: Folder) -> None:
        if not self._file_system().rename(
            self._hadoop_path(self.path), self._hadoop_path(target.path)
        ):
            raise OSError(f"Can't move {self.path} to {target.path}.")

    def current(self) -> str | None:
        """Return the path of the latest committed version, or ``None`` if there is none."""
        success_markers = self.find(f"{_VERSION_PREFIX}*/_SUCCESS")
        return (self / success_markers[-1][0]).path if success_markers else None

    def publish(
        self,
        rows: DataFrame,
        format: str = "parquet",
        partition_by: str | None = None,
        **options: str,
    ) -> str:
        """Write ``rows`` as the next version and return its path."""
        path = self._next_version().path
        rows.write.save(
            path,
            format,
            "errorifexists",
            partition_by,
            **_SUCCESS_MARKER_OPTIONS,
            **options,
        )
        return path

    def publish_once(self, rows: DataFrame, partition_by: str | None = None) -> str:
        """Write ``rows`` unless a committed version already exists, and return the committed version's path."""
        return self.current() or self.publish(rows, partition_by=partition_by)

    def publish_bucketed(
        self, rows: DataFrame, spec: BucketSpec, namespace: str
    ) -> str:
        """Publish a bucketed version through a short-lived external table, since Spark only buckets table writes."""
        path = self._next_version().path
        temp_table = f"`{namespace}`.writing_{uuid.uuid4().hex}"
        writer = rows.repartition(spec.count, spec.key).write.bucketBy(
            spec.count, spec.key
        )
        writer.sortBy(spec.key).saveAsTable(
            temp_table, "parquet", "errorifexists", path=path, **_SUCCESS_MARKER_OPTIONS
        )
        self.spark.sql(f"DROP TABLE {temp_table}")
        return path

    def publish_records(self, records: Iterable[Mapping]) -> None:
        """Write a few driver-side records, such as run metrics, as JSON Lines without starting a Spark job."""
        version = self._next_version()
        lines = "".join(f"{json.dumps(record)}\n" for record in records)
        for name, content in ((_RECORDS_FILE, lines), ("_SUCCESS", "")):
            with closing(
                self._file_system().create(
                    self._hadoop_path((version / name).path), False
                )
            ) as stream:
                stream.write(content.encode())

    def records(self) -> list[dict]:
        """Read the latest records written by ``publish_records``."""
        with closing(
            self._file_system().open(
                self._hadoop_path(f"{self.current()}/{_RECORDS_FILE}")
            )
        ) as stream:
            return [json.loads(line) for line in stream.readAllBytes().splitlines()]

    def all_records(self, pattern: str, schema: str) -> DataFrame:
        """Read the records of all committed versions in the subfolders matching a glob pattern."""
        versions = (
            segments[:-1]
            for segments in self.find(f"{pattern}/{_VERSION_PREFIX}*/_SUCCESS")
        )
        return self.spark.read.json(
            [(self / "/".join(segments)).path for segments in versions], schema
        )

    def set_aside(self, rows: DataFrame) -> str:
        """Write the few rows rejected by a large scan with ``publish_once``, rebalancing to avoid small files."""
        return self.publish_once(rows.hint("rebalance"))

    def read(
        self,
        schema: StructType | str | None = None,
        format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Read the latest committed version."""
        path = self.current()
        if path is None:
            raise FileNotFoundError(f"{self.path} holds no complete version.")
        return self.spark.read.load(path, format, schema, **options)

    def store(self, rows: DataFrame) -> DataFrame:
        """Publish ``rows`` and return a DataFrame backed by the written files."""
        return self.spark.read.schema(rows.schema).parquet(self.publish(rows))

    def _next_version(self) -> Folder:
        version_numbers = [
            int(name.removeprefix(_VERSION_PREFIX))
            for (name,) in self.find(f"{_VERSION_PREFIX}*")
        ]
        return self / f"{_VERSION_PREFIX}{max(version_numbers, default=0) + 1:08d}"

    def _hadoop_path(self, path: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)

    def _file_system(self):
        return self._hadoop_path(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )


def write_with_metrics(
    folder: Folder,
    write_fn: Callable[[DataFrame], object],
    rows: DataFrame,
    **metrics: str,
) -> dict:
    """Publish ``rows`` to ``folder`` with the idempotent ``write_fn`` and return metrics observed during the write.

    Only successful task attempts count toward the metrics. If an earlier attempt already wrote the output, the
    metrics are computed from its files instead.
    """
    agg_exprs = [F.expr(sql_expr).alias(name) for name, sql_expr in metrics.items()]
    if folder.current() is None:
        write_fn(rows.observe(observation := Observation(), *agg_exprs))
        # Spark optimizes the observation away if its input turns out to be empty.
        if observation._jo.getRow().size():
            return observation.get
    else:
        write_fn(rows)
    return folder.read(rows.schema).agg(*agg_exprs).first().asDict()


def scratch_folder(spark: SparkSession, name: str) -> Folder:
    """Return a unique scratch folder under the session's shared folder."""
    return (
        Folder(spark, get_shared_folder(spark)) / f"topicloom-{name}-{uuid.uuid4().hex}"
    )


def output_folder(spark: SparkSession, name: str, path: str | None) -> Folder:
    """Return the output folder at ``path``, defaulting to a scratch folder, and log its location."""
    folder = Folder(spark, path) if path else scratch_folder(spark, name)
    logger.info("Writing %s to %s", name, folder.path)
    return folder


def materialize_with_size_stats(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in a scratch folder so that Spark knows their size and can broadcast them if small."""
    return scratch_folder(rows.sparkSession, "lookup").store(rows)
