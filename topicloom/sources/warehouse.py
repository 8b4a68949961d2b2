"""The catalog namespace for the staging and vault tables.

All tables are external Parquet tables. Each run writes to a new folder and then registers it as a partition, so
writes are atomic for readers and idempotent per partition.
Storage is the source of truth: ``create`` restores tables that are missing from the catalog.
Concurrent writes to the same partition or unpartitioned table are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from topicloom.schemas import Table
from topicloom.session import run_concurrently
from topicloom.sources.folders import (
    BucketSpec,
    Folder,
    scratch_folder,
    write_with_metrics,
)
from topicloom.sources.tables import conform_to_schema

_NAMESPACE_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")
_PARTITION_VALUE_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _validate_partition_value(value: str) -> str:
    if not _PARTITION_VALUE_PATTERN.fullmatch(value):
        raise ValueError(
            f"{value!r} can't name a run: use letters, digits, '_', '.' and '-'."
        )
    return value


def _build_partition_predicates(partition: Mapping[str, str]) -> list[str]:
    return [
        f"{name} = '{_validate_partition_value(value)}'"
        for name, value in partition.items()
    ]


class Warehouse:
    """A catalog namespace and its storage location.

    The optional arguments apply only to a new warehouse. ``location`` defaults to the catalog's location for the
    namespace. With ``typed_lists``, staging tables store label and score lists as arrays instead of strings.

    With ``buckets``, vault tables are bucketed by their join key into that many buckets, at the cost of one shuffle
    per load. In return, links and hubs join to their satellites without a shuffle, and readers never shuffle the
    texts to join them to links. A bucketed join runs one task per bucket, so choose the count for the vault's
    expected size.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str | None = None,
        typed_lists: bool = False,
        buckets: int | None = None,
    ):
        if buckets is not None and buckets < 1:
            raise ValueError(f"buckets must be at least 1, not {buckets}.")
        if not _NAMESPACE_PATTERN.fullmatch(namespace):
            raise ValueError(
                f"{namespace!r} can't name a namespace: use letters, digits and '_'."
            )
        self.spark = spark
        self.namespace = namespace
        self._prefer_typed_lists = typed_lists
        self._prefer_buckets = buckets
        location_clause = f"LOCATION {sql_literal(location)}" if location else ""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` {location_clause}")
        self.location = unquote(spark.catalog.getDatabase(namespace).locationUri)
        self._root = Folder(spark, self.location)
        self._open()

    def _open(self) -> None:
        self.folder = (
            self._root / f"generation-{len(self._root.find('drops/*/_SUCCESS'))}"
        )
        if not self.folder.find("lists=*"):
            (self.folder / "text_keys=stored").make()
            if self._prefer_buckets:
                (self.folder / f"buckets={self._prefer_buckets}").make()
            (
                self.folder
                / ("lists=typed" if self._prefer_typed_lists else "lists=text")
            ).make()
        self.typed_lists = bool(self.folder.find("lists=typed"))
        # Older warehouses contain loads without digests, so their texts are hashed at read time.
        self.has_text_keys = bool(self.folder.find("text_keys=stored"))
        self.buckets = next(
            (int(name.partition("=")[2]) for (name,) in self.folder.find("buckets=*")),
            None,
        )

    def name(self, name: str) -> str:
        """Return the qualified name of a table or view."""
        return f"`{self.namespace}`.`{name}`"

    def has(self, name: str) -> bool:
        """Return whether a table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self.name(name))

    def create(self, *tables: Table) -> None:
        """Create tables that are missing from the catalog and register any existing data for them."""
        self.repair(*(table for table in tables if not self.has(table.name)))

    def repair(self, *tables: Table) -> None:
        """Like ``create``, but also register missing partitions of existing tables."""
        run_concurrently(
            self.spark, *(partial(self._repair, table) for table in tables)
        )

    def _repair(self, table: Table) -> None:
        folder = self.folder / table.name
        folder.make()
        columns_ddl = (
            self._shaped(table)
            .with_columns(**dict.fromkeys(table.partitions, "string"))
            .ddl
        )
        partition_columns = ", ".join(filter(None, [*table.partitions, table.split_by]))
        layout = f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
        if bucket_spec := self._buckets(table):
            layout += f" CLUSTERED BY ({bucket_spec.key}) SORTED BY ({bucket_spec.key}) INTO {bucket_spec.count} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table.name)} ({columns_ddl}) USING parquet "
            f"{layout} LOCATION {sql_literal(folder.path)}"
        )
        self._attach(table, self._unattached(table))

    def _unattached(self, table: Table) -> dict[tuple[str, ...], str]:
        """Return committed partitions missing from the catalog, without listing the contents of registered ones."""
        pattern = "/".join(f"{name}=*" for name in table.partitions)
        partition_dirs = (self.folder / table.name).find(pattern) if pattern else []
        registered = (
            {values[: len(table.partitions)] for values in self.attached(table)}
            if partition_dirs
            else set()
        )
        if not registered:
            return self.stored(table)
        missing = {
            tuple(segment.partition("=")[2] for segment in segments)
            for segments in partition_dirs
        } - registered
        committed = (
            self.stored(table, **dict(zip(table.partitions, values)))
            for values in missing
        )
        return {values: path for paths in committed for values, path in paths.items()}

    def create_view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(name)} AS {query}")

    def drop(self) -> None:
        """Drop the namespace's views and external tables and switch to a new, empty generation folder.

        No files are deleted, so an accidental drop causes no data loss.
        """
        for table in self.spark.catalog.listTables(self.namespace):
            if table.tableType in ("VIEW", "EXTERNAL"):
                self.spark.sql(
                    f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {self.name(table.name)}"
                )
        (self._root / "drops").publish(
            self.spark.sql("SELECT now() AS dropped_at, current_user() AS dropped_by")
        )
        self._open()

    def read(self, table: Table, **partition: str) -> DataFrame:
        """Read a table, optionally filtered to the given partition."""
        df = self.spark.table(self.name(table.name))
        return (
            df.filter(" AND ".join(_build_partition_predicates(partition)))
            if partition
            else df
        )

    def partition_folder(self, table: Table, **partition: str) -> Folder:
        segments = [
            f"{name}={_validate_partition_value(partition[name])}"
            for name in table.partitions
        ]
        return self.folder / "/".join([table.name, *segments])

    def stored(self, table: Table, **partition: str) -> dict[tuple[str, ...], str]:
        """Map the values of each committed partition to its path, optionally filtered by ``partition``."""
        folder = self.folder / table.name
        pattern = (
            "".join(f"{name}={partition.get(name, '*')}/" for name in table.partitions)
            + "*/_SUCCESS"
        )
        return {
            tuple(segment.partition("=")[2] for segment in segments[:-2]): (
                folder / "/".join(segments[:-1])
            ).path
            for segments in folder.find(pattern)
        }

    def attached(self, table: Table) -> set[tuple[str, ...]]:
        """Return the values of each partition registered in the catalog."""
        partitions = self.spark.sql(
            f"SHOW PARTITIONS {self.name(table.name)}"
        ).collect()
        return {
            tuple(segment.partition("=")[2] for segment in path.split("/"))
            for (path,) in partitions
        }

    def recover(self, table: Table, **partition: str) -> int:
        """Register the committed partitions, in case a writer failed before doing so, and return their count."""
        committed = self.stored(table, **partition)
        self._attach(table, committed)
        return len(committed)

    def holds(self, table: Table, **partition: str) -> bool:
        """Return whether a partition is committed, registering it if its writer failed before doing so."""
        path = self.partition_folder(table, **partition).current()
        if path:
            self._attach(
                table, {tuple(partition[name] for name in table.partitions): path}
            )
        return path is not None

    def append(self, table: Table, rows: DataFrame, **partition: str) -> None:
        """Append ``rows`` as one partition. If the partition is already committed, ``rows`` is not evaluated."""
        path = self.store(table, rows, **partition)
        self._attach(table, {tuple(partition[name] for name in table.partitions): path})

    def append_measured(
        self,
        table: Table,
        rows: DataFrame,
        partition: Mapping[str, str],
        **metrics: str,
    ) -> dict:
        """Append a partition and return its aggregate metrics without an extra scan."""
        write_fn = partial(self.append, table, **partition)
        folder = self.partition_folder(table, **partition)
        return write_with_metrics(
            folder, write_fn, conform_to_schema(rows, self._shaped(table)), **metrics
        )

    def store(self, table: Table, rows: DataFrame, **partition: str) -> str:
        """Idempotently write a partition in the table's layout and return its path, without registering it."""
        rows = conform_to_schema(rows, self._shaped(table))
        folder = self.partition_folder(table, **partition)
        if bucket_spec := self._buckets(table):
            return folder.current() or folder.publish_bucketed(
                rows, bucket_spec, self.namespace
            )
        return folder.publish_once(
            rows.hint("rebalance", table.split_by) if table.split_by else rows,
            table.split_by,
        )

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite an unpartitioned table. Readers see the previous version until the write completes."""
        self._attach(
            table,
            {(): self.partition_folder(table).publish(conform_to_schema(rows, table))},
        )

    def quarantine(self, category: str, run_id: str) -> Folder:
        """Return the quarantine folder for a run's rejected rows."""
        return self.folder / "quarantine" / category / _validate_partition_value(run_id)

    def _buckets(self, table: Table) -> BucketSpec | None:
        return (
            BucketSpec(table.joined_on, self.buckets)
            if self.buckets and table.joined_on
            else None
        )

    def _shaped(self, table: Table) -> Table:
        return table.with_typed_lists() if self.typed_lists else table

    def _attach(self, table: Table, paths: Mapping[tuple[str, ...], str]) -> None:
        def build_partition_clauses(values: Iterable[str], path: str) -> Iterator[str]:
            spec = _build_partition_predicates(dict(zip(table.partitions, values)))
            for subpartition in (
                Folder(self.spark, path).find(f"{table.split_by}=*")
                if table.split_by
                else [[]]
            ):
                yield f"PARTITION ({', '.join([*spec, *subpartition])}) LOCATION {sql_literal('/'.join([path, *subpartition]))}"

        if table.partitions:
            if clauses := " ".join(
                clause
                for item in paths.items()
                for clause in build_partition_clauses(*item)
            ):
                self.spark.sql(
                    f"ALTER TABLE {self.name(table.name)} ADD IF NOT EXISTS {clauses}"
                )
        elif paths:
            self.spark.sql(
                f"ALTER TABLE {self.name(table.name)} SET LOCATION {sql_literal(paths[()])}"
            )


def scratch_warehouse(
    spark: SparkSession, name: str, **layout: bool | int
) -> Warehouse:
    """Create an empty, uniquely named warehouse under the session's shared folder."""
    return Warehouse(
        spark,
        f"{name}_{uuid.uuid4().hex[:12]}",
        scratch_folder(spark, name).path,
        **layout,
    )
