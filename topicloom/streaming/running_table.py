"""Aggregate tables that a stream updates incrementally, without a full rewrite per micro-batch."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.schemas import Table
from topicloom.sources.tables import conform_to_schema
from topicloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """A table with one row per key, computed with the order-independent aggregates in ``merge``.

    Each batch writes its partial aggregates to its own partition, and the view ``name`` merges them on read, so
    late-arriving rows are included and no watermark is needed. The first batch of each epoch also compacts the
    previous epoch into its partition, so the view scans at most ``batches_per_epoch`` batches.
    """

    name: str
    columns: Mapping[str, str]
    merge: Mapping[str, str]
    batches_per_epoch: int = 64

    @property
    def log(self) -> Table:
        return Table(
            f"{self.name}_batches", self.columns, partitions=("epoch", "batch")
        )

    @property
    def keys(self) -> list[str]:
        return [name for name in self.columns if name not in self.merge]

    def create(self, warehouse: Warehouse) -> None:
        warehouse.create(self.log)
        self._show(
            warehouse,
            max((int(epoch) for epoch, _ in warehouse.stored(self.log)), default=0),
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.spark.table(warehouse.name(self.name))

    def upsert(self, warehouse: Warehouse, rows: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table. Call for every batch in order; replaying the latest batch is idempotent."""
        epoch, batch_offset = divmod(batch_id, self.batches_per_epoch)
        rows = conform_to_schema(rows, self.log)
        is_new_epoch = batch_offset == 0 and epoch > 0
        if is_new_epoch:
            rows = rows.union(
                conform_to_schema(
                    warehouse.read(self.log, epoch=str(epoch - 1)), self.log
                )
            )
        aggregated_df = rows.groupBy(*self.keys).agg(*map(F.expr, self._aggregates()))
        warehouse.append(self.log, aggregated_df, epoch=str(epoch), batch=str(batch_id))
        if is_new_epoch:
            self._show(warehouse, epoch)

    def _aggregates(self) -> list[str]:
        return [f"{aggregate} AS {name}" for name, aggregate in self.merge.items()]

    def _show(self, warehouse: Warehouse, epoch: int) -> None:
        columns = ", ".join([*self.keys, *self._aggregates()])
        source = warehouse.name(self.log.name)
        warehouse.create_view(
            self.name,
            f"SELECT {columns} FROM {source} WHERE epoch = '{epoch}' GROUP BY ALL",
        )
