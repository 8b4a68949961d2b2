"""Maintain the taxonomy report incrementally instead of rebuilding it from the whole vault.

A ledger stores signed count deltas per load. Each change appends the difference between the target counts for its
scope and the counts already in the ledger. Adding a load is therefore idempotent, and retracting one reverses exactly
its remaining counts without reading the vault, where the load may no longer exist.

The report is a snapshot plus the subsequent ledger deltas, which are compacted into a new snapshot once they exceed a
fraction of its size. Counts are keyed by a hash of the text, and each text is stored once.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom import schemas
from topicloom.reports.vault import mention_counts, with_text_keys
from topicloom.reports.views import skipped_lists
from topicloom.schemas import Table
from topicloom.session import run_concurrently
from topicloom.sources.folders import Folder, materialize_with_size_stats
from topicloom.sources.vault import Vault, read_vault
from topicloom.sources.warehouse import Warehouse

REPORT = "taxonomy_report"
REPORT_LOG = "taxonomy_report_log"

_KEY_COLUMNS = {
    "text_key": "binary",
    "content_type": "string",
    "algorithm_id": "string",
    "label": "string",
}

LEDGER = Table(
    f"{REPORT}_ledger",
    {**_KEY_COLUMNS, "loaded_at": "timestamp", "mentions": "bigint"},
    partitions=("change",),
)
TEXTS = Table(
    f"{REPORT}_texts",
    {"text_key": "binary", "content": "string"},
    "text_key",
    ("addition",),
)
SNAPSHOTS = Table(
    f"{REPORT}_snapshots",
    {**_KEY_COLUMNS, "mentions": "bigint"},
    partitions=("change",),
)
CHANGED_ROWS = Table(
    f"{REPORT}_altered",
    {**_KEY_COLUMNS, "old_count": "bigint", "new_count": "bigint"},
    partitions=("change",),
)


@dataclass(frozen=True)
class _LoadRange:
    """A range selecting the links created in ``[since, until)`` and their satellite rows. Both bounds are optional."""

    since: datetime | None = None
    until: datetime | None = None

    def __post_init__(self) -> None:
        if any(bound and bound.tzinfo is None for bound in (self.since, self.until)):
            raise ValueError("The times of loads need a time zone.")

    def __str__(self) -> str:
        since, until = (
            bound and bound.astimezone(UTC).isoformat()
            for bound in (self.since, self.until)
        )
        return f"{type(self).__name__} from {since or 'the start'} until {until or 'the end'}"

    def covers(self, timestamp_column: str) -> Column:
        since_condition = (
            F.col(timestamp_column) >= self.since if self.since else F.lit(True)
        )
        return (
            since_condition & (F.col(timestamp_column) < self.until)
            if self.until
            else since_condition
        )


class LoadsAdded(_LoadRange):
    """Add these loads to the report, using their current state in the vault."""


class LoadsTakenBack(_LoadRange):
    """Remove these loads from the report."""


@dataclass(frozen=True)
class AlgorithmRetired:
    """Exclude a model from the report, including in loads added later."""

    algorithm_id: str


Change = LoadsAdded | LoadsTakenBack | AlgorithmRetired


@dataclass(frozen=True)
class TaxonomyReport:
    """Label ``mentions`` per text, content type and registered model, published as the ``REPORT`` view in ``warehouse``.

    ``source`` is read-only. If it is a warehouse, each change reads only the partitions of its own loads. ``fold_share``
    is the compaction threshold: it trades write cost against read cost and does not affect results.
    """

    warehouse: Warehouse
    source: Vault | Warehouse
    fold_share: float = 0.25

    def apply(self, change_number: int, change: Change) -> DataFrame:
        """Apply the next change, numbered from 1, and return the ``log``. Retrying a change is idempotent.

        The change's log rows are written last. Until then, readers see the previous version of the report.
        """
        self.warehouse.repair(LEDGER, TEXTS, SNAPSHOTS, CHANGED_ROWS)
        last_applied = len(self.warehouse.stored(CHANGED_ROWS))
        if not 1 <= change_number <= last_applied + 1:
            raise ValueError(
                f"The next change is number {last_applied + 1}, not {change_number}."
            )
        self._announce(change_number, change)
        if change_number > last_applied:
            if not self.warehouse.holds(
                LEDGER, change=_format_sequence_number(change_number)
            ):
                self._post(change_number, change)
            self.warehouse.append(
                CHANGED_ROWS,
                self._altered(change_number),
                change=_format_sequence_number(change_number),
            )
            self._fold_if_due(change_number)
        self._publish(max(change_number, last_applied))
        return self.log()

    def rows(self) -> DataFrame:
        return self.warehouse.spark.table(self.warehouse.name(REPORT))

    def log(self) -> DataFrame:
        """Return ``old_count`` and ``new_count`` per ``change_number`` and changed report row, using 0 if absent."""
        return self.warehouse.spark.table(self.warehouse.name(REPORT_LOG))

    def skipped(self, change_number: int) -> Folder:
        """Return a ``LoadsAdded`` change's quarantine folder for lists that aren't JSON arrays of strings."""
        return self.warehouse.quarantine(
            "skipped_lists", _format_sequence_number(change_number)
        )

    def _announce(self, change_number: int, change: Change) -> None:
        """Record the change under its number, so that a retry can't resume it with a different change."""
        folder = self._record(change_number)
        if folder.current() is None:
            folder.publish_records(
                [
                    {
                        "change": str(change),
                        "retires": getattr(change, "algorithm_id", None),
                    }
                ]
            )
        elif (recorded_change := folder.records()[0]["change"]) != str(change):
            raise ValueError(f"Change {change_number} is {recorded_change}.")

    def _post(self, change_number: int, change: Change) -> None:
        is_retirement = isinstance(change, AlgorithmRetired)
        in_scope = (
            F.col("algorithm_id") == change.algorithm_id
            if is_retirement
            else change.covers("loaded_at")
        )
        deltas = (
            self.warehouse.read(LEDGER)
            .filter(in_scope)
            .selectExpr(*_KEY_COLUMNS, "loaded_at", "-mentions AS mentions")
        )
        if isinstance(change, LoadsAdded):
            deltas = deltas.unionByName(self._take_in(change_number, change))
        net_deltas = (
            deltas.groupBy(*_KEY_COLUMNS, "loaded_at")
            .agg(F.sum("mentions").alias("mentions"))
            .filter("mentions != 0")
        )
        self.warehouse.append(
            LEDGER,
            net_deltas.sortWithinPartitions("loaded_at"),
            change=_format_sequence_number(change_number),
        )

    def _take_in(self, change_number: int, loads: LoadsAdded) -> DataFrame:
        """Return label counts for the loads. Also stores their new texts and quarantines their malformed lists."""
        vault = self._vault_of(loads)
        retired_ids = (
            self._record(previous_number).records()[0]["retires"]
            for previous_number in range(1, change_number)
        )
        active_algorithms = vault.algorithms.filter(
            ~F.col("algorithm_id").isin(
                [
                    algorithm_id
                    for algorithm_id in retired_ids
                    if algorithm_id is not None
                ]
            )
        )
        links = materialize_with_size_stats(
            vault.links.filter(loads.covers("created_at"))
        )
        contents = materialize_with_size_stats(
            with_text_keys(vault.contents.join(links, "hub_content_id", "left_semi"))
        )
        filtered_vault = vault._replace(
            links=links, contents=contents, algorithms=active_algorithms
        )
        counts = materialize_with_size_stats(
            mention_counts(filtered_vault, "loaded_at").withColumnRenamed(
                "algorithm", "algorithm_id"
            )
        )

        text_keys = counts.groupBy("text_key").agg(
            F.min("sat_content_id").alias("sat_content_id")
        )
        existing_texts = self.warehouse.read(TEXTS).join(
            text_keys, "text_key", "left_semi"
        )
        new_content_ids = text_keys.join(existing_texts, "text_key", "left_anti").drop(
            "text_key"
        )
        # A retry may find more links than the first attempt did, so each attempt writes its own partition.
        attempt_id = _format_sequence_number(len(self.warehouse.stored(TEXTS)))
        run_concurrently(
            self.warehouse.spark,
            lambda: self.warehouse.append(
                TEXTS,
                contents.join(new_content_ids, "sat_content_id"),
                addition=attempt_id,
            ),
            lambda: self.skipped(change_number).publish(
                skipped_lists(filtered_vault).hint("rebalance")
            ),
        )
        return counts.drop("sat_content_id")

    def _vault_of(self, loads: LoadsAdded) -> Vault:
        if isinstance(self.source, Vault):
            return self.source
        load_ids = (
            self.source.read(schemas.LINK)
            .filter(loads.covers("created_at"))
            .select("load_id")
            .distinct()
        )
        return read_vault(self.source, [load_id for (load_id,) in load_ids.collect()])

    def _altered(self, change_number: int) -> DataFrame:
        deltas = (
            self.warehouse.read(LEDGER, change=_format_sequence_number(change_number))
            .groupBy(*_KEY_COLUMNS)
            .agg(F.sum("mentions").alias("step"))
        )
        deltas = materialize_with_size_stats(deltas.filter("step != 0"))
        # Semi-join with the deltas before aggregating so Spark can scan the report without shuffling it.
        previous_rows = self.warehouse.spark.sql(self._entries(change_number - 1)).join(
            deltas, list(_KEY_COLUMNS), "left_semi"
        )
        old_counts = previous_rows.groupBy(*_KEY_COLUMNS).agg(
            F.sum("mentions").alias("old_count")
        )
        return (
            deltas.join(old_counts, list(_KEY_COLUMNS), "left")
            .fillna(0)
            .withColumn("new_count", F.expr("old_count + step"))
        )

    def _fold_if_due(self, change_number: int) -> None:
        snapshot_id = self._last_snapshot(change_number)
        delta_count = (
            self.warehouse.read(LEDGER).filter(F.col("change") > snapshot_id).count()
        )
        if (
            delta_count
            > self.fold_share
            * self.warehouse.read(SNAPSHOTS, change=snapshot_id).count()
        ):
            self.warehouse.append(
                SNAPSHOTS,
                self.warehouse.spark.sql(self._counts(change_number)),
                change=_format_sequence_number(change_number),
            )

    def _publish(self, change_number: int) -> None:
        texts_table = self.warehouse.name(TEXTS.name)
        columns = "content, content_type, algorithm_id, label"
        counts_sql = self._counts(change_number)
        changed_rows_table = self.warehouse.name(CHANGED_ROWS.name)
        self.warehouse.create_view(
            REPORT,
            f"SELECT {columns}, mentions FROM ({counts_sql}) JOIN {texts_table} USING (text_key)",
        )
        self.warehouse.create_view(
            REPORT_LOG,
            f"""SELECT int(change) AS change_number, {columns}, old_count, new_count
            FROM {changed_rows_table} JOIN {texts_table} USING (text_key) WHERE change <= '{_format_sequence_number(change_number)}'""",
        )

    def _counts(self, change_number: int) -> str:
        if self._last_snapshot(change_number) == _format_sequence_number(change_number):
            return self._entries(change_number)
        totals_sql = f"SELECT {', '.join(_KEY_COLUMNS)}, sum(mentions) AS mentions FROM ({self._entries(change_number)}) GROUP BY ALL"
        return f"SELECT * FROM ({totals_sql}) WHERE mentions > 0"

    def _entries(self, change_number: int) -> str:
        """Return SQL for the snapshot rows and deltas whose ``mentions`` sum to the report as of ``change_number``."""
        snapshot_id = self._last_snapshot(change_number)
        select_prefix = f"SELECT {', '.join(_KEY_COLUMNS)}, mentions FROM"
        return f"""{select_prefix} {self.warehouse.name(SNAPSHOTS.name)} WHERE change = '{snapshot_id}' UNION ALL
            {select_prefix} {self.warehouse.name(LEDGER.name)} WHERE change > '{snapshot_id}' AND change <= '{_format_sequence_number(change_number)}'"""

    def _last_snapshot(self, change_number: int) -> str:
        return max(
            (
                snapshot_id
                for (snapshot_id,) in self.warehouse.stored(SNAPSHOTS)
                if snapshot_id <= _format_sequence_number(change_number)
            ),
            default=_format_sequence_number(0),
        )

    def _record(self, change_number: int) -> Folder:
        return (
            self.warehouse.folder
            / f"{REPORT}_changes"
            / _format_sequence_number(change_number)
        )


def _format_sequence_number(number: int) -> str:
    return f"{number:08d}"
