"""Load staged rows into the vault.

Each fact becomes one row in each of six tables. Parquet has no multi-table transactions, so two write-order rules
ensure consistency. The content satellite is written first, and its files also store each fact's list, scores and model,
so they serve as the load's journal: the other tables are derived from it, keys and audit values are stable across
restarts, and the text is written only once. The link satellite is written last, and since every reader joins it,
an incomplete load is never visible.

Row counts are collected during each write and persisted at the end of the load.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom import schemas
from topicloom.operators.facts import (
    GENERAL_ROUTE,
    SCORED_ROUTE,
    Route,
    normalize_model_names,
    screen,
    unpivot_staged_facts,
)
from topicloom.plans.install import ensure_vault
from topicloom.reports.vault import with_text_keys
from topicloom.schemas import Table
from topicloom.session import checkpoint_and_clean_shuffles, run_concurrently
from topicloom.sources.folders import Folder, write_with_metrics
from topicloom.sources.warehouse import Warehouse

QUARANTINE = "quarantine"

_COUNTS = "load_counts"
_JOURNAL = schemas.SAT_CONTENT.with_columns(
    algorithm="string", classification="string", scores="string", staged_rows="bigint"
)


class RejectedRowsError(ValueError):
    """Raised when staged rows fail validation during a strict load."""


@dataclass(frozen=True)
class VaultLoad:
    """A single load of one staging table. Every step is idempotent and preserves data that is already written."""

    warehouse: Warehouse
    route: Route
    load_id: str

    @property
    def partition(self) -> dict[str, str]:
        return {"load_id": self.load_id, "load_source": self.route.staging.name}

    @property
    def quarantine(self) -> Folder:
        """The folder containing this load's rejected rows, each with its ``reason``."""
        return self.warehouse.quarantine(self.route.staging.name, self.load_id)

    def is_finished(self) -> bool:
        return self.warehouse.holds(
            self.route.link_satellite, **self.partition
        ) and bool(self._counts_folder.current())

    def run(self, staged: DataFrame, strict: bool = False) -> None:
        """Load ``staged`` or resume an earlier attempt. With ``strict``, a rejected row fails the load before any write."""
        ensure_vault(self.warehouse)
        if self.is_finished():
            return
        if strict:
            self.require_acceptable(staged)
        accepted, rejected = self.screen(staged)
        self.finish(self.begin(unpivot_staged_facts(accepted, self.route), rejected))

    def require_acceptable(self, staged: DataFrame) -> None:
        _, rejected = self.screen(staged)
        if first_rejected := rejected.select("reason").first():
            raise RejectedRowsError(
                f"{self.route.staging.name} has rows that can't be loaded: {first_rejected.reason}"
            )

    def screen(self, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into accepted and rejected. Accepted rows have all required values and a registered model."""
        return screen(staged, self.warehouse.read(schemas.ALGORITHM), self.route)

    def begin(self, facts: DataFrame, rejected: DataFrame) -> dict[str, int]:
        """Write ``facts`` to the journal with keys and audit values, and return row counts. No table is appended to yet.

        Keys are unique by construction, which avoids the shuffle of a uniqueness check: each combines a random
        per-load prefix with the fact's partition ID and row number.
        """
        hex_id_sql = f"'{uuid.uuid4().hex[-15:]}' || lower(lpad(hex(monotonically_increasing_id()), 16, '0'))"
        enriched = facts.selectExpr(
            "*",
            *([] if "staged_rows" in facts.columns else ["1L AS staged_rows"]),
            f"regexp_replace({hex_id_sql}, '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})', '$1-$2-$3-$4-') AS fact_id",
            "current_timestamp() AS created_at",
            "current_user() AS created_by",
        )
        journal = with_text_keys(self._keyed(enriched, "fact_id")).select(
            *_JOURNAL.columns
        )
        if self.warehouse.buckets:
            # Checkpoint so that every row keeps the same key if the shuffle is partially recomputed.
            journal = checkpoint_and_clean_shuffles(journal)
        write_journal = partial(self.warehouse.store, _JOURNAL, **self.partition)
        rebalanced_rejected = rejected.hint("rebalance")
        journal_metrics, quarantine_metrics = run_concurrently(
            self.warehouse.spark,
            lambda: write_with_metrics(
                self._journal_folder, write_journal, journal, count="count(*)"
            ),
            lambda: write_with_metrics(
                self.quarantine,
                self.quarantine.publish_once,
                rebalanced_rejected,
                count="count(*)",
            ),
        )
        return {
            _JOURNAL.name: journal_metrics["count"],
            QUARANTINE: quarantine_metrics["count"],
        }

    def journal(self) -> DataFrame:
        """Read the load's facts from the journal, with the keys for all six tables."""
        return self._keyed(self._journal_folder.read(_JOURNAL.ddl), _JOURNAL.key)

    def write(self, *tables: Table) -> dict[str, int]:
        """Append the load's rows to the given tables concurrently and return their row counts."""
        append = partial(
            self.warehouse.append_measured,
            rows=self.journal(),
            partition=self.partition,
        )
        table_metrics = run_concurrently(
            self.warehouse.spark,
            *(partial(append, table, count="count(*)") for table in tables),
        )
        return {
            table.name: metrics["count"]
            for table, metrics in zip(tables, table_metrics)
        }

    def finish(self, counts: Mapping[str, int]) -> None:
        """Write all six tables and persist their row counts along with those from ``begin``."""
        content_satellite, *other_tables, link_satellite = self.route.tables
        # The content satellite reuses the journal's files, whose rows ``begin`` has already counted.
        attach = partial(
            self.warehouse.append, content_satellite, self.journal(), **self.partition
        )
        _, written_counts = run_concurrently(
            self.warehouse.spark, attach, partial(self.write, *other_tables)
        )
        counts = {**counts, **written_counts, **self.write(link_satellite)}
        self._counts_folder.publish_records(
            {**self.partition, "table_name": name, "row_count": count}
            for name, count in counts.items()
        )

    def outcomes(self) -> DataFrame:
        """Count the load's ``staged_rows`` per ``model_name`` and ``outcome`` (``loaded`` or the rejection reason)."""
        first_variant_facts = self.journal().filter(
            f"content_type = '{self.route.variants[0].content_type}'"
        )
        loaded = first_variant_facts.selectExpr(
            "algorithm AS model_name", "'loaded' AS outcome", "staged_rows"
        )
        rejected = self.quarantine.read("model_name string, reason string").selectExpr(
            "*", "1"
        )
        return (
            loaded.union(rejected)
            .groupBy("model_name", "outcome")
            .agg(F.expr("sum(staged_rows) AS staged_rows"))
        )

    @property
    def _journal_folder(self) -> Folder:
        return self.warehouse.partition_folder(_JOURNAL, **self.partition)

    @property
    def _counts_folder(self) -> Folder:
        return self.warehouse.folder / _COUNTS / self.load_id / self.route.staging.name

    def _keyed(self, facts: DataFrame, key: str) -> DataFrame:
        """Add each fact's six surrogate keys, which are formatted as UUIDs and differ only in the last digit."""
        tables = enumerate(self.route.tables)
        return facts.withColumns(
            {
                table.key: F.expr(f"left({key}, 35) || '{digit}'")
                for digit, table in tables
            }
        )


def load_counts(warehouse: Warehouse) -> DataFrame:
    """Return each finished load's ``row_count`` per table and for ``QUARANTINE``, without scanning any table."""
    schema = "load_id string, load_source string, table_name string, row_count bigint"
    return (warehouse.folder / _COUNTS).all_records("*/*", schema)


def load_all(
    warehouse: Warehouse,
    scored: DataFrame,
    general: DataFrame,
    load_id: str,
    strict: bool = False,
) -> None:
    """Run the scored load, then the general load. Retrying a ``load_id`` is idempotent; a new one appends again."""
    ensure_vault(warehouse)
    loads = [
        (VaultLoad(warehouse, SCORED_ROUTE, load_id), scored),
        (VaultLoad(warehouse, GENERAL_ROUTE, load_id), general),
    ]
    if strict:
        for load, staged in loads:
            load.require_acceptable(staged)
    for load, staged in loads:
        load.run(staged)


def reload_rejected(load: VaultLoad, load_id: str) -> VaultLoad:
    """Reprocess a finished load's rejected rows as a new load with its own quarantine.

    Rows are accepted if their model has since been registered, or if normalization fixes a misspelled model name.
    """
    retry_load = VaultLoad(load.warehouse, load.route, load_id)
    retry_load.run(
        normalize_model_names(
            load.quarantine.read().drop("reason"),
            load.warehouse.read(schemas.ALGORITHM),
        )
    )
    return retry_load
