"""Archive staging rows that are fully loaded into the vault, so that later loads no longer scan them.

A single write splits a staging table into archived and remaining rows. An interruption therefore leaves both outputs or
neither, and no row can be lost or duplicated between them. The input and the vault are never modified.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.keys import digest_sql
from topicloom.operators.facts import ROUTES, Route, fact_key, build_variant_exprs
from topicloom.operators.skew import salted_join_with_counts, salted_join
from topicloom.plans.vault_merge import get_link_facts
from topicloom.session import checkpoint_and_clean_shuffles, run_concurrently
from topicloom.sources.folders import Folder, materialize_with_size_stats
from topicloom.sources.vault import Vault

_COUNTS_SCHEMA = "provenance string, staged_day date, archived_rows bigint, partly_loaded_rows bigint, unloaded_rows bigint"


@dataclass(frozen=True)
class StagingArchive:
    """An idempotent archive run with its own ``folder``. A rerun writes only the missing outputs."""

    folder: Folder

    def run(self, staging_tables: Mapping[str, DataFrame], vault: Vault) -> DataFrame:
        """Split the staging tables, keyed by name, then persist and return counts per provenance and ``staged_day``.

        A row is archived if the vault contains all its facts, using exact, null-safe string comparison. The counts
        are computed from the written files: ``archived_rows``, ``partly_loaded_rows`` and ``unloaded_rows``.
        """
        routes = [route for route in ROUTES if route.staging.name in staging_tables]
        if pending_routes := [
            route for route in routes if self._divided(route).current() is None
        ]:
            loaded_keys = checkpoint_and_clean_shuffles(
                get_link_facts(vault).select("fact_key").distinct()
            )
            writes = (
                partial(
                    self._divide, staging_tables[route.staging.name], route, loaded_keys
                )
                for route in pending_routes
            )
            run_concurrently(self.folder.spark, *writes)
        (self.folder / "counts").publish_once(
            reduce(DataFrame.union, map(self._count, routes))
        )
        return (self.folder / "counts").read(_COUNTS_SCHEMA)

    def archived(self, route: Route) -> DataFrame:
        """Return a staging table's archived rows, preserving all columns and duplicates."""
        return self._read(route).filter("place = 'archive'").drop("place", "held_facts")

    def remaining(self, route: Route) -> DataFrame:
        """Return the staging rows that were not archived."""
        return self._read(route).filter("place = 'staging'").drop("place", "held_facts")

    def _divide(self, staged: DataFrame, route: Route, loaded_keys: DataFrame) -> None:
        """Write a staging table partitioned into archived and remaining rows.

        Only hash keys are joined to the vault, once per distinct row. Full rows are then joined to just the key arrays
        that have a loaded fact.
        """
        keyed = staged.withColumn("fact_keys", _build_fact_keys(staged, route))
        facts = checkpoint_and_clean_shuffles(
            keyed.groupBy("fact_keys").count()
        ).withColumn("fact_key", F.explode("fact_keys"))
        matched = salted_join(
            facts, loaded_keys, "fact_key", "left_semi", ["fact_keys"]
        )
        match_counts = materialize_with_size_stats(
            matched.groupBy("fact_keys", "count").agg(F.count("*").alias("held_facts"))
        )
        joined = salted_join_with_counts(
            keyed.withColumn("task", F.spark_partition_id()),
            match_counts,
            "fact_keys",
            "left",
            ["task"],
        )
        partition_expr = (
            f"if(held_facts = {len(route.variants)}, 'archive', 'staging') AS place"
        )
        output = joined.selectExpr(
            *staged.columns, "ifnull(held_facts, 0) AS held_facts", partition_expr
        )
        self._schema(route).publish_records([{"ddl": output.schema.toDDL()}])
        self._divided(route).publish(output, partition_by="place")

    def _count(self, route: Route) -> DataFrame:
        return (
            self._read(route)
            .groupBy(
                F.lit(route.provenance).alias("provenance"),
                F.col("created_at").alias("staged_day"),
            )
            .agg(
                F.expr("count_if(place = 'archive') AS archived_rows"),
                F.expr(
                    "count_if(place = 'staging' AND held_facts > 0) AS partly_loaded_rows"
                ),
                F.expr("count_if(held_facts = 0) AS unloaded_rows"),
            )
        )

    def _read(self, route: Route) -> DataFrame:
        return self._divided(route).read(self._schema(route).records()[0]["ddl"])

    def _divided(self, route: Route) -> Folder:
        return self.folder / route.staging.name

    def _schema(self, route: Route) -> Folder:
        """Return the schema folder. The schema is stored separately because an empty table has no files to infer it from."""
        return self.folder / "schemas" / route.staging.name


def _build_fact_keys(staged: DataFrame, route: Route) -> Column:
    provenance = f"'{route.provenance}'"
    variants = build_variant_exprs(staged, route)
    return F.array(
        *(
            fact_key(
                provenance,
                digest_sql(content),
                content_type,
                "model_name",
                labels,
                scores,
            )
            for content, content_type, labels, scores in variants
        )
    )
