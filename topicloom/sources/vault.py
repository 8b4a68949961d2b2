"""Readers for the Data Vault tables used by reports and maintenance jobs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from topicloom import schemas
from topicloom.sources.tables import conform_to_schema, read_table
from topicloom.sources.warehouse import Warehouse

LINK_ID = schemas.LINKS.key

# Must match the field order of ``Vault``.
EXPORTED_TABLES = (
    schemas.LINKS,
    schemas.CONTENTS,
    schemas.CLASSIFICATIONS,
    schemas.LINK_ALGORITHMS,
    schemas.ALGORITHMS,
)


class Vault(NamedTuple):
    """The links, their three satellites and the model registry.

    Hubs contain only keys and are written before the link satellites, so readers skip them to save two joins.
    """

    links: DataFrame
    contents: DataFrame
    classifications: DataFrame
    link_algorithms: DataFrame
    algorithms: DataFrame


def read_exported_vault(spark: SparkSession, data_dir: str) -> Vault:
    """Read a vault from its five exported Parquet tables in ``data_dir``."""
    return Vault(*(read_table(spark, data_dir, table) for table in EXPORTED_TABLES))


def read_vault(warehouse: Warehouse, load_ids: Sequence[str] | None = None) -> Vault:
    """Read all or selected vault loads, unioning both link satellites and including any stored text digests."""

    def read_loads(table: schemas.Table) -> DataFrame:
        df = warehouse.read(table)
        return df if load_ids is None else df.filter(df["load_id"].isin(list(load_ids)))

    scored_df, general_df = (
        read_loads(table).withColumnRenamed(table.key, schemas.LINK_ALGORITHMS.key)
        for table in (schemas.SAT_SCORED_LINK, schemas.SAT_GENERAL_LINK)
    )
    return Vault(
        conform_to_schema(read_loads(schemas.LINK), schemas.LINKS),
        conform_to_schema(
            read_loads(schemas.SAT_CONTENT),
            schemas.SAT_CONTENT if warehouse.has_text_keys else schemas.CONTENTS,
        ),
        conform_to_schema(
            read_loads(schemas.SAT_CLASSIFICATION), schemas.CLASSIFICATIONS
        ),
        conform_to_schema(
            scored_df.unionByName(general_df, allowMissingColumns=True),
            schemas.LINK_ALGORITHMS,
        ),
        warehouse.read(schemas.ALGORITHM),
    )
