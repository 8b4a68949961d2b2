"""Readers that apply the declared schemas to input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.schemas import Table


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet`` without schema inference."""
    return spark.read.schema(table.ddl).parquet(f"{data_dir}/{table.file_name}")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving files from the folder ``<data_dir>/<name>.parquet``."""
    reader = spark.readStream.schema(table.ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir}/{table.file_name}", recursiveFileLookup=True)


def conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Select and cast a table's declared columns from any DataFrame, such as a JDBC or catalog table."""
    return rows.selectExpr(
        *(
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in table.columns.items()
        )
    )
