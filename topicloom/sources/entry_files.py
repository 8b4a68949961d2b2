"""Ingest entries from JSON Lines files into a landing table partitioned by day."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.dates import utc_date
from topicloom.functions.lists import is_json_value
from topicloom.schemas import ENTRIES
from topicloom.sources.folders import Folder
from topicloom.streaming.runner import await_all

_CORRUPT_RECORD_COLUMN = "_damaged"
_UNTYPED_COLUMN = "_untyped"
_JSON_TYPES = {
    "bigint": ("BIGINT",),
    "string": ("STRING",),
    "timestamp": ("STRING",),
    "array<string>": ("ARRAY<STRING>", "ARRAY<VOID>"),
}


def parse_entry_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line`` into the entry columns and add a rejection ``reason``, which is null for valid entries."""
    entry = F.from_json(
        "line",
        f"{ENTRIES.ddl}, {_CORRUPT_RECORD_COLUMN} string",
        {
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
            "allowSingleQuotes": "false",
        },
    )
    # The generator blocks predicate pushdown, so downstream filters don't reparse each line.
    parsed_df = lines_df.select(
        "*",
        F.inline(F.array(entry.withField(_UNTYPED_COLUMN, F.try_parse_json("line")))),
    )
    # from_json ignores trailing content and coerces values to strings or timestamps, so validate both separately.
    type_mismatches = (
        ~F.schema_of_variant(
            F.try_variant_get(_UNTYPED_COLUMN, f"$.{name}", "variant")
        ).isin("VOID", *_JSON_TYPES[sql_type])
        for name, sql_type in ENTRIES.columns.items()
    )
    reason = (
        F.when(F.isnotnull(_CORRUPT_RECORD_COLUMN), "malformed")
        .when(
            ~is_json_value(F.col("line")) | F.isnull(_UNTYPED_COLUMN), "not one object"
        )
        .when(reduce(or_, type_mismatches), "wrong type")
        .when(F.isnull("entry_id"), "missing entry_id")
    )
    return parsed_df.withColumn("reason", reason).drop(
        _CORRUPT_RECORD_COLUMN, _UNTYPED_COLUMN
    )


@dataclass(frozen=True)
class EntryLanding:
    """A landing zone with an ``entries`` table partitioned by ``created_day`` and a ``quarantine`` for invalid lines."""

    folder: Folder

    def ingest(self, input_dir: str) -> None:
        """Incrementally ingest new files from ``input_dir``, writing each line exactly once.

        Spark's file stream source tracks processed files, so they are not reopened.
        """
        lines_df = self.folder.spark.readStream.text(input_dir).selectExpr(
            "value AS line", "_metadata.file_path AS file"
        )
        parsed_df = parse_entry_lines(lines_df)
        # Rebalance by day to avoid small files and split oversized partitions.
        valid_df = (
            parsed_df.filter("reason IS NULL")
            .select(*ENTRIES.columns, utc_date("created_at").alias("created_day"))
            .hint("rebalance", "created_day")
        )
        invalid_df = parsed_df.filter("reason IS NOT NULL").select(
            "file", "line", "reason"
        )
        writers = {
            "entries": valid_df.writeStream.partitionBy("created_day"),
            "quarantine": invalid_df.writeStream,
        }
        await_all(
            writer.trigger(availableNow=True).start(
                (self.folder / name).path,
                "parquet",
                checkpointLocation=(self.folder / "checkpoints" / name).path,
            )
            for name, writer in writers.items()
        )

    def entries(self) -> DataFrame:
        return self._read("entries", f"{ENTRIES.ddl}, created_day date")

    def quarantined(self) -> DataFrame:
        return self._read("quarantine", "file string, line string, reason string")

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.folder.spark.read.schema(schema).parquet((self.folder / name).path)
