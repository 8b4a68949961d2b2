"""Helpers for comparing DataFrames with expected rows and DuckDB results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from datetime import datetime
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from topicloom.sources.folders import Folder


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet file in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def get_reference_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query's full result, or None if it has none."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def _order(value):
    if isinstance(value, (list, tuple)):
        return (1, [_order(item) for item in value])
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps as naive UTC datetimes."""
    result = result.select(list(columns)) if columns else result
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    )
    return sorted(zip(*values), key=_order)


def _alike(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_alike, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, tolerating float differences caused by summation order."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order)
    ):
        assert _alike(
            actual_row, expected_row
        ), f"found {actual_row!r:.600}\nexpected {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert result.columns == expected.column_names
    assert_rows_equal(rows_of(result), rows_of(expected))


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    sql_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in values], f"value {sql_type}")
    return [row[0] for row in df.select(column_fn(df["value"])).collect()]


def get_executed_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def record_plans(monkeypatch) -> list[str]:
    """Return a list that captures the physical plan of every write and checkpoint, which a job's final plan omits."""
    plans = []
    checkpoint = ClassicDataFrame.checkpoint
    publish = Folder.publish

    def capture_plan(df: DataFrame) -> DataFrame:
        plans.append(get_executed_plan(df))
        return df

    monkeypatch.setattr(
        ClassicDataFrame, "checkpoint", lambda df: checkpoint(capture_plan(df))
    )
    monkeypatch.setattr(
        Folder,
        "publish",
        lambda folder, df, *args, **kwargs: publish(
            folder, capture_plan(df), *args, **kwargs
        ),
    )
    return plans
