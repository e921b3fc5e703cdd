"""Shared test helpers for building small tables, running DuckDB queries and comparing results."""

from __future__ import annotations

import csv
import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from riskledger.config import MONEY_TYPE
from riskledger.sources import filesystem
from riskledger.sources.schemas import SOURCE_COLUMNS, TABLE_COLUMNS
from riskledger.sources.tables import Sources

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    MONEY_TYPE: pa.decimal128(18, 2),
}


def make_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Money values may be ints or strings."""
    columns = {}
    for i, (column, data_type) in enumerate(TABLE_COLUMNS[table_name].items()):
        values = [row[i] for row in rows]
        if data_type == MONEY_TYPE:
            values = [None if value is None else Decimal(value) for value in values]
        columns[column] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_sources(spark: SparkSession, tables: Mapping[str, Sequence[tuple]]) -> Sources:
    return Sources(
        *(make_dataframe(spark, name, tables.get(name, [])) for name in SOURCE_COLUMNS)
    )


def write_csv_sources(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write the four sources as CSV files in ``seq`` order, with their columns reversed."""
    for name, columns in SOURCE_COLUMNS.items():
        with open(folder / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            records = [list(columns), *(row[1:] for row in sorted(tables[name]))]
            csv.writer(file).writerows(record[::-1] for record in records)
    return str(folder)


def read_csv_parts(folder: Path) -> list[dict[str, str]]:
    """Read records from the CSV part files in ``folder``, in filename order."""
    records = []
    for part in sorted(folder.glob("part-*")):
        with open(part, newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables to ``folder`` as Parquet; any missing from ``tables`` are empty."""
    for name in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, (DataFrame, pa.Table))
        else list(expected)
    )
    # Sort by non-float columns first so floating-point error cannot reorder rows that have a key.
    sort_indices = sorted(
        range(actual_table.num_columns),
        key=lambda i: pa.types.is_floating(actual_table[i].type),
    )

    def sort_rows(rows: list[tuple]) -> list[tuple]:
        return sorted(
            rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
        )

    for left, right in zip(
        sort_rows(collect_rows(actual_table)), sort_rows(expected_rows)
    ):
        assert left == right or _rows_are_close(
            left, right
        ), f"found {left}, expected {right}"
    assert len(actual_table) == len(
        expected_rows
    ), f"found {len(actual_table)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    actual_table = actual.toArrow()
    actual_schema, expected_schema = (
        [(f.name, f.type) for f in table.schema] for table in (actual_table, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"found columns {actual_schema}, expected {expected_schema}"
    assert_same_rows(actual_table, expected)


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Task(NamedTuple):
    stage: int
    rows_read: int
    rows_written: int
    rows_shuffled: int
    bytes_shuffled: int
    peak_memory: int


@contextmanager
def task_metrics(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Capture metrics for the Spark tasks run inside the block.

    The yielded list is populated on exit from an event log written to ``folder``,
    which must not already exist.
    """
    folder.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    tasks = []
    settings = context.getConf().set("spark.eventLog.compress", "false")
    settings.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), settings
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield tasks
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "tasks").read_bytes().splitlines()):
        if metrics := event.get("Task Metrics"):
            shuffle_metrics = metrics["Shuffle Write Metrics"]
            tasks.append(
                Task(
                    event["Stage ID"],
                    metrics["Input Metrics"]["Records Read"],
                    metrics["Output Metrics"]["Records Written"],
                    shuffle_metrics["Shuffle Records Written"],
                    shuffle_metrics["Shuffle Bytes Written"],
                    metrics["Peak Execution Memory"],
                )
            )


@contextmanager
def stop_before_commit() -> Iterator[None]:
    """Inject a failure between the data write and the commit, and expect the block to raise."""
    write_file = filesystem.write_file

    def fail_on_commit_marker(spark: SparkSession, path: str, text: str = "") -> None:
        if "/_commits/" in path:
            raise OSError("made-up outage")
        write_file(spark, path, text)

    with (
        mock.patch.object(filesystem, "write_file", fail_on_commit_marker),
        pytest.raises((OSError, StreamingQueryException), match="made-up outage"),
    ):
        yield


def _rows_are_close(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
