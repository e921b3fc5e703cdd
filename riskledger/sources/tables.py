"""Read and write Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from riskledger.errors import InputError, OutputError
from riskledger.session import run_concurrently
from riskledger.sources import filesystem
from riskledger.sources.schemas import SOURCE_COLUMNS, TABLE_COLUMNS, build_cast_exprs

# Parquet options for large tables. Version 2 delta-encodes increasing integers such as ``seq``.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.writer.version": "PARQUET_2_0",
}


class Sources(NamedTuple):
    """The four tables that a ledger is built from."""

    master: DataFrame
    changes: DataFrame
    vouchers: DataFrame
    payments: DataFrame


def table_path(data_dir: str, name: str) -> str:
    return filesystem.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or folder) and cast it to its declared schema."""
    path = table_path(data_dir, name)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        raise InputError(
            f"Cannot read table {name} at {path}: {error.getCondition()}"
        ) from error
    require_columns(path, df.columns, TABLE_COLUMNS[name])
    return df.selectExpr(*build_cast_exprs(TABLE_COLUMNS[name]))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return run_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), names
    )


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    return Sources(*read_tables(spark, data_dir, *SOURCE_COLUMNS))


def write_table(
    df: DataFrame, path: str, options: Mapping[str, int | str] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to a new or empty folder, then read it back and return it."""
    if filesystem.list_entry_names(df.sparkSession, path):
        raise OutputError(f"{path} is not empty")
    df.write.options(**options or {}).parquet(path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def require_columns(
    source: str, actual: Iterable[str], required: Iterable[str]
) -> None:
    missing = sorted(set(required) - set(actual))
    if missing:
        raise InputError(f"{source} lacks the required columns: {', '.join(missing)}")
