"""Helpers for running array code on executors and materializing intermediate results."""

from __future__ import annotations

import weakref
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskledger.llm.arrays import RaggedArray, chunk_slices
from riskledger.session import (
    bind_to_session,
    create_isolated_session,
    create_scratch_dir,
    distribute_library,
)
from riskledger.sources import filesystem

Batches = Iterator[pa.RecordBatch]

DOC_ID = "CAST(doc_id AS bigint) AS doc_id"
TEXT = "coalesce(CAST(text AS string), '')"
# For code that decodes the text: invalid UTF-8 bytes become replacement characters.
VALID_TEXT = f"make_valid_utf8({TEXT})"

# Spark config for ``stored`` when rows are large or the Python workers are memory-intensive.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "parquet.block.size": str(1 << 24),
    "parquet.block.row.count.limit": "512",
}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_materialized_paths: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Distribute this library to the executors and apply ``func`` with ``mapInArrow``."""
    distribute_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_batch(**columns: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(columns)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Split batches so that each holds at most ``max_bytes`` of ``column``, or a single row."""
    for batch in batches:
        for chunk in chunk_slices(
            RaggedArray.of_bytes(batch[column]).bounds, max_bytes
        ):
            yield batch[chunk]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries. Intended for rows that each hold a large payload."""
    for batch in batches:
        yield from batch.to_pylist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame, conf: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in shared scratch space and return a DataFrame that reads it.

    Executor loss cannot change the result or trigger recomputation, and Spark has its actual size
    when choosing a join strategy. Upstream shuffle files are deleted immediately, and the Parquet
    files on ``release``. The Spark ``conf`` overrides apply only to this write.
    """
    spark = df.sparkSession
    path = create_scratch_dir(spark)
    isolated_session = create_isolated_session(
        spark, {**_SHUFFLE_CLEANUP_CONF, **(conf or {})}
    )
    bind_to_session(df, isolated_session).write.parquet(path, mode="append")
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete ``stored`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            filesystem.remove_temporary_folder(df.sparkSession, path)
