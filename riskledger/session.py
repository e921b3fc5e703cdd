"""Utilities for Spark sessions, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskledger.errors import RiskLedgerError
from riskledger.sources import filesystem

T = TypeVar("T")
R = TypeVar("R")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 12

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark reports average block sizes, which would hide client key skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Parquet skips pages for IN filters with up to this many keys; above it, only row groups.
    "spark.sql.parquet.pushdown.inFilterThreshold": "256",
    "spark.ui.enabled": "false",
}

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("riskledger")
        .config(map=merged_settings)
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RiskLedgerError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskledger-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage for the lifetime of the application."""
    scratch_dir = filesystem.join(
        get_shared_dir(spark), f"riskledger-{uuid.uuid4().hex}"
    )
    filesystem.make_temporary_folder(spark, scratch_dir)
    return scratch_dir


def distribute_library(spark: SparkSession) -> None:
    """Make the library importable on every executor, once per application."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).resolve().parent
    # A library imported from an archive came with --py-files, so the executors have it already.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = filesystem.join(create_scratch_dir(spark), f"{package_dir.name}.zip")
        filesystem.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(filesystem.qualify_path(spark, path))
    _contexts_with_library.add(spark.sparkContext)


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Copy the config into a new session and apply ``settings`` without affecting other jobs."""
    new_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind ``df`` to another session. The session that opened the files still sets their splits."""
    view_name = f"riskledger_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, preserving its partitioning and row order.

    Downstream steps read the checkpoint, so executor loss cannot change or recompute the result.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast join threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def estimate_num_partitions(df: DataFrame, bytes_per_partition: int) -> int:
    """Estimate a partition count from input file sizes, with at least one partition per core.

    Fall back to the session's shuffle partition count if ``df`` is not backed by files.
    """
    spark = df.sparkSession
    java_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaves = (java_leaves.apply(i) for i in range(java_leaves.size()))
    sizes = (
        leaf.stats().sizeInBytes()
        for leaf in leaves
        if leaf.nodeName() == "LogicalRelation"
    )
    total_bytes = sum(
        size for size in sizes if size < spark._jconf.defaultSizeInBytes()
    )
    if not total_bytes:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism, total_bytes // bytes_per_partition + 1
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(ddl)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = CONCURRENT_JOBS,
) -> list[R]:
    """Run one action per item concurrently in the caller's job group; return results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
