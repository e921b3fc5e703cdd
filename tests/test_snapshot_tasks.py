"""Test that per-task load in snapshot aggregation stays bounded as source data grows."""

from __future__ import annotations

from datetime import date
from itertools import product
from unittest import mock

import pytest

from riskledger.jobs.features import write_snapshots
from riskledger.plans import daily, features
from riskledger.plans.daily import build_source_active_days
from riskledger.sources.schemas import CHANGES, MASTER, PAYMENTS
from riskledger.sources.tables import read_sources
from tests.support import (
    assert_same_rows,
    make_sources,
    spark_settings,
    task_metrics,
    write_tables,
)

CUTOFFS = [date(2024, 3, 31), date(2024, 4, 30), date(2024, 5, 31)]


@pytest.fixture
def days(spark, tmp_path):
    """Yield active days, with the task size set to give two tasks per core for one cutoff."""
    tables = {
        MASTER: [(c, c, "2024-01-01", "ACTIVO", 700, "N") for c in range(50)],
        PAYMENTS: [(n, n % 50, "2024-03-31", "PAG", 1) for n in range(5000)],
    }
    sources = read_sources(spark, write_tables(tmp_path, tables))
    file_size = (tmp_path / f"{PAYMENTS}.parquet").stat().st_size
    bytes_per_task = file_size // (2 * spark.sparkContext.defaultParallelism)
    with mock.patch.object(features, "SNAPSHOT_BYTES_PER_TASK", bytes_per_task):
        yield build_source_active_days(sources)


def test_partition_count_scales_with_source_size(spark, days):
    snapshots_df = features.snapshots(days, CUTOFFS[:1])
    assert (
        snapshots_df.rdd.getNumPartitions() >= 2 * spark.sparkContext.defaultParallelism
    )
    assert_same_rows(
        snapshots_df.select("id_cliente", "pag_gpo_0"), [(c, 100.0) for c in range(50)]
    )


def test_partition_count_scales_with_cutoff_count(days):
    one_cutoff_partitions, three_cutoff_partitions = (
        features.snapshots(days, CUTOFFS[:n]).rdd.getNumPartitions() for n in (1, 3)
    )
    assert three_cutoff_partitions > 2.5 * one_cutoff_partitions


def test_peak_task_memory_stays_bounded_as_client_count_grows(spark, tmp_path):
    dates = [f"2024-03-{day:02}" for day in range(2, 32)]

    def write_portfolio(n_clients: int) -> int:
        payments = enumerate(product(range(n_clients), dates))
        tables = {
            MASTER: [
                (c, c, "2024-01-01", "ACTIVO", 700, "N") for c in range(n_clients)
            ],
            PAYMENTS: [(n, client, day, "PAG", 1) for n, (client, day) in payments],
        }
        source_dir = tmp_path / str(n_clients)
        source_dir.mkdir()
        write_tables(source_dir, tables)
        return (source_dir / f"{PAYMENTS}.parquet").stat().st_size

    def measure_peak_memory(n_clients: int) -> int:
        source_dir = tmp_path / str(n_clients)
        snapshots_df = features.snapshots(
            build_source_active_days(read_sources(spark, str(source_dir))), CUTOFFS[:1]
        )
        with task_metrics(spark, source_dir / "log") as tasks:
            actual = snapshots_df.toArrow().select(
                ["id_cliente", "pag_gpo_0", "limite_gpo_4"]
            )
        assert_same_rows(actual, [(c, 6.0, 700.0) for c in range(n_clients)])
        return max(task.peak_memory for task in tasks)

    bytes_per_task = write_portfolio(1500) // spark.sparkContext.defaultParallelism
    write_portfolio(9000)
    with (
        mock.patch.object(daily, "SOURCE_BYTES_PER_TASK", bytes_per_task),
        mock.patch.object(features, "SNAPSHOT_BYTES_PER_TASK", bytes_per_task),
        spark_settings(spark, {"spark.sql.shuffle.partitions": "2"}),
    ):
        assert measure_peak_memory(9000) < 1.5 * measure_peak_memory(1500)


@pytest.mark.parametrize("n_partitions", ["2", "200"])
def test_snapshots_shuffle_twice_and_exclude_days_after_last_cutoff(
    spark, tmp_path, n_partitions
):
    dates = [f"2024-{month:02}-{day:02}" for month in (3, 6) for day in range(1, 31)]
    payments = enumerate(product(range(100), dates))
    tables = {
        MASTER: [(c, c, "2024-01-01", "ACTIVO", 700, "N") for c in range(100)],
        PAYMENTS: [(n, client, day, "PAG", 1) for n, (client, day) in payments],
    }
    sources = read_sources(spark, write_tables(tmp_path, tables))
    settings = spark_settings(spark, {"spark.sql.shuffle.partitions": n_partitions})
    with settings, task_metrics(spark, tmp_path / "log") as tasks:
        snapshots_df = write_snapshots(
            sources, CUTOFFS[:1], str(tmp_path / "snapshots")
        )
    assert_same_rows(
        snapshots_df.select("id_cliente", "pag_gpo_0"), [(c, 5.0) for c in range(100)]
    )
    assert sum(task.rows_shuffled for task in tasks) < 2.5 * 100 * 30


def test_join_and_aggregation_partitions_scale_with_source_size(spark, tmp_path):
    tables = {PAYMENTS: [(n, n % 50, "2024-03-31", "PAG", 1) for n in range(5000)]}
    sources = read_sources(
        spark, write_tables(tmp_path, tables | {MASTER: [(1, 1, *[None] * 4)]})
    )
    bytes_per_task = (tmp_path / f"{PAYMENTS}.parquet").stat().st_size // 20
    with mock.patch.multiple(
        features,
        SOURCE_BYTES_PER_TASK=bytes_per_task,
        SNAPSHOT_BYTES_PER_TASK=bytes_per_task,
    ):
        assert (
            features.build_source_snapshots(sources, CUTOFFS).rdd.getNumPartitions()
            >= 20 + 3 * 20
        )


def test_source_snapshots_match_active_day_snapshots_for_dirty_and_post_cutoff_rows(
    spark,
):
    master_rows = [(c, c, "2024-01-01", "ACTIVO", 700, "N") for c in (1, 2, 3)]
    tables = {
        MASTER: [
            *master_rows,
            (4, 2, "2024-02-01", None, None, None),
            (5, None, *master_rows[0][2:]),
        ],
        CHANGES: [
            (1, 1, "2024-06-15", 500, 900, None, None, "GESTORIA"),
            (2, 2, "2024-05-31", 700, None, None, None, None),
        ],
        PAYMENTS: [
            *[(1, 1, "2024-05-31", "PAG", 1)] * 2,
            (2, 1, "2024-06-01", "PAG", 10),
            (3, 1, None, "PAG", 100),
            (4, None, "2024-05-31", "PAG", 1000),
            (5, 2, "2024-05-30", None, 1),
            (6, 2, "2024-05-29", "PAG", 3),
            (7, 2, "2024-05-31", "PAG", 4),
            (8, 3, "2024-06-01", "PAG", 1),
        ],
    }
    sources = make_sources(spark, tables)
    actual_df = features.build_source_snapshots(sources, CUTOFFS)
    assert_same_rows(
        actual_df, features.snapshots(build_source_active_days(sources), CUTOFFS)
    )
    latest_features_df = actual_df.select(
        "id_cliente", "pag_gpo_0", "limite_gpo_0", "defaulted"
    )
    assert_same_rows(latest_features_df, [(1, 2.0, 500.0, 1), (2, 3.0, 700.0, 0)])
    assert features.build_source_snapshots(make_sources(spark, {}), CUTOFFS).isEmpty()
