"""Tests that incremental loads and subsequent reads avoid redundant scans."""

from __future__ import annotations

from collections import Counter
from unittest import mock

import pytest

from riskledger.jobs.ledger import LedgerStore
from riskledger.operators.joins import ROW_COUNT_COLUMN, lookup, salted_lookup
from riskledger.sources.schemas import CHANGES, MASTER, PAYMENTS
from riskledger.sources.store import BUCKETS_SETTING, Store
from riskledger.sources.tables import read_sources
from tests.support import (
    assert_same_rows,
    collect_rows,
    make_sources,
    spark_settings,
    task_metrics,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

INITIAL_LOAD = {
    MASTER: [(c, c, "2024-01-01", "ACTIVO", 700, "N") for c in range(20)],
    PAYMENTS: [(n, n % 20, "2024-01-05", "P", 1) for n in range(40)],
}


@pytest.fixture
def ledger(spark, tmp_path):
    with spark_settings(spark, {BUCKETS_SETTING: "2"}):
        store = LedgerStore(spark, str(tmp_path / "store"))
        store.apply(make_sources(spark, INITIAL_LOAD))
        yield store


def test_new_events_are_scanned_five_times_on_load_and_once_on_read(
    spark, ledger, tmp_path
):
    n_new = 20_000
    batch = {
        CHANGES: [(1, 3, "2024-01-02", 700, 700, "", "", "GESTORIA")],
        PAYMENTS: [(100 + n, n % 20, "2024-01-06", "P", 1) for n in range(n_new)],
    }
    sources = read_sources(spark, write_tables(tmp_path, batch))
    with (
        mock.patch.object(
            Store, "vicinity", autospec=True, side_effect=Store.vicinity
        ) as spy,
        task_metrics(spark, tmp_path / "load") as load_tasks,
    ):
        ledger.apply(sources)
    with task_metrics(spark, tmp_path / "read") as read_tasks:
        action_counts = Counter(ledger.read().toArrow()["action"].to_pylist())
    assert action_counts == {"inserted": n_new, "updated": 2, "unchanged": 38}
    assert sum(task.rows_read for task in load_tasks) < 5.5 * n_new
    assert sum(task.rows_read for task in read_tasks) < 1.5 * n_new
    # One call each for clients in the batch, stale clients and clients with events to reprocess.
    assert spy.call_count == 3


@pytest.mark.parametrize(
    ("payments", "inserted"),
    [
        ([], []),
        ([(50, None, "2024-01-06", "P", 1), (51, 1, None, "P", 1)], []),
        ([(39, 19, "2024-01-05", "P", 1), (50, 1, "2024-01-06", None, None)], [50]),
        ([(50, 1, "2024-01-06", "P", 1)] * 2, [50]),
        ([(None, 1, "2024-01-06", "P", 1)] * 2, [None]),
    ],
    ids=["empty", "nulls", "stored", "repeated", "unnumbered"],
)
def test_load_deduplicates_and_skips_invalid_rows(spark, ledger, payments, inserted):
    ledger.apply(make_sources(spark, {PAYMENTS: payments}))
    expected = [(n, "unchanged") for n in range(40)] + [
        (n, "inserted") for n in inserted
    ]
    assert_same_rows(ledger.read().select("seq", "action"), expected)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_lookup_balances_hot_key_using_precomputed_counts(spark, hot_key):
    df = spark.range(60_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id % 5000) AS k"
    )
    counts_df = df.groupBy("k").count().withColumnRenamed("count", ROW_COUNT_COLUMN)
    dimension = spark.range(4000).selectExpr("id AS k", "-id AS v")
    salted_df = salted_lookup(df, dimension, "k", spread_by="id", origin=counts_df)
    partition_sizes = Counter(
        row[0] for row in collect_rows(salted_df.selectExpr("spark_partition_id()"))
    )
    assert (
        len(partition_sizes) == 8 and max(partition_sizes.values()) < 1.5 * 60_000 / 8
    )
    assert_same_rows(salted_df, lookup(df, dimension, "k"))
