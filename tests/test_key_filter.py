"""Tests that key filters limit the scans and shuffles of small loads, regardless of table size."""

from __future__ import annotations

from datetime import date

import pytest

from riskledger.jobs.ledger import LedgerStore
from riskledger.operators import key_filter as filters
from riskledger.operators.key_filter import build_key_filter
from riskledger.plans.ledger import build_ledger
from riskledger.session import create_small_dataframe
from riskledger.sources.schemas import CHANGES, MASTER, PAYMENTS
from riskledger.sources.store import BUCKETS_SETTING, Store, Table
from tests.support import assert_same_rows, make_sources, spark_settings, task_metrics

N_CLIENTS, N_PAYMENTS = 10_000, 8


@pytest.mark.parametrize(
    ("kind", "wanted", "others"),
    [
        ("bigint", [-(2**63), 2**40, 7, 7, None], [8]),
        ("string", ["it's", "a\\b", ""], ["x", None]),
        ("date", [date(2024, 2, 29)], [date(2024, 3, 1), None]),
        ("int", [], [1, None]),
    ],
)
def test_filter_is_exact_for_small_key_set(spark, kind, wanted, others):
    def make_keys_df(values):
        return create_small_dataframe(
            spark, [(value,) for value in values], f"k {kind}"
        )

    filtered_df = make_keys_df(wanted + others).filter(
        build_key_filter(make_keys_df(wanted), "k", kind)
    )
    assert_same_rows(filtered_df, make_keys_df(wanted))


def test_large_key_set_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("nullif(id, 0) AS k")
    keys_df = df.filter("k IS NULL OR k % 20 = 0")
    filtered_df = df.filter(
        build_key_filter(keys_df.selectExpr("int(k) AS k"), "k", "bigint")
    )
    assert keys_df.exceptAll(filtered_df).count() == 0
    assert filtered_df.count() < 10_000 + 0.01 * 190_000


def test_sparse_key_scan_skips_non_matching_parquet_pages(spark, tmp_path):
    store = Store(
        spark, str(tmp_path / "store"), {"log": Table({"k": "bigint"}, by="k")}
    )
    with spark_settings(spark, {BUCKETS_SETTING: "1"}):
        store.commit(
            "first", {"log": spark.range(1_000_000).selectExpr("id DIV 10 AS k")}
        )
    with task_metrics(spark, tmp_path / "events") as tasks:
        assert (
            store.read("log", near=spark.range(0, 100_000, 5000).toDF("k")).count()
            == 200
        )
    assert sum(task.rows_read for task in tasks) < 100_000


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("max_listed", [1000, 10])
def test_sparse_incremental_load_shuffles_only_affected_clients(
    spark, tmp_path, monkeypatch, max_listed
):
    monkeypatch.setattr(filters, "MAX_LISTED_KEYS", max_listed)
    payments = [
        (n, n % N_CLIENTS, "2024-01-05", "P", 1) for n in range(N_CLIENTS * N_PAYMENTS)
    ]
    master = [(c, c, "2024-01-01", "ACTIVO", 700, "N") for c in range(N_CLIENTS)]
    late_changes = [
        (c, c, "2024-01-04", 700, 900, "", "", "GESTORIA")
        for c in range(0, N_CLIENTS, 100)
    ]
    ledger = LedgerStore(spark, str(tmp_path / "store"))
    ledger.apply(make_sources(spark, {MASTER: master, PAYMENTS: payments[:50_000]}))
    ledger.apply(make_sources(spark, {PAYMENTS: payments[50_000:]}))

    with task_metrics(spark, tmp_path / "events") as tasks:
        ledger.apply(make_sources(spark, {CHANGES: late_changes}))
    n_affected_rows = len(late_changes) * (N_PAYMENTS + 1)
    for stage in {task.stage for task in tasks}:
        assert (
            sum(task.rows_shuffled for task in tasks if task.stage == stage)
            <= 2 * n_affected_rows
        )
    expected = build_ledger(
        make_sources(spark, {MASTER: master, CHANGES: late_changes, PAYMENTS: payments})
    )
    assert_same_rows(ledger.read().drop("action"), expected)
