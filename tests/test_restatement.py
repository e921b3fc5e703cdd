"""Check that incremental loads restate only the affected events and can be previewed."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from riskledger.jobs.ledger import LedgerStore
from riskledger.plans.accounts import build_accounts
from riskledger.plans.ledger import build_ledger
from riskledger.plans.restatement import find_stale_periods
from riskledger.sources.schemas import CHANGES, MASTER, PAYMENTS
from riskledger.sources.store import BUCKETS_SETTING
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_sources,
    spark_settings,
    task_metrics,
)


@pytest.fixture
def ledger(spark, tmp_path):
    with spark_settings(spark, {BUCKETS_SETTING: "2"}):
        yield LedgerStore(spark, str(tmp_path / "store"))


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


def make_account(seq, client, enrolled=0, limit=700, branch="N"):
    return seq, client, str(day(enrolled)), "ACTIVO", limit, branch


def change(seq, client, day_offset, old_limit, new_limit, status="ACTIVO"):
    return seq, client, str(day(day_offset)), old_limit, new_limit, "", "", status


def make_payment(seq, client, day_offset):
    return seq, client, str(day(day_offset)), "P", 1


def assert_equals_rebuild(spark, ledger, *loads):
    """Assert that the ledger matches a full rebuild from the deduplicated rows of all loads."""
    tables = {
        name: [*{row for load in loads for row in load.get(name, [])}]
        for name in loads[0]
    }
    assert_same_rows(
        ledger.read().drop("action"), build_ledger(make_sources(spark, tables))
    )


def test_finds_stale_period_for_each_change_type(spark):
    master = [make_account(100 + c, c) for c in range(1, 11)]
    log = [change(100 + c, c, 10, 700, 800) for c in range(1, 10)]
    log += [change(200 + c, c, 30, 800, 900) for c in range(1, 10)]
    new_master = [
        make_account(300, 1, enrolled=2),
        make_account(1, 2, branch=None),
        make_account(301, 3),
    ]
    new_master += [make_account(302, 11), make_account(303, None)]
    new_log = [
        change(300, 4, 40, 900, 900, "GESTORIA"),
        change(301, 5, 40, 900, 950),
        change(302, 6, 20, 800, None),
        change(303, 7, 30, 800, 850),
        change(304, 8, 40, 900, 900),
        change(1, 9, 50, 100, 900),
        change(305, 10, 20, 600, 650),
    ]
    before, after = (
        build_accounts(
            make_dataframe(spark, MASTER, accounts),
            make_dataframe(spark, CHANGES, changes),
        )
        for accounts, changes in ((master, log), (master + new_master, log + new_log))
    )
    expected = [
        (1, "enrolment", None, None),
        (2, "branch", None, None),
        (4, "label", None, None),
        (5, "limit", day(40), None),
        (6, "limit", day(20), day(30)),
        (9, "limit", None, day(10)),
        (10, "limit", None, None),
        (11, "new_account", None, None),
    ]
    assert_same_rows(find_stale_periods(before, after), expected)


def test_random_late_limit_changes_match_full_rebuild(spark, ledger):
    rng = random.Random(3)
    clients = range(300)
    limits = [None, 700, 700, 800, 900]
    changes = [
        change(
            seq, rng.choice(clients), rng.randrange(-2, 12), *rng.choices(limits, k=2)
        )
        for seq in rng.sample(range(900), 900)
    ]
    initial = {
        MASTER: [make_account(c, c, limit=rng.choice(limits)) for c in clients],
        CHANGES: changes[:500],
        PAYMENTS: [make_payment(12 * c + d, c, d) for c in clients for d in range(12)],
    }
    for load in (initial, late := {CHANGES: changes[450:]}):
        ledger.apply(make_sources(spark, load))
    assert_equals_rebuild(spark, ledger, initial, late)


@pytest.mark.usefixtures("many_partitions")
def test_recent_limit_change_avoids_shuffling_full_client_history(
    spark, ledger, tmp_path
):
    n_days, per_day = 300, 100
    initial = {
        MASTER: [make_account(1, 1)],
        CHANGES: [change(1, 1, 5, 700, 800)],
        PAYMENTS: [make_payment(n, 1, n % n_days) for n in range(n_days * per_day)],
    }
    late = {
        CHANGES: [change(2, 1, n_days - 2, 800, 900)],
        PAYMENTS: [make_payment(10**6, 1, 3)],
    }
    ledger.apply(make_sources(spark, initial))
    with task_metrics(spark, tmp_path / "events") as tasks:
        ledger.apply(make_sources(spark, late))
    for stage in {task.stage for task in tasks}:
        assert (
            sum(task.rows_shuffled for task in tasks if task.stage == stage)
            <= 3 * per_day
        )
    assert_equals_rebuild(spark, ledger, initial, late)


def test_preview_counts_changes_without_writing(spark, ledger, tmp_path):
    initial = {
        MASTER: [make_account(c, c) for c in (1, 2, 3, 4)],
        PAYMENTS: [
            make_payment(100 * c + d, c, d) for c in (1, 2, 3, 4, 5) for d in (5, 15)
        ],
    }
    late = {
        MASTER: [
            make_account(8, 1, enrolled=10),
            make_account(9, 5),
            make_account(10, 4),
        ],
        CHANGES: [change(1, 2, 10, 700, 800), change(2, 3, 20, 700, 800)],
        PAYMENTS: [
            make_payment(900, 3, 1),
            make_payment(405, 4, 5),
            make_payment(901, None, 1),
        ],
    }
    ledger.apply(make_sources(spark, initial))
    files_before = set(tmp_path.rglob("*"))
    expected = [
        (1, "enrolment", 0, 1, 1),
        (2, "limit", 1, 1, 0),
        (3, "new_events", 2, 0, 0),
        (5, "new_account", 2, 0, 0),
    ]
    assert_same_rows(ledger.preview(make_sources(spark, late)), expected)
    assert set(tmp_path.rglob("*")) == files_before


@pytest.mark.usefixtures("many_partitions")
def test_new_events_are_shuffled_once_and_deduplicated(spark, ledger, tmp_path):
    initial = {
        MASTER: [make_account(1, 1)],
        PAYMENTS: [make_payment(n, 1, 3) for n in range(10)],
    }
    late = {PAYMENTS: [make_payment(n, 1, 3) for n in (9, 63, *range(10, 5000))]}
    ledger.apply(make_sources(spark, initial))
    with task_metrics(spark, tmp_path / "events") as tasks:
        ledger.apply(make_sources(spark, late))
        actions = ledger.read().toArrow()["action"].to_pylist()
    assert sum(task.rows_shuffled for task in tasks) < 1.5 * 5000
    assert (actions.count("unchanged"), actions.count("inserted")) == (10, 4990)
    assert_equals_rebuild(spark, ledger, initial, late)
