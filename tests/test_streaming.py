"""Test that streams match batch results regardless of arrival order and recover on restart."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from riskledger.errors import InputError
from riskledger.plans.features import build_scoring_features
from riskledger.queries import streams_sql
from riskledger.sources.schemas import (
    CHANGES,
    HISTORY,
    MASTER,
    PAST_SCORES,
    PAYMENTS,
    VOUCHERS,
)
from riskledger.sources.store import IncrementalTables
from riskledger.sources.tables import read_table, read_tables
from riskledger.streaming.alerts import RiskAlerts
from riskledger.streaming.arrivals import (
    process_available,
    build_stream_writer,
    read_stream,
)
from riskledger.streaming.branch_totals import BranchDailyTotals
from riskledger.streaming.client_state import ClientState
from riskledger.streaming.ledger import TransactionLedger
from tests import portfolios
from tests.support import make_arrow_table, assert_matches_sql, stop_before_commit

N_PARTS = 3


def deliver_part(source_dir: Path, table: str, part: int) -> None:
    """Write every third row of a table to the source directory, so each part spans all dates."""
    table_dir = source_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    rows = portfolios.awkward()[table][part::N_PARTS]
    pq.write_table(make_arrow_table(table, rows), table_dir / f"{part}.parquet")


def run_with_failure_and_restart(
    spark, tmp_path: Path, table: str, sink_factory: Callable[[str], IncrementalTables]
):
    """Process three micro-batches, injecting one failure between a batch's write and commit."""
    source_dir = tmp_path / "inbox"
    store_dir = str(tmp_path / "store")

    def run_stream() -> IncrementalTables:
        sink = sink_factory(store_dir)
        process_available(
            build_stream_writer(
                read_stream(spark, str(source_dir), table, files_per_batch=1), sink
            )
        )
        return sink

    deliver_part(source_dir, table, 0)
    run_stream()
    deliver_part(source_dir, table, 1)
    with stop_before_commit():
        run_stream()
    deliver_part(source_dir, table, 2)
    sink = run_stream()
    assert sink.store.commits.tags() == {
        f"batch-{batch_id}" for batch_id in range(N_PARTS)
    }
    return sink


@pytest.fixture
def master(spark, awkward_dir) -> DataFrame:
    return read_table(spark, awkward_dir, MASTER)


def test_branch_totals_are_idempotent_on_batch_replay(
    spark, awkward_dir, master, tmp_path
):
    totals = run_with_failure_and_restart(
        spark, tmp_path, PAYMENTS, lambda path: BranchDailyTotals(master, path)
    )
    totals.apply(read_table(spark, awkward_dir, PAYMENTS), "batch-2")
    assert_matches_sql(
        totals.read(), awkward_dir, streams_sql.STREAM_BRANCH_DAILY_TOTALS
    )


def test_late_changes_do_not_overwrite_newer_state(
    spark, awkward_dir, master, tmp_path
):
    state = run_with_failure_and_restart(
        spark, tmp_path, CHANGES, lambda path: ClientState(master, path)
    )
    assert_matches_sql(state.read(), awkward_dir, streams_sql.STREAM_CLIENT_STATE)


def test_late_scores_add_and_retract_alerts(spark, awkward_dir, tmp_path):
    alerts = run_with_failure_and_restart(
        spark, tmp_path, PAST_SCORES, lambda path: RiskAlerts(spark, path)
    )
    assert_matches_sql(alerts.read(), awkward_dir, streams_sql.STREAM_RISK_ALERTS)
    changelog_df = spark.read.parquet(str(tmp_path / "store" / "alerts"))
    assert not changelog_df.filter("action = 'deleted'").isEmpty()


def test_ledger_stream_resumes_after_failure(spark, awkward_dir, tmp_path):
    source_dir = tmp_path / "inbox"
    store_dir = str(tmp_path / "store")
    master_df, changes_df = read_tables(spark, awkward_dir, MASTER, CHANGES)

    def run_stream(part: int) -> TransactionLedger:
        deliver_part(source_dir, VOUCHERS, part)
        deliver_part(source_dir, PAYMENTS, part)
        ledger = TransactionLedger(master_df, changes_df, store_dir)
        streams = (
            read_stream(spark, str(source_dir), table) for table in (VOUCHERS, PAYMENTS)
        )
        process_available(build_stream_writer(ledger.events(*streams), ledger))
        return ledger

    run_stream(2)
    with stop_before_commit():
        run_stream(0)
    assert_matches_sql(
        run_stream(1).read(), awkward_dir, streams_sql.STREAM_EVENT_LEDGER
    )


def test_read_stream_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(InputError, match=PAYMENTS):
        read_stream(spark, str(tmp_path), PAYMENTS)
