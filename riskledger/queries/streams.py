"""Queries that run each streaming job until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.jobs.training import train_with_setting
from riskledger.session import create_scratch_dir
from riskledger.sources.schemas import (
    CHANGES,
    HISTORY,
    MASTER,
    PAST_SCORES,
    PAYMENTS,
    VOUCHERS,
)
from riskledger.sources.tables import read_table, read_tables
from riskledger.streaming.alerts import RiskAlerts
from riskledger.streaming.arrivals import (
    process_available,
    build_stream_writer,
    read_stream,
)
from riskledger.streaming.branch_totals import BranchDailyTotals
from riskledger.streaming.client_scores import ClientScores
from riskledger.streaming.client_state import ClientState
from riskledger.streaming.ledger import TransactionLedger


def stream_event_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming vouchers and payments to a ledger, enriched with limit, label and branch."""
    master_df, changes_df = read_tables(spark, data_dir, MASTER, CHANGES)
    ledger = TransactionLedger(master_df, changes_df, create_scratch_dir(spark))
    vouchers_df, payments_df = (
        read_stream(spark, data_dir, name) for name in (VOUCHERS, PAYMENTS)
    )
    process_available(
        build_stream_writer(ledger.events(vouchers_df, payments_df), ledger)
    )
    return ledger.read()


def stream_branch_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily payment totals per branch, including late-arriving payments."""
    totals = BranchDailyTotals(
        read_table(spark, data_dir, MASTER), create_scratch_dir(spark)
    )
    process_available(
        build_stream_writer(read_stream(spark, data_dir, PAYMENTS), totals)
    )
    return totals.read()


def stream_client_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each client's limit, latest status and label from the change stream."""
    state = ClientState(read_table(spark, data_dir, MASTER), create_scratch_dir(spark))
    process_available(build_stream_writer(read_stream(spark, data_dir, CHANGES), state))
    return state.read()


def stream_client_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then rescore undetermined clients as their ledger rows arrive."""
    model_dir = create_scratch_dir(spark)
    train_with_setting(read_table(spark, data_dir, HISTORY), model_dir)
    scores = ClientScores(spark, model_dir, create_scratch_dir(spark))
    process_available(
        build_stream_writer(read_stream(spark, data_dir, HISTORY), scores)
    )
    return scores.read()


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a client's incoming score crosses above the risk threshold."""
    alerts = RiskAlerts(spark, create_scratch_dir(spark))
    process_available(
        build_stream_writer(read_stream(spark, data_dir, PAST_SCORES), alerts)
    )
    return alerts.read()
