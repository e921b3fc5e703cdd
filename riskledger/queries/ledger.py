"""Queries for the event ledger and its components: events, credit limits and labels."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskledger.jobs.ledger import LedgerStore, export_ledger
from riskledger.plans import behaviour, facts, ledger, scores
from riskledger.plans.accounts import (
    build_accounts,
    get_enrolments,
    filter_rows_since_enrolment,
)
from riskledger.session import create_scratch_dir
from riskledger.sources.schemas import CHANGES, MASTER, PAST_SCORES, PAYMENTS, VOUCHERS
from riskledger.sources.tables import read_sources, read_table, read_tables


def event_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as CSV, with each event's effective credit limit, label and branch."""
    return export_ledger(read_sources(spark, data_dir), create_scratch_dir(spark))


def event_ledger_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger with the five-column schema, which omits label and branch."""
    sources = read_sources(spark, data_dir)
    return export_ledger(
        sources, create_scratch_dir(spark), with_label=False, with_branch=False
    )


def limit_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credit limit increases and decreases from the change log, with their deltas."""
    return _load_events(spark, data_dir, CHANGES, facts.change_facts)


def voucher_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return voucher redemption events of the accepted types."""
    return _load_events(spark, data_dir, VOUCHERS, facts.voucher_facts)


def payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment events, using the normalised code as the event type."""
    return _load_events(spark, data_dir, PAYMENTS, facts.payment_facts)


def voucher_effective_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each redemption's effective credit limit, its source tier and an over-limit flag."""
    master, changes, vouchers = read_tables(spark, data_dir, MASTER, CHANGES, VOUCHERS)
    return ledger.compute_voucher_limits(vouchers, build_accounts(master, changes))


def delinquency_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each account as delinquent (1), good (0) or undetermined (-1), with the reason."""
    accounts = build_accounts(*read_tables(spark, data_dir, MASTER, CHANGES))
    return accounts.selectExpr("id_cliente", "estatus_cli", "reason")


def status_history_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each account was ever delinquent or blocked, and its first default date."""
    accounts = build_accounts(*read_tables(spark, data_dir, MASTER, CHANGES))
    return accounts.selectExpr(
        "id_cliente", "was_delinquent", "was_blocked", "default_date"
    )


def flagged_client_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ledger and return statements for the clients flagged in the latest run."""
    store = LedgerStore(spark, create_scratch_dir(spark))
    store.apply(read_sources(spark, data_dir))
    latest_scores = scores.apply_threshold(
        scores.get_latest_run(read_table(spark, data_dir, PAST_SCORES))
    )
    return store.statements(latest_scores.filter("prediccion = 1"))


def limit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each client's credit limit history (SCD Type 2) from the change log."""
    return behaviour.build_limit_history(*read_tables(spark, data_dir, MASTER, CHANGES))


def limit_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's running balance and limit utilisation on every day with an event."""
    return behaviour.compute_limit_utilisation(read_sources(spark, data_dir))


def _load_events(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    to_facts: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    master, source = read_tables(spark, data_dir, MASTER, table_name)
    events = filter_rows_since_enrolment(
        facts.filter_events(to_facts(source)), get_enrolments(master)
    )
    return events.selectExpr(
        "seq", "id_cliente", "dias_desde_ingreso", "evento", "monto"
    )
