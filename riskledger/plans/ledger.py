"""Build the event ledger: limit changes, vouchers and payments with limit, label and branch."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from riskledger.config import DEFAULT_RULES, MONEY_SUM_TYPE, PAYMENT, VOUCHER, Rules
from riskledger.functions.sql import array_of, literal
from riskledger.operators.ordering import with_running_totals
from riskledger.plans.accounts import (
    EFFECTIVE_LIMIT,
    LIMIT_TIER,
    build_accounts,
    filter_rows_since_enrolment,
    join_clients,
)
from riskledger.plans.facts import (
    FACT_TABLES,
    build_all_facts,
    filter_events,
    voucher_facts,
)
from riskledger.sources.schemas import LEDGER_COLUMNS
from riskledger.sources.tables import Sources

# Composite key that identifies an event's source row.
EVENT_KEY = {"source": "string", "seq": "bigint"}
POSTED_COLUMNS = {**EVENT_KEY, **LEDGER_COLUMNS}

_SOURCE_RANK_EXPR = f"array_position({array_of(FACT_TABLES)}, source)"
_ALIASED_SOURCE_RANK_EXPR = f"{_SOURCE_RANK_EXPR} AS source_rank"
_EVENT_ORDER = ("dias_desde_ingreso", "source_rank", "seq")


def post_events(
    events: DataFrame,
    accounts: DataFrame,
    origin: DataFrame | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Convert dated batch or streaming events to ledger rows with a single join to accounts."""
    posted_events = filter_rows_since_enrolment(events, accounts, origin, order)
    return posted_events.selectExpr("*", f"{EFFECTIVE_LIMIT} AS limite").selectExpr(
        *POSTED_COLUMNS
    )


def join_events_to_accounts(
    events: DataFrame, accounts: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Like ``post_events``, but keep every event and its ``fecha``, and add an ``is_posted`` flag.

    Each partition is sorted by client to match the storage layout. A shuffle hash join followed
    by a sort on that single numeric key is cheaper than the sort in a sort-merge join.
    """
    days_since_enrolment = "datediff(fecha, fecha_ingreso)"
    return (
        join_clients(events, accounts.hint("shuffle_hash"), origin)
        .selectExpr(
            "*",
            f"{days_since_enrolment} AS dias_desde_ingreso",
            f"{EFFECTIVE_LIMIT} AS limite",
        )
        .selectExpr(
            *POSTED_COLUMNS, "fecha", "(dias_desde_ingreso >= 0) IS TRUE AS is_posted"
        )
        .sortWithinPartitions("id_cliente")
    )


def build_ledger(
    sources: Sources, rules: Rules = DEFAULT_RULES, order: Sequence[str] = ()
) -> DataFrame:
    """Return one row per event, keyed by its source row. Duplicates and nulls are retained."""
    accounts = build_accounts(sources.master, sources.changes, rules)
    facts = build_all_facts(sources, rules)
    return post_events(filter_events(facts), accounts, origin=facts, order=order)


def build_sorted_ledger(
    sources: Sources, columns: Iterable[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the given ledger columns, sorted by client, day, source table and file order.

    The join to accounts is range-partitioned on that order, so events are shuffled only once. The
    sort key is unique, so a skewed client's rows can span as many partitions as needed.
    """
    return (
        build_ledger(sources, rules, order=("fecha", _SOURCE_RANK_EXPR, "seq"))
        .selectExpr("*", _ALIASED_SOURCE_RANK_EXPR)
        .sortWithinPartitions("id_cliente", *_EVENT_ORDER)
        .selectExpr(*columns)
    )


def with_balance(ledger: DataFrame) -> DataFrame:
    """Add each client's running balance (vouchers minus payments), including the current event."""
    sign_expr = f"CASE evento WHEN {literal(VOUCHER)} THEN 1Y WHEN {literal(PAYMENT)} THEN -1Y END"
    balance_changes = ledger.selectExpr(
        "*", _ALIASED_SOURCE_RANK_EXPR, f"coalesce({sign_expr} * monto, 0) AS change"
    )
    return with_running_totals(
        balance_changes, ["id_cliente"], _EVENT_ORDER, ["change"]
    ).selectExpr(
        *ledger.columns, f"CAST(change_before + change AS {MONEY_SUM_TYPE}) AS balance"
    )


def compute_voucher_limits(
    vouchers: DataFrame, accounts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the effective limit, limit tier and over-limit flag for vouchers of any type."""
    return (
        filter_rows_since_enrolment(voucher_facts(vouchers, rules), accounts)
        .selectExpr(
            "seq",
            "id_cliente",
            "dias_desde_ingreso",
            "amount AS total",
            f"{EFFECTIVE_LIMIT} AS limite",
            f"{LIMIT_TIER} AS tier",
        )
        .selectExpr("*", "total > limite AS over_limit")
    )
