"""Client borrowing and repayment metrics over time.

Every plan aggregates events to one row per client and day before applying window functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskledger.config import DEFAULT_RULES, MONEY_SUM_TYPE, PAYMENT, VOUCHER, Rules
from riskledger.functions.numeric import sum_money, ratio_if_positive
from riskledger.functions.sql import exprs, literal
from riskledger.plans.accounts import (
    EFFECTIVE_LIMIT,
    build_accounts,
    aggregate_daily_changes,
    filter_days_since_enrolment,
    get_enrolments,
)
from riskledger.plans.daily import DAY_KEY
from riskledger.plans.facts import build_all_facts, filter_events, sum_by_event
from riskledger.sources.tables import Sources

_FLOW_EVENT_TYPES = {"vouchers": VOUCHER, "payments": PAYMENT}
_CLIENT_DATE_WINDOW = "OVER (PARTITION BY id_cliente ORDER BY fecha)"


def compute_rolling_activity(ledger: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute rolling event counts and voucher and payment totals per client and active day.

    Each metric is a running total minus the one from ``window_days`` earlier. This is exact for
    decimals and reads each day twice, whereas a sliding frame would rescan the whole window.
    """
    valid_df = ledger.filter(
        "id_cliente IS NOT NULL AND dias_desde_ingreso IS NOT NULL"
    )

    def rolling_sum_expr(column: str) -> str:
        running_total, lagged_total = (
            f"""coalesce(sum({column}) OVER (PARTITION BY id_cliente ORDER BY day
                RANGE BETWEEN UNBOUNDED PRECEDING AND {lag_days} PRECEDING), 0)"""
            for lag_days in (0, window_days)
        )
        return f"{running_total} - {lagged_total}"

    return (
        sum_by_event(valid_df, DAY_KEY, _FLOW_EVENT_TYPES, "count(*) AS n_events")
        .selectExpr("*", "bigint(dias_desde_ingreso) AS day")
        .selectExpr(
            *DAY_KEY,
            f"{rolling_sum_expr('n_events')} AS n_events",
            f"CAST({rolling_sum_expr('vouchers')} AS {MONEY_SUM_TYPE}) AS vouchers",
            f"CAST({rolling_sum_expr('payments')} AS {MONEY_SUM_TYPE}) AS payments",
        )
        .selectExpr(
            "*", f"{ratio_if_positive('payments', 'vouchers')} AS repayment_ratio"
        )
    )


def compute_payment_gaps(ledger: DataFrame) -> DataFrame:
    """Compute each client's payment gap statistics and days from last payment to last event."""
    is_payment = f"evento = {literal(PAYMENT)} AND monto > 0"
    gap = (
        "paid_on - lag(paid_on) OVER (PARTITION BY id_cliente ORDER BY paid_on) AS gap"
    )
    return (
        ledger.filter("id_cliente IS NOT NULL AND dias_desde_ingreso IS NOT NULL")
        .selectExpr(*DAY_KEY, f"if({is_payment}, dias_desde_ingreso, NULL) AS paid_on")
        .groupBy("id_cliente", "paid_on")
        .agg(*exprs("max(dias_desde_ingreso) AS last_day", gap))
        .groupBy("id_cliente")
        .agg(
            *exprs(
                "count(paid_on) AS n_payment_days",
                "max(gap) AS longest_gap",
                "median(gap) AS median_gap",
                "max(last_day) - max(paid_on) AS days_since_payment",
            )
        )
    )


def compute_limit_utilisation(
    sources: Sources, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the running balance (vouchers minus payments) and limit utilisation per event day."""
    daily_totals = sum_by_event(
        filter_events(build_all_facts(sources, rules)),
        ["id_cliente", "fecha"],
        _FLOW_EVENT_TYPES,
    )
    net_flow = "coalesce(vouchers - payments, vouchers, -payments) AS flow"
    balance = f"{sum_money('flow', _CLIENT_DATE_WINDOW)} AS balance"
    return (
        filter_days_since_enrolment(
            daily_totals, build_accounts(sources.master, sources.changes, rules)
        )
        .selectExpr(*DAY_KEY, "fecha", net_flow, f"{EFFECTIVE_LIMIT} AS limite")
        .selectExpr(*DAY_KEY, balance, "limite")
        .selectExpr(
            "*",
            f"{ratio_if_positive('balance', 'limite')} AS utilisation",
            "balance > limite AS over_limit",
        )
    )


def build_limit_history(
    master: DataFrame, changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build each client's SCD Type 2 limit history; ``valid_to`` is exclusive, null if current."""
    limit_changes = aggregate_daily_changes(changes, rules).filter("moved")
    starts_period = f"row_number() {_CLIENT_DATE_WINDOW} = 1 OR limite IS DISTINCT FROM lag(limite) {_CLIENT_DATE_WINDOW}"
    valid_to = f"lead(fecha) {_CLIENT_DATE_WINDOW} AS valid_to"
    return (
        filter_days_since_enrolment(limit_changes, get_enrolments(master, rules))
        .selectExpr(
            "id_cliente", "fecha", "limite", f"{starts_period} AS starts_period"
        )
        .filter("starts_period")
        .selectExpr("id_cliente", "fecha AS valid_from", valid_to, "limite")
    )
