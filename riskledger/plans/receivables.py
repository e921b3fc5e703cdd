"""Receivables aging: outstanding voucher balances and days open."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from riskledger.config import DEFAULT_RULES, MONEY_TYPE, PAYMENT, Rules
from riskledger.functions.schedules import (
    collect_schedule,
    to_searchable_schedule,
    value_as_of,
)
from riskledger.functions.sql import exprs, literal
from riskledger.operators.ordering import over, with_running_totals
from riskledger.plans.accounts import (
    filter_days_since_enrolment,
    get_enrolments,
    filter_rows_since_enrolment,
    join_clients,
)
from riskledger.plans.facts import payment_facts, voucher_facts


def compute_voucher_aging(
    master: DataFrame,
    vouchers: DataFrame,
    payments: DataFrame,
    report_date: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Allocate each client's payments to their vouchers in FIFO order, as of ``report_date``.

    Only positive amounts count, and overpayments carry forward to later vouchers. A voucher is
    settled once cumulative payments reach the running voucher total, including that voucher.
    Each voucher looks that total up in a per-client schedule, avoiding a voucher-to-payment join.
    """
    clients = get_enrolments(master, rules)
    end_date = literal(report_date)
    is_eligible = f"is_event AND amount > 0 AND fecha <= {end_date}"
    eligible_vouchers = filter_rows_since_enrolment(
        voucher_facts(vouchers, rules).filter(is_eligible), clients, vouchers
    )
    vouchers_with_totals = with_running_totals(
        eligible_vouchers.select("seq", "id_cliente", "fecha", "amount"),
        by=["id_cliente"],
        order=["fecha", "seq"],
        counts=["amount"],
    )
    eligible_payments = payment_facts(payments, rules).filter(
        f"{is_eligible} AND code = {literal(PAYMENT)}"
    )
    payoff_date = value_as_of("paydays", "due")
    return (
        join_clients(
            vouchers_with_totals,
            _build_payment_schedules(eligible_payments, clients),
            vouchers,
        )
        .selectExpr("*", "amount_before + amount AS due")
        .selectExpr(
            "seq",
            "id_cliente",
            "fecha",
            "amount AS total",
            f"CAST(least(greatest(due - coalesce(paid, 0), 0), amount) AS {MONEY_TYPE}) AS outstanding",
            f"if(due <= paid, greatest(fecha, {payoff_date}), NULL) AS settled_on",
        )
        .selectExpr(
            "*", f"datediff(coalesce(settled_on, {end_date}), fecha) AS days_open"
        )
    )


def _build_payment_schedules(payments: DataFrame, clients: DataFrame) -> DataFrame:
    """Return each client's total ``paid`` and a lookup from cumulative amount to payment date."""
    daily_payments = payments.groupBy("id_cliente", "fecha").agg(
        *exprs("sum(amount) AS amount")
    )
    lower_bound_expr = (
        f"sum(amount) {over(['id_cliente'], ['fecha'])} - amount + 0.01 AS first_cent"
    )
    schedule_expr = collect_schedule("first_cent", "fecha", "true")
    return (
        filter_days_since_enrolment(daily_payments, clients)
        .selectExpr("*", lower_bound_expr)
        .groupBy("id_cliente")
        .agg(*exprs("sum(amount) AS paid", f"{schedule_expr} AS steps"))
        .selectExpr(
            "id_cliente",
            "paid",
            f"{to_searchable_schedule('steps', 'date(NULL)')} AS paydays",
        )
    )
