"""Credit exposure reports: outstanding debt per scoring run and recovery after default.

Both reports start from one row per client and date, so window size is bounded by the number of
days regardless of how many vouchers and payments a client has.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskledger.config import (
    DEFAULT_RULES,
    DEFAULT_THRESHOLD,
    MONEY_SUM_TYPE,
    PAYMENT,
    Rules,
    require_valid_threshold,
)
from riskledger.functions.numeric import meets_threshold
from riskledger.functions.sql import array_of, exprs, literal
from riskledger.operators.ordering import over
from riskledger.plans.accounts import build_accounts, filter_days_since_enrolment
from riskledger.plans.facts import build_all_facts, build_transaction_facts
from riskledger.sources.schemas import CHANGES, PAYMENTS, VOUCHERS
from riskledger.sources.tables import Sources

_CUMULATIVE_WINDOW = over(["id_cliente"], ["fecha"])


def compute_debt_at_risk(
    sources: Sources,
    valid_scores: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute debtor counts and outstanding debt per scoring run, branch and ``state``.

    A client is 'defaulted' from their default date onwards, and otherwise 'unscored', 'flagged' or
    'unflagged' for that run. ``weighted_debt`` is debt times score, and ``later_defaulted_debt`` is
    the debt of clients who defaulted after the run. Transactions after a run do not affect its
    rows.

    The run dates in ``valid_scores``, at most one per day, are collected and inlined in the plan.
    """
    require_valid_threshold(threshold)
    run_dates = [
        run_date
        for (run_date,) in valid_scores.select("fecha_corrida")
        .dropna()
        .distinct()
        .collect()
    ]
    runs_in_span = f"""filter(CAST({array_of(sorted(run_dates))} AS array<date>),
                         run -> run >= fecha AND (next_date IS NULL OR run < next_date))"""
    debts = (
        _aggregate_daily_amounts(
            build_transaction_facts(sources.vouchers, sources.payments, rules),
            sources,
            rules,
        )
        .selectExpr(
            "*",
            f"sum(drawn - paid) {_CUMULATIVE_WINDOW} AS owed",
            "lead(fecha) OVER (PARTITION BY id_cliente ORDER BY fecha) AS next_date",
        )
        .filter("owed > 0")
        .selectExpr("*", f"explode({runs_in_span}) AS fecha_corrida")
    )
    state = f"""CASE WHEN default_date <= fecha_corrida THEN 'defaulted'
                     WHEN probabilidad IS NULL THEN 'unscored'
                     WHEN {meets_threshold("probabilidad", threshold)} THEN 'flagged'
                     ELSE 'unflagged' END"""
    later_defaulted_debt = "sum(if(default_date > fecha_corrida, owed, 0))"
    agg_exprs = exprs(
        "count(*) AS n_clients",
        f"CAST(sum(owed) AS {MONEY_SUM_TYPE}) AS debt",
        "sum(double(owed) * probabilidad) AS weighted_debt",
        f"CAST({later_defaulted_debt} AS {MONEY_SUM_TYPE}) AS later_defaulted_debt",
    )
    return (
        debts.join(valid_scores, ["id_cliente", "fecha_corrida"], "left")
        .groupBy("fecha_corrida", "sucursal", expr(state).alias("state"))
        .agg(*agg_exprs)
    )


def compute_default_recovery(
    sources: Sources, report_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute debt at default, recovery and cure date for each default up to ``report_date``.

    Post-default payments are applied to the debt at default, regardless of later drawdowns.
    ``recovered_on`` is the date that debt is fully repaid, and ``cured_on`` is the first date after
    the default with an active status in the log. Recovery rate and date are null for clients with
    no debt at default.
    """
    end_date = literal(report_date)
    is_active = (
        f"bool_or(source = '{CHANGES}' AND code = {literal(rules.active_status)})"
    )
    facts = build_all_facts(sources, rules).filter(f"fecha <= {end_date}")
    balance = f"sum(if(is_after, 0, drawn - paid)) {over(['id_cliente'])}"
    agg_exprs = exprs(
        f"CAST(least(max(repaid), debt_at_default) AS {MONEY_SUM_TYPE}) AS recovered",
        "min(if(repaid >= nullif(debt_at_default, 0), fecha, NULL)) AS recovered_on",
        "min(if(is_after AND is_active, fecha, NULL)) AS cured_on",
    )
    return (
        _aggregate_daily_amounts(facts, sources, rules, f"{is_active} AS is_active")
        .filter(f"default_date <= {end_date}")
        .selectExpr("*", "fecha > default_date AS is_after")
        .selectExpr(
            "*",
            f"CAST(greatest({balance}, 0) AS {MONEY_SUM_TYPE}) AS debt_at_default",
            f"sum(if(is_after, paid, 0)) {_CUMULATIVE_WINDOW} AS repaid",
        )
        .groupBy("id_cliente", "default_date", "debt_at_default")
        .agg(*agg_exprs)
        .selectExpr(
            "* EXCEPT (recovered_on, cured_on)",
            "try_divide(double(recovered), double(debt_at_default)) AS recovery_rate",
            "recovered_on",
            "cured_on",
        )
    )


def _aggregate_daily_amounts(
    facts: DataFrame, sources: Sources, rules: Rules, *extra_aggs: str
) -> DataFrame:
    """Sum the positive amounts ``drawn`` and ``paid`` per account and date since enrolment."""
    conditions = {
        "drawn": f"source = '{VOUCHERS}' AND is_event",
        "paid": f"source = '{PAYMENTS}' AND code = {literal(PAYMENT)}",
    }
    sums = (
        f"sum(if({condition} AND amount > 0, amount, 0)) AS {name}"
        for name, condition in conditions.items()
    )
    daily_totals = facts.groupBy("id_cliente", "fecha").agg(*exprs(*sums, *extra_aggs))
    return filter_days_since_enrolment(
        daily_totals, build_accounts(sources.master, sources.changes, rules)
    )
