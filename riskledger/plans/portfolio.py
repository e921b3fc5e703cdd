"""Portfolio-level analytics: status migration, cohorts, survival curves and branch totals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, product

from riskledger.config import BONUS, DEFAULT_RULES, DELINQUENT, PAYMENT, VOUCHER, Rules
from riskledger.functions.numeric import sum_money
from riskledger.functions.sql import array_of, exprs, literal
from riskledger.operators import markov, sketches
from riskledger.operators.ordering import over
from riskledger.plans.accounts import (
    build_accounts,
    get_enrolments,
    filter_rows_since_enrolment,
)
from riskledger.plans.facts import (
    build_all_facts,
    change_facts,
    filter_events,
    sum_by_event,
    build_transaction_facts,
)
from riskledger.sources.tables import Sources

_FLOW_EVENT_TYPES = {"vouchers": VOUCHER, "payments": PAYMENT, "bonuses": BONUS}


def compute_status_roll_rates(
    master: DataFrame,
    changes: DataFrame,
    dates: Sequence[date],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute status transition counts and rates between consecutive ascending ``dates``.

    Accounts are included from enrolment and default to active until a status change is logged.
    """
    daily_statuses = (
        change_facts(changes, rules)
        .filter("code IS NOT NULL")
        .groupBy(*exprs("id_cliente AS changed", "fecha"))
        .agg(*exprs("max_by(code, seq) AS status"))
    )
    active_status = literal(rules.active_status)
    status_exprs = ", ".join(
        f"coalesce(max_by(status, if(fecha <= {literal(as_of)}, fecha, NULL)), {active_status})"
        for as_of in dates
    )
    month_ends = array_of(dates)
    share_expr = (
        f"n_clients / sum(n_clients) {over(['month_end', 'from_status'])} AS share"
    )
    return (
        get_enrolments(master, rules)
        .join(
            daily_statuses,
            expr("id_cliente = changed AND fecha >= fecha_ingreso"),
            "left",
        )
        .groupBy("id_cliente", "fecha_ingreso")
        .agg(*exprs(f"array({status_exprs}) AS statuses"))
        .selectExpr(
            "*", f"posexplode(slice(statuses, 2, {len(dates)})) AS (i, to_status)"
        )
        .filter(f"fecha_ingreso <= {month_ends}[i]")
        .groupBy(
            *exprs(
                f"{month_ends}[i + 1] AS month_end",
                "statuses[i] AS from_status",
                "to_status",
            )
        )
        .agg(*exprs("count(*) AS n_clients"))
        .selectExpr("*", share_expr)
    )


def project_delinquency(
    roll_rates: DataFrame, horizon_months: int = 24, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Project the probability of delinquency for each starting status and monthly horizon.

    The monthly roll rates are pooled into one Markov chain with delinquency as an absorbing state.
    """
    transitions = roll_rates.selectExpr(
        "from_status AS state", "to_status AS target", "n_clients AS n"
    )
    probabilities = markov.compute_absorption_probabilities(
        transitions, rules.delinquent_statuses, horizon_months
    )
    return probabilities.toDF("status", "horizon_months", "probability")


def compute_vintage_delinquency(
    accounts: DataFrame, as_of: date, max_months: int = 12
) -> DataFrame:
    """Compute the cumulative default rate by enrolment month and months on book.

    Months after the ``as_of`` month have not been observed and are omitted.
    """
    default_count_exprs = ", ".join(
        f"count_if(months <= {months})" for months in range(max_months + 1)
    )
    return (
        accounts.selectExpr("trunc(fecha_ingreso, 'month') AS cohort", "default_date")
        .selectExpr(
            "cohort", "months_between(trunc(default_date, 'month'), cohort) AS months"
        )
        .groupBy("cohort")
        .agg(
            *exprs(
                "count(*) AS n_clients", f"array({default_count_exprs}) AS defaulted"
            )
        )
        .selectExpr("*", "posexplode(defaulted) AS (months_on_book, n_defaulted)")
        .filter(f"add_months(cohort, months_on_book) <= {literal(as_of)}")
        .selectExpr(
            "cohort",
            "months_on_book",
            "n_clients",
            "n_defaulted",
            "n_defaulted / n_clients AS default_rate",
        )
    )


def estimate_time_to_delinquency(accounts: DataFrame, as_of: date) -> DataFrame:
    """Estimate a Kaplan-Meier curve per branch, censoring accounts with no default by ``as_of``."""
    end_date = literal(as_of)
    at_risk_expr = (
        f"sum(count(*)) {over(['sucursal'], ['dias_desde_ingreso DESC'])} AS n_at_risk"
    )
    cumulative_window = Window.partitionBy("sucursal").orderBy("dias_desde_ingreso")
    return (
        accounts.filter(f"fecha_ingreso <= {end_date}")
        .selectExpr(
            "sucursal",
            f"datediff(least(default_date, {end_date}), fecha_ingreso) AS dias_desde_ingreso",
            f"default_date <= {end_date} AS defaulted",
        )
        .groupBy("sucursal", "dias_desde_ingreso")
        .agg(*exprs(at_risk_expr, "count_if(defaulted) AS n_defaulted"))
        .filter("n_defaulted > 0")
        .withColumn(
            "survival",
            product(expr("1 - n_defaulted / n_at_risk")).over(cumulative_window),
        )
    )


def build_branch_rollup(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Roll up events, clients and amounts by branch and month, with subtotals and a grand total.

    Each client belongs to one branch, so the totals can count a client in their first active
    month only. This gives distinct client counts without a distinct aggregate.
    """
    accounts = build_accounts(sources.master, sources.changes, rules)
    events = filter_rows_since_enrolment(
        filter_events(build_all_facts(sources, rules)), accounts
    ).selectExpr(
        "*", "trunc(fecha, 'month') AS month", f"estatus_cli = {DELINQUENT} AS is_bad"
    )
    client_months = sum_by_event(
        events,
        ["id_cliente", "month", "sucursal", "is_bad"],
        _FLOW_EVENT_TYPES,
        "count(*) AS n_events",
        f"month = min(month) {over(['id_cliente'])} AS is_first",
    )
    agg_exprs = exprs(
        "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'branch' ELSE 'all' END AS level",
        "sum(n_events) AS n_events",
        "if(grouping_id() = 0, count(*), count_if(is_first)) AS n_clients",
        "if(grouping_id() = 0, count_if(is_bad), count_if(is_bad AND is_first)) AS n_delinquent",
        *(f"{sum_money(name)} AS {name}" for name in _FLOW_EVENT_TYPES),
    )
    rolled_up = client_months.rollup("sucursal", "month").agg(*agg_exprs)
    return rolled_up.selectExpr("level", "* EXCEPT (level)")


def active_clients(
    master: DataFrame,
    vouchers: DataFrame,
    payments: DataFrame,
    window_days: int = 30,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate distinct active clients over a rolling window, per branch and transaction date."""
    facts = build_transaction_facts(vouchers, payments, rules)
    enrolled_facts = filter_rows_since_enrolment(facts, get_enrolments(master, rules))
    counts = sketches.estimate_rolling_distinct(
        enrolled_facts, ["sucursal"], "fecha", "id_cliente", window_days
    )
    return counts.withColumnRenamed("estimate", "active_clients")
