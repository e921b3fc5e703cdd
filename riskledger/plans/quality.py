"""Data quality checks for excluded, duplicated and inconsistent source records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskledger.config import DEFAULT_RULES, EVENT_MEASURES, MONEY_SUM_TYPE, Rules
from riskledger.functions.dates import parse_date
from riskledger.functions.numeric import sum_money
from riskledger.functions.sql import exprs, is_in
from riskledger.functions.text import normalize_text
from riskledger.operators.ordering import with_previous_value
from riskledger.plans.accounts import (
    build_accounts,
    deduplicate_client_master,
    get_enrolments,
    filter_rows_since_enrolment,
    join_clients,
)
from riskledger.plans.facts import (
    build_all_facts,
    change_facts,
    build_transaction_facts,
    with_payment_code,
)
from riskledger.sources.schemas import VOUCHERS
from riskledger.sources.tables import Sources


def classify_facts(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add days since enrolment and the first exclusion ``reason`` (null if posted) to each fact."""
    known_clients = get_enrolments(sources.master, rules).selectExpr(
        "*", "true AS is_known"
    )
    return join_clients(build_all_facts(sources, rules), known_clients).selectExpr(
        "*",
        "datediff(fecha, fecha_ingreso) AS dias_desde_ingreso",
        f"""CASE WHEN id_cliente IS NULL THEN 'no_client'
                 WHEN is_known IS NULL THEN 'unknown_client'
                 WHEN fecha_ingreso IS NULL THEN 'bad_enrolment_date'
                 WHEN fecha IS NULL THEN 'bad_date'
                 WHEN fecha < fecha_ingreso THEN 'before_enrolment'
                 WHEN is_event THEN NULL
                 WHEN source = '{VOUCHERS}' THEN 'voucher_type'
                 ELSE 'no_limit_change' END AS reason""",
    )


def reconcile_sources(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count rows and sum amounts by source and ``outcome`` ('posted' or the exclusion reason)."""
    return (
        classify_facts(sources, rules)
        .selectExpr("source", "coalesce(reason, 'posted') AS outcome", "monto")
        .groupBy("source", "outcome")
        .agg(*exprs("count(*) AS n_rows", f"{sum_money('monto')} AS total"))
    )


def find_recoverable_day_first_facts(
    sources: Sources, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find facts excluded only because their date or the enrolment date is in day-first format."""
    strict_rules, lenient_rules = (
        replace(rules, day_first_dates=allowed) for allowed in (False, True)
    )
    enrolment_flags = get_enrolments(sources.master, strict_rules).selectExpr(
        "id_cliente", "fecha_ingreso IS NULL AS enrolment_was_lost"
    )
    clients = get_enrolments(sources.master, lenient_rules).join(
        enrolment_flags, "id_cliente"
    )
    return (
        filter_rows_since_enrolment(build_all_facts(sources, lenient_rules), clients)
        .filter(f"enrolment_was_lost OR {parse_date('date_text')} IS NULL")
        .selectExpr("source", "seq", "id_cliente", "fecha", "dias_desde_ingreso")
    )


def find_duplicate_transactions(
    master: DataFrame,
    vouchers: DataFrame,
    payments: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find duplicate vouchers and payments, and the excess amount that the duplicates add."""
    facts = build_transaction_facts(vouchers, payments, rules)
    duplicates = (
        facts.groupBy("source", "id_cliente", "fecha", "code", "amount")
        .agg(*exprs("min(seq) AS seq", "count(*) AS n_copies"))
        .filter("n_copies > 1")
    )
    return filter_rows_since_enrolment(
        duplicates, get_enrolments(master, rules), origin=facts
    ).selectExpr(
        "source",
        "seq AS first_seq",
        "id_cliente",
        "dias_desde_ingreso",
        "code",
        "amount",
        "n_copies",
        f"CAST(amount * CAST(n_copies - 1 AS decimal(19)) AS {MONEY_SUM_TYPE}) AS excess_amount",
    )


def find_change_log_breaks(
    master: DataFrame, changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find gaps in the limit history, which indicate changes missing from the log.

    In a 'chain' break, the old limit differs from the previous change's new limit. In a 'master'
    break, the last logged limit differs from the master's. Comparisons with a null are ignored.
    """
    change_log = filter_rows_since_enrolment(
        change_facts(changes, rules), deduplicate_client_master(master, rules)
    )
    limits = change_log.selectExpr(
        "id_cliente", "fecha", "seq", "old_limit", "amount", "limite_distribuidor"
    )
    comparisons = """stack(2, 'chain', previous, old_limit,
                              'master', if(is_last, amount, NULL), limite_distribuidor)"""
    return (
        with_previous_value(limits, "id_cliente", ["fecha", "seq"], "amount")
        .selectExpr("seq", "id_cliente", f"{comparisons} AS (kind, expected, found)")
        .filter("expected != found")
        .selectExpr("seq", "kind", "id_cliente", "expected", "found")
    )


def profile_payment_codes(
    payments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise each raw payment code: its cleaned value, totals and whether a feature uses it."""
    totals = payments.groupBy("tipo_pago_bono").agg(
        *exprs("count(*) AS n_rows", f"{sum_money('monto')} AS total")
    )
    is_feature = f"{is_in('evento', EVENT_MEASURES.values())} IS TRUE AS is_feature"
    totals_with_code = with_payment_code(totals, rules)
    return totals_with_code.selectExpr(
        "tipo_pago_bono", "evento", is_feature, "n_rows", "total"
    )


def find_misspelled_status_labels(
    master: DataFrame, changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find clients whose label changes when status case, accents and whitespace are normalised.

    Statuses are matched exactly, so a single 'JURÍDICO' can mislabel a delinquent client as good.
    """

    def normalize_status(df: DataFrame, status_col: str) -> DataFrame:
        return df.withColumn(status_col, expr(normalize_text(status_col)))

    original_labels = build_accounts(master, changes, rules).select(
        "id_cliente", "estatus_cli"
    )
    corrected_labels = build_accounts(
        normalize_status(master, "estatus_actual_distribuidor"),
        normalize_status(changes, "nuevo_estatus_cli"),
        rules,
    ).selectExpr("id_cliente", "estatus_cli AS corrected", "reason")
    return original_labels.join(corrected_labels, "id_cliente").filter(
        "estatus_cli != corrected"
    )


def find_branch_name_variants(master: DataFrame) -> DataFrame:
    """Find variants of each branch's most frequent spelling, which reports count separately."""
    canonical_name_expr = "first(sucursal) OVER (PARTITION BY folded ORDER BY n_clients DESC, sucursal) AS usual"
    return (
        deduplicate_client_master(master)
        .groupBy("sucursal")
        .agg(*exprs("count(*) AS n_clients", f"{normalize_text('sucursal')} AS folded"))
        .selectExpr("sucursal", canonical_name_expr, "n_clients")
        .filter("sucursal != usual")
    )
