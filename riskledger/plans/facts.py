"""Normalise the three fact tables to a common schema.

Every fact has its ``source`` table, ``seq`` and client; its ``date_text`` and the parsed ``fecha``;
a source-specific ``code`` and ``amount``; and the ``evento`` and ``monto`` used in the ledger when
``is_event`` is true. No rows are filtered here, and Spark prunes unused columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskledger.config import DEFAULT_RULES, LIMIT_CHANGE, MONEY_TYPE, VOUCHER, Rules
from riskledger.functions.dates import parse_date
from riskledger.functions.numeric import sum_cents_as_money, to_cents
from riskledger.functions.sql import array_of, exprs, literal, is_in
from riskledger.functions.text import recode, strip_whitespace
from riskledger.operators.joins import union_all
from riskledger.sources.schemas import CHANGES, PAYMENTS, VOUCHERS
from riskledger.sources.tables import Sources

# Sort order for a client's same-day events.
FACT_TABLES = (CHANGES, VOUCHERS, PAYMENTS)


def change_facts(changes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Convert change log rows to facts.

    ``code`` is the new status, ``amount`` the new limit and ``old_limit`` the previous limit. A row
    is an event unless both limits are non-null and equal. A decrease has a negative ``monto``.
    """
    return changes.selectExpr(
        *_common_fact_columns(CHANGES, "fecha_bc", rules),
        "nuevo_estatus_cli AS code",
        "nuevo_limite AS amount",
        f"{literal(LIMIT_CHANGE)} AS evento",
        f"try_cast(nuevo_limite - limite_bc AS {MONEY_TYPE}) AS monto",
        "coalesce(nuevo_limite != limite_bc, true) AS is_event",
        "limite_bc AS old_limit",
    )


def voucher_facts(vouchers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Convert redemptions to facts. ``code`` is the voucher type; only accepted types are events."""
    return vouchers.selectExpr(
        *_common_fact_columns(VOUCHERS, "fecha_vale", rules),
        "tipo AS code",
        "total AS amount",
        f"{literal(VOUCHER)} AS evento",
        "total AS monto",
        f"tipo IS NOT NULL AND {is_in('tipo', rules.voucher_types)} AS is_event",
    )


def payment_facts(payments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Convert payments and bonuses to events named by their normalised code, even if unknown."""
    return with_payment_code(payments, rules).selectExpr(
        *_common_fact_columns(PAYMENTS, "fecha_pb", rules),
        "evento AS code",
        "monto AS amount",
        "evento",
        "monto",
        "true AS is_event",
    )


def build_transaction_facts(
    vouchers: DataFrame, payments: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    return voucher_facts(vouchers, rules).unionByName(payment_facts(payments, rules))


def build_all_facts(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    transactions = build_transaction_facts(sources.vouchers, sources.payments, rules)
    return union_all([change_facts(sources.changes, rules), transactions])


def filter_events(facts: DataFrame) -> DataFrame:
    """Return the facts that are ledger events, not yet joined to accounts."""
    events = facts.filter("is_event")
    return events.selectExpr("source", "seq", "id_cliente", "fecha", "evento", "monto")


def with_payment_code(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``evento``: the payment code with whitespace trimmed and abbreviations expanded."""
    trimmed_df = df.selectExpr("*", f"{strip_whitespace('tipo_pago_bono')} AS _code")
    normalised_code = recode("_code", rules.payment_codes)
    return trimmed_df.selectExpr("* EXCEPT (_code)", f"{normalised_code} AS evento")


def sum_by_event(
    events: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    *extra_aggs: str,
) -> DataFrame:
    """Group by ``keys``, sum each measure's event type into a column and append ``extra_aggs``.

    A sum with no non-null amounts is null.
    """
    measure_index = f"array_position({array_of(measures.values())}, evento) AS _kind"
    sums = (
        f"{sum_cents_as_money('_cents', f'_kind = {index}')} AS {name}"
        for index, name in enumerate(measures, start=1)
    )
    encoded_df = events.selectExpr("*", measure_index, f"{to_cents('monto')} AS _cents")
    return encoded_df.groupBy(*keys).agg(*exprs(*sums, *extra_aggs))


def _common_fact_columns(source: str, date_col: str, rules: Rules) -> list[str]:
    return [
        f"{literal(source)} AS source",
        "seq",
        "id_cliente",
        f"{date_col} AS date_text",
        f"{parse_date(date_col, rules.day_first_dates)} AS fecha",
    ]
