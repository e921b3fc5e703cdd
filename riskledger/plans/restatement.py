"""Detect stored events that must be restated after an account changes.

A ledger row depends on its account's enrolment date, label and branch, and on the effective limit
on the event date. Most new log rows change only the limit, and only from their date onwards.
Diffing each account before and after a load avoids reprocessing most of a large client's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskledger.functions.schedules import value_as_of
from riskledger.functions.sql import exprs
from riskledger.operators.joins import lookup

# Predicate for events left-joined by client to the output of ``find_stale_periods``.
IS_STALE = (
    "cause IS NOT NULL AND (fecha < stale_from OR fecha >= stale_until) IS NOT TRUE"
)

_ACCOUNT_STRUCT = "struct(fecha_ingreso, estatus_cli, sucursal, limits)"
_ACTIONS = ("inserted", "updated", "deleted")


def find_stale_periods(
    previous_accounts: DataFrame, current_accounts: DataFrame
) -> DataFrame:
    """Find clients whose account changes affect posted events, with the first matching ``cause``.

    'new_account', 'enrolment', 'label' and 'branch' affect all of a client's events. 'limit'
    affects those dated in ``[stale_from, stale_until)``. A null bound means unbounded.
    """
    old_state = previous_accounts.selectExpr("id_cliente", f"{_ACCOUNT_STRUCT} AS old")
    new_state = current_accounts.selectExpr("id_cliente", f"{_ACCOUNT_STRUCT} AS new")
    # Two limit schedules can only diverge or converge on a date when one of them changes.
    limits_differ = " IS DISTINCT FROM ".join(
        value_as_of(f"{side}.limits", "day") for side in ("old", "new")
    )
    cause_expr = """CASE WHEN old IS NULL THEN 'new_account'
                    WHEN old.fecha_ingreso IS DISTINCT FROM new.fecha_ingreso THEN 'enrolment'
                    WHEN old.estatus_cli IS DISTINCT FROM new.estatus_cli THEN 'label'
                    WHEN old.sucursal IS DISTINCT FROM new.sucursal THEN 'branch'
                    WHEN opens_apart OR last_apart IS NOT NULL THEN 'limit' END"""
    convergence_date = (
        "array_min(filter(steps, day -> last_apart IS NULL OR day > last_apart))"
    )
    return (
        lookup(new_state, old_state, "id_cliente")
        .selectExpr(
            "*",
            "array_union(old.limits.since, new.limits.since) AS steps",
            "old.limits.value[0] IS DISTINCT FROM new.limits.value[0] AS opens_apart",
        )
        .selectExpr("*", f"filter(steps, day -> {limits_differ}) AS apart")
        .selectExpr(
            "*", "array_min(apart) AS first_apart", "array_max(apart) AS last_apart"
        )
        .selectExpr("*", f"{cause_expr} AS cause")
        .filter("cause IS NOT NULL")
        .selectExpr(
            "id_cliente",
            "cause",
            "if(cause = 'limit' AND NOT opens_apart, first_apart, NULL) AS stale_from",
            f"if(cause = 'limit', {convergence_date}, NULL) AS stale_until",
        )
    )


def count_changes_per_client(
    changed_rows: DataFrame, stale_periods: DataFrame
) -> DataFrame:
    """Count the ledger rows that a load inserts, updates and deletes for each client.

    The ``cause`` comes from ``stale_periods``, or is 'new_events' if rows are only added and the
    account's enrolment date, label and branch are unchanged.
    """
    count_exprs = exprs(
        *(f"count_if(action = '{action}') AS n_{action}" for action in _ACTIONS)
    )
    return lookup(
        changed_rows.groupBy("id_cliente").agg(*count_exprs),
        stale_periods,
        "id_cliente",
    ).selectExpr(
        "id_cliente",
        "if(cause != 'limit' OR n_updated > 0, cause, 'new_events') AS cause",
        *(f"n_{action}" for action in _ACTIONS),
    )
