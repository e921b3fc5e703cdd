"""Model coverage: client eligibility for training or scoring, with exclusion reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskledger.config import DEFAULT_RULES, TRAINING_WINDOW, FeatureWindow, Rules
from riskledger.functions.sql import exprs
from riskledger.plans.accounts import EFFECTIVE_LIMIT, build_accounts
from riskledger.plans.facts import build_all_facts, filter_events
from riskledger.plans.populations import IS_LABELLED, HAS_EVENT_NAME
from riskledger.sources.tables import Sources


def compute_model_coverage(
    sources: Sources,
    window: FeatureWindow = TRAINING_WINDOW,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return total and feature-eligible event counts, last eligible date and outcome per account.

    ``outcome`` is 'training', 'scoring' or the first applicable exclusion reason. ``window`` is
    the training window; scoring uses the same length but no blackout. Events are pre-aggregated
    by client and date before the account join to avoid skew.
    """
    counts = exprs(
        "count(*) AS n", f"count_if({HAS_EVENT_NAME} AND monto IS NOT NULL) AS n_filled"
    )
    daily_counts = (
        filter_events(build_all_facts(sources, rules))
        .groupBy("id_cliente", "fecha")
        .agg(*counts)
    )
    is_usable = f"n_filled > 0 AND day >= 0 AND {EFFECTIVE_LIMIT} IS NOT NULL"
    agg_exprs = exprs(
        "sum(if(day >= 0, n, 0)) AS n_events",
        "sum(if(is_usable, n_filled, 0)) AS n_usable",
        "max(if(is_usable, day, NULL)) AS last_day",
    )
    min_history_days = (
        f"{window.window_days} + if({IS_LABELLED}, {window.blackout_days}, 0)"
    )
    return (
        build_accounts(sources.master, sources.changes, rules)
        .join(daily_counts, "id_cliente", "left")
        .selectExpr("*", "datediff(fecha, fecha_ingreso) AS day")
        .selectExpr("*", f"{is_usable} AS is_usable")
        .groupBy("id_cliente", "estatus_cli", "fecha_ingreso", "sucursal")
        .agg(*agg_exprs)
        .selectExpr(
            "* EXCEPT (fecha_ingreso, sucursal)",
            "date_add(fecha_ingreso, last_day) AS last_date",
            f"""CASE WHEN fecha_ingreso IS NULL THEN 'bad_enrolment_date'
                     WHEN n_events = 0 THEN 'no_events'
                     WHEN n_usable = 0 THEN 'incomplete_events'
                     WHEN {IS_LABELLED} AND coalesce(sucursal, '') = '' THEN 'no_branch'
                     WHEN last_day < {min_history_days} THEN 'short_history'
                     WHEN {IS_LABELLED} THEN 'training' ELSE 'scoring' END AS outcome""",
        )
    )
