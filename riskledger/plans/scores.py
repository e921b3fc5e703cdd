"""Monitor stored scores across scoring runs: flags, alerts, drift and watchlists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from riskledger.config import DEFAULT_THRESHOLD
from riskledger.functions.numeric import (
    threshold_index,
    meets_threshold,
    smoothed_proportion,
    psi_term,
)
from riskledger.functions.sql import exprs
from riskledger.plans.populations import IS_LABELLED

DRIFT_BINS = 10

IS_VALID_SCORE = "id_cliente IS NOT NULL AND probabilidad >= 0 AND probabilidad <= 1"
_CLIENT_RUN_WINDOW = "OVER (PARTITION BY id_cliente ORDER BY fecha_corrida)"


def get_valid_scores(scores: DataFrame) -> DataFrame:
    """Deduplicate scores by run and client, keeping the highest score in [0, 1].

    The other plans in this module build on this, so they see at most one row per client and run.
    """
    max_score = exprs("max(probabilidad) AS probabilidad")
    return (
        scores.filter(IS_VALID_SCORE)
        .groupBy("fecha_corrida", "id_cliente")
        .agg(*max_score)
    )


def apply_threshold(
    scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``prediccion`` before the score column: 1 if the score meets the threshold, else 0."""
    flag_expr = f"int({meets_threshold('probabilidad', threshold)}) AS prediccion"
    return scores.selectExpr("* EXCEPT (probabilidad)", flag_expr, "probabilidad")


def build_labelled_scores(
    valid_scores: DataFrame, accounts: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Join scores to current good or delinquent labels, in the schema the metrics expect."""
    labels = accounts.filter(IS_LABELLED).selectExpr(
        "id_cliente", "estatus_cli AS truth"
    )
    return valid_scores.join(labels, "id_cliente").selectExpr(
        "fecha_corrida",
        "id_cliente",
        "truth",
        "probabilidad AS score",
        f"int({meets_threshold('probabilidad', threshold)}) AS predicted",
    )


def find_upward_crossings(
    valid_scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find flagged scores where the client's previous score is unflagged or does not exist."""
    previous_score_expr = (
        f"lag(probabilidad) {_CLIENT_RUN_WINDOW} AS previous_probabilidad"
    )
    is_flagged, was_flagged = (
        meets_threshold(name, threshold)
        for name in ("probabilidad", "previous_probabilidad")
    )
    scores = valid_scores.selectExpr(
        "id_cliente", "fecha_corrida", "probabilidad", previous_score_expr
    )
    return scores.filter(f"{is_flagged} AND {was_flagged} IS NOT TRUE")


def compute_warning_lead_times(
    valid_scores: DataFrame, accounts: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the early-warning outcome and lead time in days for each logged default.

    The ``outcome`` is 'warned' if the client's last score before the default was flagged, 'cleared'
    if only an earlier one was, 'missed' if none was, and 'unscored' if there are no prior scores.
    Lead time is measured from the start of the client's final streak of flagged scores.
    """
    is_flagged = meets_threshold("probabilidad", threshold)
    defaults = accounts.filter("default_date IS NOT NULL").select(
        "id_cliente", "default_date"
    )
    join_condition = expr("scored = id_cliente AND fecha_corrida < default_date")
    last_unflagged_date = (
        f"max(if({is_flagged}, NULL, fecha_corrida)) OVER (PARTITION BY id_cliente)"
    )
    agg_exprs = exprs(
        "count(scored) AS n_runs",
        "max_by(probabilidad, fecha_corrida) AS last_probabilidad",
        f"""CASE WHEN count(scored) = 0 THEN 'unscored'
                 WHEN max_by({is_flagged}, fecha_corrida) THEN 'warned'
                 WHEN bool_or({is_flagged}) THEN 'cleared' ELSE 'missed' END AS outcome""",
        "min(if(fecha_corrida <= last_calm, NULL, fecha_corrida)) AS flagged_since",
    )
    return (
        defaults.join(
            valid_scores.withColumnRenamed("id_cliente", "scored"),
            join_condition,
            "left",
        )
        .selectExpr("*", f"{last_unflagged_date} AS last_calm")
        .groupBy("id_cliente", "default_date")
        .agg(*agg_exprs)
        .selectExpr("*", "datediff(default_date, flagged_since) AS lead_days")
    )


def compute_score_drift(
    valid_scores: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the PSI and newly flagged and cleared client counts between consecutive runs.

    The unpartitioned windows process only aggregated counts, a few dozen rows per pair of runs.
    """
    flag_expr = f"int({meets_threshold('probabilidad', threshold)})"
    transitions = valid_scores.selectExpr(
        "fecha_corrida",
        f"lag(fecha_corrida) {_CLIENT_RUN_WINDOW} AS last_scored",
        f"{flag_expr} - lag({flag_expr}) {_CLIENT_RUN_WINDOW} AS move",
        f"least({threshold_index('probabilidad', DRIFT_BINS)}, {DRIFT_BINS - 1}) AS bin",
    )
    previous_run_expr = """max(fecha_corrida) OVER (ORDER BY unix_date(fecha_corrida)
                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_run"""
    bin_shares = {
        f"share_{k}": smoothed_proportion(
            f"sum(if(bin = {k}, n, 0))", "sum(n)", DRIFT_BINS
        )
        for k in range(DRIFT_BINS)
    }
    agg_exprs = exprs(
        "sum(n) AS n_clients",
        "sum(if(last_scored = previous_run AND move = 1, n, 0)) AS n_newly_flagged",
        "sum(if(last_scored = previous_run AND move = -1, n, 0)) AS n_cleared",
        *(f"{share} AS {name}" for name, share in bin_shares.items()),
    )
    psi_terms = (
        psi_term(name, f"lag({name}) OVER (ORDER BY fecha_corrida)")
        for name in bin_shares
    )
    return (
        transitions.groupBy(*transitions.columns)
        .agg(*exprs("count(*) AS n", previous_run_expr))
        .groupBy("fecha_corrida", "previous_run")
        .agg(*agg_exprs)
        .selectExpr("*", f"{' + '.join(psi_terms)} AS psi")
        .filter("previous_run IS NOT NULL")
        .drop(*bin_shares)
    )


def get_latest_run(scores: DataFrame) -> DataFrame:
    """Return the valid scores from the latest run that has any."""
    return get_valid_scores(
        scores.filter(col("fecha_corrida") == _latest_run_date(scores))
    )


def get_earlier_runs(scores: DataFrame) -> DataFrame:
    """Return the valid scores from all runs before the one selected by ``get_latest_run``."""
    return get_valid_scores(
        scores.filter(col("fecha_corrida") < _latest_run_date(scores))
    )


def build_branch_watchlist(
    run_scores: DataFrame,
    clients: DataFrame,
    top_n: int = 20,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Rank each branch's riskiest flagged clients in a run, with score times limit as ``exposure``.

    Spark keeps only the ``top_n`` rows per branch in each task before the shuffle, so large
    branches do not cause skew.
    """
    rank_expr = """row_number() OVER (PARTITION BY sucursal
              ORDER BY probabilidad DESC, limite DESC NULLS LAST, id_cliente) AS rank"""
    limits = clients.selectExpr(
        "id_cliente", "sucursal", "limite_distribuidor AS limite"
    )
    return (
        run_scores.filter(meets_threshold("probabilidad", threshold))
        .join(limits, "id_cliente")
        .selectExpr("id_cliente", "sucursal", rank_expr, "probabilidad", "limite")
        .filter(f"rank <= {top_n}")
        .selectExpr("*", "probabilidad * limite AS exposure")
    )


def _latest_run_date(scores: DataFrame) -> Column:
    return scores.filter(IS_VALID_SCORE).selectExpr("max(fecha_corrida)").scalar()
