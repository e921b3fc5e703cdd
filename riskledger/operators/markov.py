"""Absorption probabilities of a Markov chain estimated from observed transitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskledger.functions.sql import exprs, is_in
from riskledger.operators.joins import anti_join, lookup
from riskledger.session import materialize


def compute_absorption_probabilities(
    transitions: DataFrame, absorbing_states: Sequence[str], n_steps: int
) -> DataFrame:
    """Compute the cumulative absorption ``probability`` per ``state`` and number of ``steps``.

    ``transitions`` has the string columns ``state`` and ``target`` and a count ``n``. Transitions
    out of absorbing states are ignored, and states with no outgoing transitions get a self-loop.
    """
    return _propagate_with_joins(
        materialize(_build_transitions(transitions, absorbing_states)), n_steps
    )


def _build_transitions(
    transitions: DataFrame, absorbing_states: Sequence[str]
) -> DataFrame:
    """Return one row per transition, adding self-loops so that every state has at least one."""
    counts_df = materialize(
        transitions.groupBy("state", "target").agg(*exprs("sum(n) AS n"))
    )
    is_absorbing = is_in("state", absorbing_states)
    observed_df = counts_df.filter(f"NOT {is_absorbing}")
    states = counts_df.selectExpr("explode(array(state, target)) AS state").distinct()
    terminal_states = anti_join(states, observed_df.select("state").distinct(), "state")
    self_loops = terminal_states.selectExpr("state", "state AS target", "1 AS n")
    return observed_df.unionByName(self_loops).selectExpr(
        "*", f"double({is_absorbing}) AS absorbed"
    )


def _propagate_with_joins(transitions: DataFrame, n_steps: int) -> DataFrame:
    """Propagate absorption probabilities, appending one per step to each state's ``chances``.

    ``greatest`` keeps the probabilities non-decreasing despite rounding errors.
    """
    states = transitions.groupBy("state").agg(*exprs("array(max(absorbed)) AS chances"))
    for step in range(n_steps):
        targets = states.selectExpr("state AS target", f"chances[{step}] AS chance")
        by_state = lookup(transitions, targets, "target").groupBy("state")
        states = by_state.agg(*exprs("sum(n * chance) / sum(n) AS chance")).join(
            states, "state"
        )
        append_expr = (
            f"array_append(chances, greatest(chance, chances[{step}])) AS chances"
        )
        states = materialize(states.selectExpr("state", append_expr))
    return states.selectExpr(
        "state", "posexplode(chances) AS (steps, probability)"
    ).filter("steps > 0")
