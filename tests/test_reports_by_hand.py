"""Boundary-case tests for reports, using small portfolios with hand-computed results."""

from __future__ import annotations

from datetime import date
from math import log

import pytest

from riskledger.queries import features, ledger, monitoring, portfolio, profiles
from riskledger.sources.schemas import (
    CHANGES,
    HISTORY,
    MASTER,
    PAST_SCORES,
    PAYMENTS,
    VOUCHERS,
)
from tests.support import assert_same_rows, write_tables

JULY = date(2024, 7, 31)
AUGUST = date(2024, 8, 31)
SEPTEMBER = date(2024, 9, 30)


@pytest.fixture
def report(spark, tmp_path):
    """Run a query on the given rows, adding sequence numbers to the four source tables."""

    def run_query(
        query, master=(), changes=(), vouchers=(), payments=(), history=(), scores=()
    ):
        sources = {
            MASTER: master,
            CHANGES: changes,
            VOUCHERS: vouchers,
            PAYMENTS: payments,
        }
        tables = {
            name: [(n, *row) for n, row in enumerate(rows)]
            for name, rows in sources.items()
        }
        return query(
            spark,
            write_tables(tmp_path, tables | {HISTORY: history, PAST_SCORES: scores}),
        )

    return run_query


def account(client, enrolled="2024-01-01", status="ACTIVO", limit=100, branch="N"):
    return client, enrolled, status, limit, branch


def status(client, day, new_status):
    return client, day, 100, 100, None, None, new_status


def limit(client, day, old_limit, new_limit):
    return client, day, old_limit, new_limit, None, None, "ACTIVO"


def make_event(client, day, event_type, amount, label=0):
    return client, day, event_type, amount, 100, label, "N", "ledger.csv"


def labelled(*labels):
    return [
        account(n, status="GESTORIA" if label else "ACTIVO")
        for n, label in enumerate(labels)
    ]


def test_roll_rates_include_month_end_and_use_last_change_per_day(report):
    rates = report(
        portfolio.status_roll_rates,
        [account(1), account(2, "2024-01-31"), account(3, "2024-02-01")],
        [
            status(1, "2024-02-29", "BAJA"),
            status(1, "2024-02-29", "BLOQUEADO"),
            status(1, "2024-03-05", None),
            status(2, "2024-03-01", "GESTORIA"),
        ],
    )
    expected = [
        (date(2024, 2, 29), "ACTIVO", "BLOQUEADO", 1, 0.5),
        (date(2024, 2, 29), "ACTIVO", "ACTIVO", 1, 0.5),
        (date(2024, 3, 31), "BLOQUEADO", "BLOQUEADO", 1, 1.0),
        (date(2024, 3, 31), "ACTIVO", "GESTORIA", 1, 0.5),
        (date(2024, 3, 31), "ACTIVO", "ACTIVO", 1, 0.5),
    ]
    assert_same_rows(rates.filter("month_end < '2024-04-01'"), expected)


def test_vintages_stop_at_year_end_and_ignore_current_status(report):
    master = [
        account(1, "2024-11-01"),
        account(2, "2024-11-30"),
        account(3, "2024-11-15"),
    ]
    master += [account(4, "2024-11-02", "JURIDICO"), account(5, "2024-12-31")]
    default_dates = {1: "2024-11-30", 2: "2024-12-01", 3: "2025-01-01"}
    changes = [status(client, day, "GESTORIA") for client, day in default_dates.items()]
    expected = [
        (date(2024, 11, 1), 0, 4, 1, 0.25),
        (date(2024, 11, 1), 1, 4, 2, 0.5),
        (date(2024, 12, 1), 0, 1, 0, 0.0),
    ]
    assert_same_rows(report(portfolio.vintage_delinquency, master, changes), expected)


def test_survival_counts_client_as_at_risk_on_censoring_day(report):
    master = [
        account(1),
        account(2),
        account(3, "2024-12-21"),
        account(4, "2024-12-22"),
    ]
    default_dates = {1: "2024-01-11", 2: "2024-01-21", 4: "2025-01-01", 5: "2024-01-01"}
    changes = [status(client, day, "JURIDICO") for client, day in default_dates.items()]
    curve = report(
        portfolio.time_to_delinquency, [*master, account(5, branch=None)], changes
    )
    assert_same_rows(
        curve, [("N", 10, 3, 1, 2 / 3), ("N", 20, 1, 1, 0.0), (None, 0, 1, 1, 0.0)]
    )


def test_feature_drift_assigns_boundary_value_to_lower_bin(report):
    history = [make_event(1, 40, "CM", 10), make_event(2, 40, "CM", 20)]
    history += [make_event(1, 47, "PAG", 1), make_event(2, 47, "PAG", 1)]
    history += [
        make_event(3, 40, "CM", 20, label=-1),
        make_event(4, 40, "CM", 21, label=-1),
    ]
    drift = report(features.feature_drift, history=history)
    # Smoothed bin counts (total 3.5) are 1.5, 1.5, 0.5 in training and 0.5, 1.5, 1.5 in scoring.
    expected = [
        ("cm_gpo_0", 15.0, 20.5, 3, 2 * log(3) / 3.5),
        ("pag_gpo_0", 0.0, 0.0, 2, 0.0),
    ]
    assert_same_rows(drift.filter("feature IN ('cm_gpo_0', 'pag_gpo_0')"), expected)


def test_score_drift_assigns_boundary_score_to_upper_bin_and_skips_invalid_run(report):
    scores = [(1, JULY, 0.49), (2, JULY, 0.9), (1, AUGUST, -1.0)]
    scores += [(1, SEPTEMBER, 0.5), (2, SEPTEMBER, 0.1), (2, SEPTEMBER, 1.0)]
    # One client moves up a bin, so two smoothed bin counts differ: 1.5 vs. 0.5 out of 7.
    expected = [(SEPTEMBER, JULY, 2, 1, 0, 2 * log(3) / 7)]
    assert_same_rows(report(monitoring.score_drift, scores=scores), expected)


def test_threshold_sweep_is_inclusive_and_breaks_ties_by_lowest_threshold(report):
    scores = [(0, JULY, 0.29), (1, JULY, 0.57), (2, JULY, 0.8)]
    sweep = report(monitoring.threshold_sweep, labelled(0, 1, 1), scores=scores)
    expected = [
        (JULY, 29, 2, 1, 0, 0, 2 / 3, 1.0, 0.8, False),
        (JULY, 30, 2, 0, 0, 1, 1.0, 1.0, 1.0, True),
        (JULY, 57, 2, 0, 0, 1, 1.0, 1.0, 1.0, False),
        (JULY, 58, 1, 0, 1, 1, 1.0, 0.5, 2 / 3, False),
        (JULY, 100, 0, 0, 2, 1, 0.0, 0.0, 0.0, False),
    ]
    assert_same_rows(sweep.filter("threshold_pct IN (29, 30, 57, 58, 100)"), expected)


def test_decile_gains_break_ties_by_client_id_and_omit_empty_deciles(report):
    scores = [(0, JULY, 0.1), (1, JULY, 0.6), (2, JULY, 0.6), (3, JULY, 0.9)]
    expected = [
        (JULY, 1, 1, 1, 0.9, 1.0, 0.5),
        (JULY, 3, 1, 0, 0.6, 0.0, 0.5),
        (JULY, 6, 1, 1, 0.6, 1.0, 1.0),
        (JULY, 8, 1, 0, 0.1, 0.0, 1.0),
    ]
    gains = report(monitoring.score_decile_gains, labelled(0, 0, 1, 1), scores=scores)
    assert_same_rows(gains, expected)


def test_limit_history_merges_consecutive_equal_limits_and_keeps_nulls(report):
    changes = [
        limit(1, "2024-01-05", 100, 300),
        limit(1, "2024-01-05", 300, 200),
        limit(1, "2024-01-06", 200, 300),
        limit(1, "2024-01-07", 900, 900),
        limit(1, "2024-01-08", 300, None),
        limit(1, "2023-12-31", 1, 2),
    ]
    expected = [
        (1, date(2024, 1, 5), date(2024, 1, 8), 300),
        (1, date(2024, 1, 8), None, None),
    ]
    assert_same_rows(report(ledger.limit_history, [account(1)], changes), expected)


def test_balance_equal_to_limit_is_not_over_limit(report):
    utilisation = report(
        ledger.limit_utilisation,
        [account(1)],
        [limit(1, "2024-01-04", 100, 0)],
        [(1, "2024-01-01", "DV", 100), (1, "2024-01-02", "DV", 1)],
        [(1, "2024-01-03", "P", 151), (1, "2024-01-03", "BOD", 7)],
    )
    expected = [
        (1, 0, 100, 100, 1.0, False),
        (1, 1, 101, 100, 1.01, True),
        (1, 2, -50, 100, -0.5, False),
        (1, 3, -50, 0, None, False),
    ]
    assert_same_rows(utilisation, expected)


def test_payment_gaps_count_only_days_with_positive_payments(report):
    history = [make_event(1, day, "PAG", 5) for day in (0, 0, 3, 13)] + [
        make_event(1, 20, "PAG", 0)
    ]
    history += [make_event(2, 4, "PAG", 5), make_event(3, 4, "BOD", 5)]
    expected = [(1, 3, 10, 6.5, 7), (2, 1, None, None, 0), (3, 0, None, None, None)]
    assert_same_rows(report(profiles.payment_gaps, history=history), expected)


def test_rolling_activity_includes_29_preceding_days(report):
    history = [
        make_event(1, 0, "Canje Vale", 40),
        make_event(1, 29, "PAG", 10),
        make_event(1, 30, "PAG", None),
    ]
    expected = [
        (1, 0, 1, 40, 0, 0.0),
        (1, 29, 2, 40, 10, 0.25),
        (1, 30, 2, 0, 10, None),
    ]
    assert_same_rows(report(profiles.rolling_activity, history=history), expected)


def test_label_leakage_includes_day_of_default(report):
    default_dates = {1: "2024-02-10", 2: "2024-02-11", 3: "2024-01-02"}
    audit = report(
        features.label_leakage_audit,
        [account(1), account(2), account(3), account(4, status="GESTORIA"), account(5)],
        [status(client, day, "JURIDICO") for client, day in default_dates.items()],
        payments=[(client, "2024-02-10", "PAG", 1) for client in range(1, 6)],
    )
    expected = [
        (1, 40, 40, 1, 1),
        (2, 40, 41, 0, 0),
        (3, 40, 1, 30, 40),
        (4, 40, None, None, None),
    ]
    assert_same_rows(audit, expected)


def test_rollup_counts_distinct_clients_and_separates_null_branch_from_total(report):
    rollup = report(
        portfolio.branch_portfolio_rollup,
        [account(1, status="GESTORIA"), account(2, branch=None)],
        vouchers=[(1, "2024-01-31", "DV", 50)],
        payments=[
            (1, "2024-02-01", "P", 20),
            (1, "2024-02-01", "P", None),
            (2, "2024-02-01", "B", 3),
        ],
    )
    expected = [
        ("month", "N", date(2024, 1, 1), 1, 1, 1, 50, 0, 0),
        ("month", "N", date(2024, 2, 1), 2, 1, 1, 0, 20, 0),
        ("month", None, date(2024, 2, 1), 1, 1, 0, 0, 0, 3),
        ("branch", "N", None, 3, 1, 1, 50, 20, 0),
        ("branch", None, None, 1, 1, 0, 0, 0, 3),
        ("all", None, None, 4, 2, 1, 50, 20, 3),
    ]
    assert_same_rows(rollup, expected)


def test_debt_at_risk_is_computed_as_of_each_run_date(report):
    actual = report(
        monitoring.debt_at_risk,
        master=[account(1), account(2), account(3, branch=None), account(4)],
        changes=[status(1, "2024-08-31", "JURIDICO")],
        vouchers=[
            *((client, "2024-07-31", "DV", 100) for client in (1, 2, 3, 4)),
            (2, "2024-07-01", "DV", -50),
            (2, "2024-09-01", "DV", 900),
        ],
        payments=[(2, "2024-08-31", "P", 60), (4, "2024-07-01", "PAG", 100)],
        scores=[
            (1, JULY, 0.5),
            (1, AUGUST, 0.9),
            (2, AUGUST, 0.25),
            (3, SEPTEMBER, None),
        ],
    )
    expected = [
        (JULY, "N", "flagged", 1, 100, 50.0, 100),
        (JULY, "N", "unscored", 1, 100, None, 0),
        (JULY, None, "unscored", 1, 100, None, 0),
        (AUGUST, "N", "defaulted", 1, 100, 90.0, 0),
        (AUGUST, "N", "unflagged", 1, 40, 10.0, 0),
        (AUGUST, None, "unscored", 1, 100, None, 0),
    ]
    assert_same_rows(actual, expected)


def test_recovery_is_capped_at_exposure_at_default(report):
    actual = report(
        portfolio.default_recovery,
        master=map(account, (1, 2, 3, 4)),
        changes=[
            *(status(client, "2024-07-31", "GESTORIA") for client in (1, 2, 3)),
            status(1, "2024-07-31", "ACTIVO"),
            status(1, "2024-09-30", "ACTIVO"),
            status(1, "2024-10-01", "JURIDICO"),
            status(4, "2025-01-01", "JURIDICO"),
        ],
        vouchers=[
            (c, day, "DV", 100) for c in (1, 2) for day in ("2024-07-31", "2024-08-01")
        ],
        payments=[
            (1, "2024-07-31", "P", 20),
            (1, "2024-08-31", "P", 80),
            (1, "2024-09-30", "P", 5),
            (2, "2024-12-31", "P", 25),
            (2, "2025-01-01", "P", 75),
            (3, "2024-08-31", "P", 9),
        ],
    )
    expected = [
        (1, JULY, 80, 80, 1.0, AUGUST, SEPTEMBER),
        (2, JULY, 100, 25, 0.25, None, None),
        (3, JULY, 0, 0, None, None, None),
    ]
    assert_same_rows(actual, expected)


def test_model_coverage_assigns_first_matching_outcome(report):
    days = {
        4: "2024-02-07",
        5: "2024-02-06",
        6: "2024-02-07",
        7: "2024-01-30",
        8: "2024-01-31",
    }
    actual = report(
        portfolio.model_coverage,
        master=[
            account(1, enrolled="soon"),
            *map(account, (2, 3, 5)),
            account(4, branch=""),
            account(6, branch=" "),
            *(account(client, status="BAJA", branch=None) for client in (7, 8)),
        ],
        payments=[
            (2, "2023-12-31", "P", 1),
            (3, "2024-05-01", " ", 1),
            (3, "2024-05-01", "P", None),
            *((client, day, "P", 1) for client, day in days.items()),
        ],
    )
    expected = [
        (1, 0, None, "bad_enrolment_date"),
        (2, 0, None, "no_events"),
        (3, 2, None, "incomplete_events"),
        (4, 1, 37, "no_branch"),
        (5, 1, 36, "short_history"),
        (6, 1, 37, "training"),
        (7, 1, 29, "short_history"),
        (8, 1, 30, "scoring"),
    ]
    assert_same_rows(
        actual.select("id_cliente", "n_events", "last_day", "outcome"), expected
    )
