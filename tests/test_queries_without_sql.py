"""Tests for approximate, sampled and model-based queries against exact DuckDB results."""

from __future__ import annotations

import bisect
import math
from collections import Counter

import numpy as np
import pytest

from riskledger.queries import (
    features_sql,
    models,
    monitoring,
    monitoring_sql,
    portfolio,
    profiles,
    sources_sql,
)
from tests.support import assert_same_rows, collect_rows, run_sql

TRAINING_LABELS = (
    f"SELECT id_cliente, estatus_cli FROM ({features_sql.TRAINING_FEATURES})"
)


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def pool_adjacent_violators(levels: list[tuple[float, int, int]]) -> list[float]:
    """Fit non-decreasing rates to (score, total, delinquent) tuples sorted by ascending score."""
    blocks = []
    for _, total, delinquent in levels:
        block = np.array([1, total, delinquent])
        while blocks and blocks[-1][2] * block[1] > block[2] * blocks[-1][1]:
            block += blocks.pop()
        blocks.append(block)
    return [
        delinquent / total
        for n_levels, total, delinquent in blocks
        for _ in range(n_levels)
    ]


def get_score_levels(data_dir: str, condition: str = "true") -> list[tuple]:
    sql = f"""SELECT probabilidad, count(*), count(*) FILTER (estatus_cli = 1)
              FROM ({monitoring_sql.LABELLED_SCORES}) WHERE {condition} GROUP BY 1 ORDER BY 1"""
    return collect_rows(run_sql(data_dir, sql))


def test_approx_active_clients_are_within_three_percent(spark, data_dir):
    sql = f"""
    WITH active AS (SELECT DISTINCT sucursal, fecha, id_cliente FROM ({sources_sql.VALID_FACTS})
                    WHERE source != 'bitacora_cambios')
    SELECT d.sucursal, d.fecha, count(DISTINCT id_cliente)
    FROM (SELECT DISTINCT sucursal, fecha FROM active) d
    JOIN active a ON a.sucursal IS NOT DISTINCT FROM d.sucursal
     AND d.fecha - a.fecha BETWEEN 0 AND 29
    GROUP BY ALL
    """
    expected = {row[:2]: row[2] for row in collect_rows(run_sql(data_dir, sql))}
    actual = {
        row[:2]: row[2]
        for row in collect_rows(portfolio.approx_active_clients(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=0.03)


def test_approx_amount_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = """SELECT evento, estatus_cli, list(monto ORDER BY monto) FROM bitacora_historica
               WHERE evento IS NOT NULL AND monto IS NOT NULL GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in collect_rows(run_sql(data_dir, sql))}
    actual = collect_rows(profiles.approx_amount_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in actual) == dict.fromkeys(groups, 6)
    for event, label, percentile, n_rows, amount in actual:
        amounts = groups[event, label]
        min_rank = bisect.bisect_left(amounts, amount) + 1
        max_rank = bisect.bisect(amounts, amount)
        tolerance = 1 + n_rows / 1000
        assert n_rows == len(amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= n_rows * percentile / 100 <= max_rank + tolerance


def test_split_and_folds_cover_all_training_clients(spark, data_dir):
    split = models.train_test_split(spark, data_dir).toArrow()
    folds = models.stratified_folds(spark, data_dir).toArrow()
    labels = run_sql(data_dir, TRAINING_LABELS)
    assert_same_rows(split.drop(["split"]), labels)
    assert_same_rows(folds.drop(["fold"]), labels)

    n = len(labels)
    assert abs(split["split"].to_pylist().count("test") - 0.3 * n) <= 1 + 2 * math.sqrt(
        n
    )
    assert set(Counter(folds["fold"].to_pylist()).values()) <= {n // 10, n // 10 + 1}


def test_calibration_matches_pool_adjacent_violators(spark, data_dir):
    levels = get_score_levels(data_dir)
    expected = [
        (*level, rate) for level, rate in zip(levels, pool_adjacent_violators(levels))
    ]
    assert_same_rows(monitoring.score_calibration(spark, data_dir), expected)


def test_latest_run_is_calibrated_on_earlier_runs(spark, data_dir):
    predictions_sql = monitoring_sql.EXPORT_PREDICTIONS
    latest_run_sql = f"(SELECT max(fecha_corrida) FROM ({predictions_sql}))"
    levels = get_score_levels(data_dir, f"fecha_corrida < {latest_run_sql}")
    boundaries = [level[0] for level in levels]
    rates = pool_adjacent_violators(levels)
    scores = run_sql(
        data_dir, f"FROM ({predictions_sql}) WHERE fecha_corrida = {latest_run_sql}"
    )
    expected = [
        (run_date, client, score, rates[max(bisect.bisect(boundaries, score) - 1, 0)])
        for run_date, client, _, score in collect_rows(scores)
    ]
    assert_same_rows(monitoring.calibrated_scores(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "clients"),
    [
        (models.train_model, features_sql.TRAINING_FEATURES),
        (models.score_clients, features_sql.SCORING_FEATURES),
        (
            models.predict_delinquency,
            f"FROM ({features_sql.FEATURE_MATRIX}) WHERE estatus_cli < 0",
        ),
        (models.client_segments, features_sql.FEATURE_MATRIX),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_models_return_finite_values_for_all_edge_case_clients(
    spark, awkward_dir, query, clients
):
    actual = query(spark, awkward_dir).toArrow()
    expected = run_sql(awkward_dir, clients)
    assert_same_rows(actual.select(["id_cliente"]), expected.select(["id_cliente"]))
    assert np.isfinite(actual.columns[-1].to_numpy()).all()


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (models.cross_validate_forest, 10),
        (models.grid_search_forest, 48),
        (models.feature_importances, 30),
        (models.permutation_importances, 6),
        (models.logistic_baseline, 31),
    ],
)
def test_model_reports_are_complete_on_edge_case_tables(
    spark, awkward_dir, query, n_rows
):
    report = query(spark, awkward_dir).toPandas()
    assert len(report) == n_rows and report.notna().all(axis=None)


def test_score_reasons_cover_exactly_the_flagged_clients(spark, awkward_dir):
    reasons = models.score_reasons(spark, awkward_dir).where("rank = 1")
    flagged = (
        models.score_clients(spark, awkward_dir)
        .where("prediccion = 1")
        .drop("prediccion")
    )
    assert not flagged.isEmpty()
    assert_same_rows(reasons.select(*flagged.columns), flagged)
