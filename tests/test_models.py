"""Tests for model fitting and calibration against reference implementations on synthetic data."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskledger.config import FeatureWindow
from riskledger.ml.baseline import fit_logistic_baseline
from riskledger.ml.calibration import calibrate, fit_calibration
from riskledger.ml.examples import TrainingSet
from riskledger.ml.forest import Forest, ForestParams, fit_forest, with_scores
from riskledger.ml.segments import segment_clients
from riskledger.session import create_small_dataframe
from tests.support import assert_same_rows, collect_rows

WINDOW = FeatureWindow(window_days=12, blackout_days=3, bucket_days=6)
FEATURES = WINDOW.features
SMALL_FOREST = ForestParams(max_depth=4, max_features="all", n_trees=8)


@pytest.fixture(scope="module")
def clients() -> pd.DataFrame:
    """Clients with one predictive feature (``cm_gpo_0``), constant bonuses and one outlier."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.normal(0, 100, (600, len(FEATURES))).round(), columns=FEATURES
    )
    pdf[["bod_gpo_0", "bod_gpo_1"]] = 0.1
    pdf.loc[0, "pag_gpo_0"] = 1e6
    pdf["estatus_cli"] = (pdf.cm_gpo_0 + rng.normal(0, 30, len(pdf)) > 40).astype(
        "int32"
    )
    return pdf.rename_axis("id_cliente").reset_index()


def to_matrix_df(spark, clients: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(clients, preserve_index=False))


def log_standardize(clients: pd.DataFrame) -> np.ndarray:
    values = clients[FEATURES].to_numpy()
    logs = np.sign(values) * np.log1p(np.abs(values))
    return (logs - logs.mean(0)) / np.where(np.ptp(logs, axis=0) == 0, 1, logs.std(0))


@pytest.fixture(scope="module")
def matrix(spark, clients):
    return to_matrix_df(spark, clients)


@pytest.fixture(scope="module")
def data(matrix) -> TrainingSet:
    return TrainingSet.from_matrix(matrix, WINDOW)


def test_features_per_split_rounds_down():
    param_sets = (ForestParams(5, strategy, 10) for strategy in ("sqrt", "log2", "all"))
    assert [params.features_per_split(30) for params in param_sets] == [5, 4, 30]


def test_forest_trees_are_lazy_and_cached(data):
    forest = fit_forest(data.train(), SMALL_FOREST, data.n_features)
    with_scores(forest, data.test).collect()
    assert "trees" not in vars(forest)
    assert len(forest.trees) == SMALL_FOREST.n_trees and forest.trees is forest.trees
    assert not isinstance(Forest.trees, property)


def test_logistic_baseline_matches_newtons_method(clients, matrix):
    x = np.column_stack([log_standardize(clients), np.ones(len(clients))])
    ridge = np.diag([0.01] * len(FEATURES) + [0])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - clients.estatus_cli) / len(x) + ridge @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(x) + ridge, gradient)

    actual = dict(collect_rows(fit_logistic_baseline(matrix, FEATURES)))
    assert actual == pytest.approx(
        dict(zip([*FEATURES, "intercept"], np.exp(weights))), rel=1e-6
    )
    assert actual["bod_gpo_0"] == 1
    assert fit_logistic_baseline(matrix.where("estatus_cli = 1"), FEATURES).isEmpty()


def test_segments_are_ordered_by_size_and_report_centroid_distance(clients, matrix):
    actual = segment_clients(matrix, FEATURES).toPandas().sort_values("id_cliente")
    points = log_standardize(clients)
    segment = actual.segment.to_numpy()
    centroids = np.array([points[segment == k].mean(0) for k in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(actual.distance) == pytest.approx(
        list(distances[range(len(points)), segment])
    )
    assert (distances.argmin(1) == segment).mean() >= 0.98
    assert list(np.bincount(segment)) == sorted(np.bincount(segment), reverse=True)


@pytest.mark.parametrize("kinds", [[], [3], [4, 3, 4, 3, 5, 5, 5]])
def test_identical_clients_share_a_segment_on_small_inputs(spark, clients, kinds):
    copies = clients.iloc[kinds].assign(id_cliente=np.arange(len(kinds)))
    actual = segment_clients(to_matrix_df(spark, copies), FEATURES).drop("estatus_cli")
    by_size = [kind for kind, _ in Counter(kinds).most_common()]
    assert_same_rows(
        actual, [(i, by_size.index(kind), 0.0) for i, kind in enumerate(kinds)]
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("n_cases", [0, 1, 900])
def test_calibration_matches_isotonic_min_max_formula(spark, n_cases):
    rng = np.random.default_rng(1)
    scores = rng.choice([0.0, 1e-300, *[0.5] * 20, 1.0, *rng.random(40)], n_cases)
    labels = (rng.random(n_cases) < np.abs(scores - 0.2)).astype(int)
    levels = np.unique(scores)

    def positive_rate(low: float, high: float) -> float:
        return labels[(low <= scores) & (scores <= high)].mean()

    expected = [
        (
            level,
            (scores == level).sum(),
            labels[scores == level].sum(),
            max(
                min(positive_rate(low, high) for high in levels[i:])
                for low in levels[: i + 1]
            ),
        )
        for i, level in enumerate(levels)
    ]
    df = create_small_dataframe(
        spark, list(zip(scores, labels)), "score double, truth int"
    )
    assert_same_rows(fit_calibration(df), expected)


def test_calibrate_applies_step_function_to_new_scores(spark):
    steps = [(0.2, 0.1), (0.4, 0.1), (0.6, 0.8)]
    mapping = create_small_dataframe(
        spark, steps, "probabilidad double, calibrated double"
    )
    expected = [(0.0, 0.1), (0.2, 0.1), (0.59, 0.1), (0.6, 0.8), (1.0, 0.8)]
    scores = create_small_dataframe(
        spark, [row[:1] for row in expected], "probabilidad double"
    )
    assert_same_rows(calibrate(scores, mapping), expected)
    assert_same_rows(
        calibrate(scores, mapping.limit(0)), [(row[0], None) for row in expected]
    )
