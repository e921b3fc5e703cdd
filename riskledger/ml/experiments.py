"""Experiments that fit multiple random forests to evaluate modelling choices."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import astuple
from datetime import date, timedelta
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskledger.config import DELINQUENT, SCORING_WINDOW, FeatureWindow
from riskledger.functions.sql import exprs, literal
from riskledger.ml.examples import (
    count_by_class,
    has_both_classes,
    repartition_deterministically,
)
from riskledger.ml.forest import (
    DEFAULT_FOREST_PARAMS,
    ForestParams,
    fit_forest,
    with_scores,
)
from riskledger.ml.scaling import assemble_features
from riskledger.operators.joins import union_all
from riskledger.operators.metrics import ranking_quality
from riskledger.operators.sampling import train_test_split
from riskledger.plans.daily import recent_days
from riskledger.plans.features import OUTCOME_DAYS, build_feature_matrix
from riskledger.session import materialize, run_concurrently, create_small_dataframe

CANDIDATE_WINDOWS = tuple(
    FeatureWindow(*days) for days in product((30, 60), (0, 7, 30), (6, 10))
)


class _Trial(NamedTuple):
    train_sizes: Counter[int]
    test_sizes: Counter[int]
    # None if the train or test set is missing a class, so metrics cannot be computed.
    scored: DataFrame | None


def compare_windows(
    daily_df: DataFrame,
    windows: Sequence[FeatureWindow] = CANDIDATE_WINDOWS,
    params: ForestParams = DEFAULT_FOREST_PARAMS,
) -> DataFrame:
    """Report labelled client coverage, test accuracy and test AUC for each feature window.

    ``daily_df`` holds the active days in the training data. Only days within the longest lookback
    are materialized, once for all trials. Each client gets the same split in every trial.
    """
    spark = daily_df.sparkSession
    lookback_days = max(window.window_days + window.blackout_days for window in windows)
    recent_df = materialize(recent_days(daily_df, lookback_days))

    def run_trial(window: FeatureWindow) -> _Trial:
        matrix = assemble_features(
            build_feature_matrix(recent_df, window), window.features
        )
        examples = matrix.selectExpr("id_cliente", "estatus_cli AS truth", "features")
        split_df = materialize(train_test_split(examples, "id_cliente"))
        train_df = split_df.filter("split = 'train'")
        test_df = split_df.filter("split = 'test'")
        return _fit_and_score(
            train_df, test_df, params, len(window.features), ["id_cliente"]
        )

    trials = run_concurrently(spark, run_trial, windows)
    rows = []
    for window, trial, metrics in zip(windows, trials, _evaluate_trials(trials)):
        class_counts = trial.train_sizes + trial.test_sizes
        coverage = class_counts.total(), class_counts[DELINQUENT], len(window.features)
        rows.append((*astuple(window), *coverage, *metrics))
    schema = """window_days int, blackout_days int, bucket_days int, n_clients bigint,
                n_delinquent bigint, n_features int, test_accuracy double, test_auc double"""
    return create_small_dataframe(spark, rows, schema)


def backtest(
    snapshots: DataFrame,
    cutoffs: Sequence[date],
    params: ForestParams = DEFAULT_FOREST_PARAMS,
    window: FeatureWindow = SCORING_WINDOW,
    outcome_days: int = OUTCOME_DAYS,
) -> DataFrame:
    """Compute the AUC at each cut-off, training only on snapshots with outcomes known by then."""
    spark = snapshots.sparkSession
    keys = ["cutoff", "id_cliente"]
    vectors = assemble_features(snapshots, window.features)
    examples = materialize(vectors.selectExpr(*keys, "defaulted AS truth", "features"))

    def run_trial(cutoff: date) -> _Trial:
        train_df = examples.filter(
            f"cutoff <= {literal(cutoff - timedelta(days=outcome_days))}"
        )
        test_df = examples.filter(f"cutoff = {literal(cutoff)}")
        return _fit_and_score(train_df, test_df, params, len(window.features), keys)

    trials = run_concurrently(spark, run_trial, cutoffs)
    rows = [
        (cutoff, train_sizes.total(), test_sizes.total(), test_sizes[DELINQUENT], auc)
        for cutoff, (train_sizes, test_sizes, _), (_, auc) in zip(
            cutoffs, trials, _evaluate_trials(trials)
        )
    ]
    schema = "cutoff date, n_train bigint, n_test bigint, n_test_defaulted bigint, auc double"
    return create_small_dataframe(spark, rows, schema)


def _fit_and_score(
    train_df: DataFrame,
    test_df: DataFrame,
    params: ForestParams,
    n_features: int,
    keys: Sequence[str],
) -> _Trial:
    train_sizes = count_by_class(train_df)
    test_sizes = count_by_class(test_df)
    if not (has_both_classes(train_sizes) and has_both_classes(test_sizes)):
        return _Trial(train_sizes, test_sizes, None)
    forest = fit_forest(
        repartition_deterministically(train_df, train_sizes.total(), keys),
        params,
        n_features,
    )
    return _Trial(train_sizes, test_sizes, with_scores(forest, test_df))


def _evaluate_trials(
    trials: Sequence[_Trial],
) -> list[tuple[float | None, float | None]]:
    scored_dfs = [
        trial.scored.selectExpr(f"{trial_id} AS trial", "truth", "score", "predicted")
        for trial_id, trial in enumerate(trials)
        if trial.scored is not None
    ]
    if not scored_dfs:
        return [(None, None)] * len(trials)
    predictions = materialize(union_all(scored_dfs))
    accuracy = dict(
        predictions.groupBy("trial")
        .agg(*exprs("avg(int(predicted = truth))"))
        .collect()
    )
    auc = dict(ranking_quality(predictions, ["trial"]).select("trial", "auc").collect())
    return [
        (accuracy.get(trial_id), auc.get(trial_id)) for trial_id in range(len(trials))
    ]
