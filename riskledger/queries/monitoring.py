"""Publishing, evaluating and monitoring the scores of past runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.jobs.latest_scores import LatestScoreStore
from riskledger.ml.calibration import (
    calibrate,
    fit_calibration,
    load_calibration,
    save_calibration,
)
from riskledger.operators import metrics
from riskledger.plans import exposure, scores
from riskledger.plans.accounts import build_accounts, deduplicate_client_master
from riskledger.session import create_scratch_dir
from riskledger.sources.predictions import write_predictions
from riskledger.sources.schemas import CHANGES, MASTER, PAST_SCORES
from riskledger.sources.tables import read_sources, read_table, read_tables

_RUN_KEY = ["fecha_corrida"]

# Map the generic metric column names to their domain-specific equivalents.
_METRIC_COLUMN_RENAMES = {
    "truth": "estatus_cli",
    "predicted": "prediccion",
    "n_cases": "n_clients",
    "n_positive": "n_delinquent",
}


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the threshold to the stored scores and publish each run as CSV."""
    valid_scores = scores.get_valid_scores(read_table(spark, data_dir, PAST_SCORES))
    return write_predictions(
        scores.apply_threshold(valid_scores), create_scratch_dir(spark)
    )


def latest_score_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the runs sequentially into a table holding each client's latest score."""
    store = LatestScoreStore(spark, create_scratch_dir(spark))
    store.apply_runs(read_table(spark, data_dir, PAST_SCORES))
    return store.read()


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix against the current labels."""
    matrix = metrics.confusion_matrix(_load_labelled_scores(spark, data_dir), _RUN_KEY)
    return matrix.withColumnsRenamed(_METRIC_COLUMN_RENAMES)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and accuracy for each run, per class and averaged."""
    return metrics.classification_report(
        _load_labelled_scores(spark, data_dir), _RUN_KEY
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per run and threshold."""
    return metrics.threshold_sweep(_load_labelled_scores(spark, data_dir), _RUN_KEY)


def score_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC, KS statistic and Brier score of each run."""
    quality = metrics.ranking_quality(_load_labelled_scores(spark, data_dir), _RUN_KEY)
    return quality.withColumnsRenamed(_METRIC_COLUMN_RENAMES)


def score_decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains and predicted and observed delinquency per run and score decile."""
    gains = metrics.decile_gains(
        _load_labelled_scores(spark, data_dir), _RUN_KEY, tie_breaker="id_cliente"
    )
    return gains.withColumnsRenamed(_METRIC_COLUMN_RENAMES)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a monotonic mapping from scores to observed delinquency rates."""
    return _fit_and_store_calibration(_load_labelled_scores(spark, data_dir))


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the latest run's scores using a saved mapping fitted on the earlier runs."""
    past_scores, master, changes = read_tables(
        spark, data_dir, PAST_SCORES, MASTER, CHANGES
    )
    labelled_scores = scores.build_labelled_scores(
        scores.get_earlier_runs(past_scores), build_accounts(master, changes)
    )
    return calibrate(
        scores.get_latest_run(past_scores), _fit_and_store_calibration(labelled_scores)
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score drift (PSI) and flag changes between consecutive runs."""
    return scores.compute_score_drift(
        scores.get_valid_scores(read_table(spark, data_dir, PAST_SCORES))
    )


def branch_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's 20 highest-risk flagged clients in the latest run."""
    past_scores, master = read_tables(spark, data_dir, PAST_SCORES, MASTER)
    return scores.build_branch_watchlist(
        scores.get_latest_run(past_scores), deduplicate_client_master(master)
    )


def warning_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each default was flagged in advance, and the lead time in days."""
    past_scores, master, changes = read_tables(
        spark, data_dir, PAST_SCORES, MASTER, CHANGES
    )
    return scores.compute_warning_lead_times(
        scores.get_valid_scores(past_scores), build_accounts(master, changes)
    )


def debt_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum debt as of each run by branch and state: defaulted, flagged, unflagged or unscored."""
    valid_scores = scores.get_valid_scores(read_table(spark, data_dir, PAST_SCORES))
    return exposure.compute_debt_at_risk(read_sources(spark, data_dir), valid_scores)


def _fit_and_store_calibration(labelled_scores: DataFrame) -> DataFrame:
    calibration_dir = create_scratch_dir(labelled_scores.sparkSession)
    save_calibration(fit_calibration(labelled_scores), calibration_dir)
    return load_calibration(labelled_scores.sparkSession, calibration_dir)


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    past_scores, master, changes = read_tables(
        spark, data_dir, PAST_SCORES, MASTER, CHANGES
    )
    return scores.build_labelled_scores(
        scores.get_valid_scores(past_scores), build_accounts(master, changes)
    )
