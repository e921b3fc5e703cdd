"""Scoring jobs that flag undetermined clients who are likely to become delinquent."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from riskledger.config import (
    DEFAULT_RULES,
    DEFAULT_THRESHOLD,
    TRAINING_WINDOW,
    FeatureWindow,
    Rules,
    require_valid_threshold,
)
from riskledger.errors import SettingError
from riskledger.jobs.ledger import export_ledger
from riskledger.jobs.training import train_with_setting
from riskledger.ml.calibration import calibrate
from riskledger.ml.forest import DEFAULT_FOREST_PARAMS, ForestParams
from riskledger.ml.model import RiskModel
from riskledger.plans.features import build_scoring_features
from riskledger.plans.populations import drop_unnamed_events, drop_rows_with_blanks
from riskledger.sources import filesystem
from riskledger.sources.csv_files import read_written_csv
from riskledger.sources.predictions import read_predictions, write_predictions
from riskledger.sources.schemas import LEDGER_COLUMNS
from riskledger.sources.tables import Sources

logger = logging.getLogger(__name__)


def score_ledger(
    ledger: DataFrame,
    model_folder: str,
    predictions_path: str,
    threshold: float = DEFAULT_THRESHOLD,
    calibration: DataFrame | None = None,
) -> DataFrame:
    """Score a ledger's undetermined clients with the saved model and write the predictions.

    Features are built with the window and bucket lengths that the model was trained on. If a
    ``calibration`` mapping is given, each prediction also includes its ``calibrated`` rate.
    """
    model = RiskModel.load(ledger.sparkSession, model_folder)
    feature_matrix = build_scoring_features(ledger, model.scoring_window)
    predictions = model.predict(feature_matrix, threshold)
    if calibration is not None:
        predictions = calibrate(predictions, calibration)
    return write_predictions(predictions, predictions_path)


def predict(
    sources: Sources,
    ledger_path: str,
    model_folder: str,
    predictions_path: str,
    threshold: float = DEFAULT_THRESHOLD,
    rules: Rules = DEFAULT_RULES,
    calibration: DataFrame | None = None,
) -> DataFrame:
    """Build the ledger from the four sources, export it as CSV and score the exported files.

    Raises ``ModelNotFoundError`` if there is no model; the exported ledger is kept for training.
    """
    require_valid_threshold(threshold)
    if ledger_path.rstrip("/") == predictions_path.rstrip("/"):
        raise SettingError(f"The predictions would replace the ledger at {ledger_path}")
    ledger = export_ledger(sources, ledger_path, rules=rules)
    return score_ledger(
        drop_unnamed_events(ledger),
        model_folder,
        predictions_path,
        threshold,
        calibration,
    )


def run_initial_scoring(
    sources: Sources,
    folder: str,
    threshold: float = DEFAULT_THRESHOLD,
    window: FeatureWindow = TRAINING_WINDOW,
    forest_params: ForestParams = DEFAULT_FOREST_PARAMS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the ledger, train a model and score a portfolio that has no model yet.

    The three stages write to ``ledger``, ``model`` and ``predictions`` under ``folder``.
    A rerun skips finished stages and resumes from the first unfinished one. Finished stages are
    not validated against the arguments, so use a new folder for different settings.
    The ledger is only read by later stages and is written as gzipped CSV.
    """
    require_valid_threshold(threshold)
    spark = sources.master.sparkSession
    ledger_path, model_folder, predictions_path = (
        filesystem.join(folder, stage) for stage in ("ledger", "model", "predictions")
    )
    n_finished = _count_finished_stages(
        filesystem.get_write_completion_time(spark, ledger_path),
        RiskModel.saved_at(spark, model_folder),
        filesystem.get_write_completion_time(spark, predictions_path),
    )
    logger.info("%d of the 3 stages in %s are finished", n_finished, folder)

    if n_finished < 1:
        export_ledger(sources, ledger_path, rules=rules, compressed=True)
    ledger = read_written_csv(spark, ledger_path, LEDGER_COLUMNS)
    if n_finished < 2:
        train_with_setting(
            drop_rows_with_blanks(ledger), model_folder, window, forest_params
        )
    if n_finished < 3:
        return score_ledger(
            drop_unnamed_events(ledger), model_folder, predictions_path, threshold
        )
    return read_predictions(spark, predictions_path)


def _count_finished_stages(*finish_times: int | None) -> int:
    """Count finished stages, stopping at the first that is unfinished or older than its input."""
    previous_time = 0
    for count, finish_time in enumerate(finish_times):
        if finish_time is None or finish_time < previous_time:
            return count
        previous_time = finish_time
    return len(finish_times)
