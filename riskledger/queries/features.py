"""Queries that build daily series, feature matrices and standardised inputs from the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.config import MEASURES, TRAINING_WINDOW, FeatureWindow, feature_name
from riskledger.jobs.features import write_snapshots
from riskledger.ml import scaling
from riskledger.operators import drift, profiling
from riskledger.operators.joins import union_all
from riskledger.plans import daily, features
from riskledger.plans.populations import filter_complete_rows
from riskledger.queries.period import CUTOFFS
from riskledger.session import materialize, create_scratch_dir
from riskledger.sources.schemas import HISTORY
from riskledger.sources.tables import read_sources, read_table, write_table

_WEEKLY_QUARTER_WINDOW = FeatureWindow(window_days=90, blackout_days=14, bucket_days=7)

# Feature columns of a model trained on six buckets and without CM events.
_OTHER_MODEL_FEATURES = [
    feature_name(name, k) for name in MEASURES if name != "cm" for k in range(6)
]


def client_day_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's first and last event day, flagging enough history for features."""
    return daily.compute_day_spans(_load_active_days(spark, data_dir))


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense daily series per client, forward-filling the limit and label on idle days."""
    return daily.build_daily_series(_load_active_days(spark, data_dir))


def trailing_window_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's 30 days before a 7-day blackout, indexed backwards to align clients."""
    return daily.window_days(_load_active_days(spark, data_dir), TRAINING_WINDOW)


def bucket_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each client's 90 days before a 14-day blackout into weekly buckets."""
    return features.compute_bucket_aggregates(
        _load_active_days(spark, data_dir), _WEEKLY_QUARTER_WINDOW
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 30 features over each client's last 30 days from the four raw sources."""
    return features.build_feature_matrix(
        daily.build_source_active_days(read_sources(spark, data_dir))
    )


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for labelled clients in the stored ledgers, excluding their latest week."""
    return features.build_training_features(read_table(spark, data_dir, HISTORY))


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for clients with an undetermined label in the stored ledgers."""
    return features.build_scoring_features(read_table(spark, data_dir, HISTORY))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write month-end feature snapshots, labelled by default within the next 90 days."""
    return write_snapshots(
        read_sources(spark, data_dir), CUTOFFS, create_scratch_dir(spark)
    )


def label_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delinquent client's leaked feature days and the blackout that excludes them."""
    return features.audit_label_leakage(
        daily.build_source_active_days(read_sources(spark, data_dir))
    )


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the mean and scale of each training feature."""
    matrix = training_features(spark, data_dir)
    statistics = scaling.compute_feature_statistics(matrix, TRAINING_WINDOW.features)
    return write_table(statistics, create_scratch_dir(spark))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert training and scoring features to z-scores using the training statistics.

    The result is empty if there is no training data.
    """
    training_matrix = materialize(training_features(spark, data_dir))
    scaler = scaling.Scaler.fit(training_matrix, TRAINING_WINDOW.features)
    matrices = {"training": training_matrix}
    if not training_matrix.isEmpty():
        matrices["scoring"] = scoring_features(spark, data_dir)
    combined = union_all(
        matrix.selectExpr("*", f"'{name}' AS population")
        for name, matrix in matrices.items()
    )
    return scaler.transform(combined, keep=["population", "id_cliente"])


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the scoring features to another model's schema and unpivot to one value per row."""
    matrix = scoring_features(spark, data_dir).drop("estatus_cli")
    aligned = scaling.align_features(matrix, _OTHER_MODEL_FEATURES, keep=["id_cliente"])
    return profiling.unpivot_features(aligned, ["id_cliente"], _OTHER_MODEL_FEATURES)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training and scoring populations."""
    ledger = read_table(spark, data_dir, HISTORY)
    matrices = features.build_training_features(
        ledger
    ), features.build_scoring_features(ledger)
    drift_metrics = drift.compute_column_drift(*matrices, TRAINING_WINDOW.features)
    return drift_metrics.toDF(
        "feature", "training_mean", "scoring_mean", "n_bins", "psi"
    )


def _load_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.active_days(filter_complete_rows(read_table(spark, data_dir, HISTORY)))
