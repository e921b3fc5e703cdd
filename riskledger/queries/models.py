"""Training, tuning, applying and explaining the delinquency model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.config import SCORING_WINDOW, TRAINING_WINDOW
from riskledger.jobs import scoring, training
from riskledger.jobs.recurring import ScoredPortfolioStore
from riskledger.ml import baseline, experiments, explain, segments, tuning
from riskledger.ml.examples import TrainingSet
from riskledger.ml.forest import with_scores
from riskledger.ml.model import RiskModel
from riskledger.operators import metrics, sampling
from riskledger.plans import daily, features
from riskledger.plans.ledger import build_ledger
from riskledger.plans.populations import filter_training_rows
from riskledger.queries.period import BACKTEST_CUTOFFS, CUTOFFS
from riskledger.session import create_scratch_dir
from riskledger.sources.schemas import DELIVERIES, HISTORY
from riskledger.sources.tables import read_sources, read_table


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training clients deterministically into 70% train and 30% test sets."""
    return sampling.train_test_split(
        _load_training_labels(spark, data_dir), "id_cliente"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training clients to ten folds, stratified by label."""
    labels = _load_training_labels(spark, data_dir)
    return sampling.assign_stratified_folds(
        labels, "id_cliente", "estatus_cli", n_folds=10
    )


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate an untuned random forest on ten folds, reporting accuracy and overfitting."""
    return tuning.cross_validate(_load_training_set(spark, data_dir))


def grid_search_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search 48 hyperparameter combinations over five folds, then refit and save the best."""
    training_set = _load_training_set(spark, data_dir)
    results = tuning.grid_search(training_set)
    RiskModel.fit(training_set, tuning.best_setting(results)).save(
        spark, create_scratch_dir(spark)
    )
    return results


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return the saved model's prediction for each labelled client."""
    return training.train(
        read_table(spark, data_dir, HISTORY), create_scratch_dir(spark)
    ).predictions


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the forest's confusion counts, precision, recall, F1 and accuracy on the test set."""
    training_set = _load_training_set(spark, data_dir)
    report = metrics.class_report(
        with_scores(RiskModel.fit(training_set).forest, training_set.test)
    )
    return report.withColumnRenamed("truth", "estatus_cli")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their importance in the random forest."""
    return explain.feature_importances(
        spark, RiskModel.fit(_load_training_set(spark, data_dir))
    )


def permutation_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in test AUC when each of the six measures is permuted."""
    training_set = _load_training_set(spark, data_dir)
    return explain.permutation_importances(
        RiskModel.fit(training_set), training_set.test
    )


def score_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a model, then publish scores for the stored ledgers' undetermined clients."""
    ledger = read_table(spark, data_dir, HISTORY)
    model_dir = create_scratch_dir(spark)
    training.train_with_setting(ledger, model_dir)
    return scoring.score_ledger(ledger, model_dir, create_scratch_dir(spark))


def predict_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored ledgers and score the undetermined clients in the source tables."""
    ledger_path, model_dir, predictions_path = (
        create_scratch_dir(spark) for _ in range(3)
    )
    sources = read_sources(spark, data_dir)
    training.train_with_setting(read_table(spark, data_dir, HISTORY), model_dir)
    return scoring.predict(sources, ledger_path, model_dir, predictions_path)


def first_run_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger, train on it and score it, using only the four source tables."""
    return scoring.run_initial_scoring(
        read_sources(spark, data_dir), create_scratch_dir(spark)
    )


def deliveries_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the source tables, load the incremental deliveries and report prediction changes."""
    model_dir = create_scratch_dir(spark)
    training.train_with_setting(read_table(spark, data_dir, HISTORY), model_dir)
    store = ScoredPortfolioStore(spark, model_dir, create_scratch_dir(spark))
    store.open(read_sources(spark, data_dir))
    return store.deliver(read_table(spark, data_dir, DELIVERIES))


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the source tables' ledger and promote the new model if it is more accurate."""
    model_dir = create_scratch_dir(spark)
    training.train_with_setting(read_table(spark, data_dir, HISTORY), model_dir)
    return training.retrain(build_ledger(read_sources(spark, data_dir)), model_dir)


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that most increased each flagged client's score."""
    ledger = read_table(spark, data_dir, HISTORY)
    model = RiskModel.fit(TrainingSet.from_ledger(ledger))
    return explain.score_reasons(
        model, features.build_scoring_features(ledger, model.scoring_window)
    )


def window_setting_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare twelve feature window configurations by coverage and random forest performance."""
    ledger = read_table(spark, data_dir, HISTORY)
    return experiments.compare_windows(daily.active_days(filter_training_rows(ledger)))


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forest at past month ends, training only on data available at each cutoff."""
    active_days = daily.build_source_active_days(read_sources(spark, data_dir))
    return experiments.backtest(
        features.snapshots(active_days, CUTOFFS), BACKTEST_CUTOFFS
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression baseline on the forest's features and return its odds ratios."""
    matrix = features.build_training_features(read_table(spark, data_dir, HISTORY))
    return baseline.fit_logistic_baseline(matrix, TRAINING_WINDOW.features)


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all clients into five behavioural segments to compare delinquency across them."""
    matrix = features.build_feature_matrix(
        daily.build_source_active_days(read_sources(spark, data_dir))
    )
    return segments.segment_clients(matrix, SCORING_WINDOW.features)


def _load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    matrix = features.build_training_features(read_table(spark, data_dir, HISTORY))
    return matrix.selectExpr("id_cliente", "estatus_cli")


def _load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet.from_ledger(read_table(spark, data_dir, HISTORY))
