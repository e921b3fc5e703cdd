"""Data profiling queries for the stored ledger files and the training feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.config import PAYMENT, TRAINING_WINDOW
from riskledger.functions.sql import literal
from riskledger.operators import profiling
from riskledger.plans import behaviour, profiles
from riskledger.plans.features import build_training_features
from riskledger.plans.populations import filter_scoring_rows, filter_training_rows
from riskledger.sources.schemas import HISTORY
from riskledger.sources.tables import read_table


def labelled_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows: complete ledger rows labelled good or delinquent."""
    return filter_training_rows(read_table(spark, data_dir, HISTORY))


def scoring_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring rows: undetermined ledger rows where only the branch may be missing."""
    return filter_scoring_rows(read_table(spark, data_dir, HISTORY))


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ledger's columns with their data types and non-null counts."""
    return profiling.summarise_table(read_table(spark, data_dir, HISTORY))


def ledger_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and nulls per ledger column, before and after the training and scoring filters."""
    return profiles.null_profile(read_table(spark, data_dir, HISTORY))


def distinct_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values in each ledger column, per labelled client."""
    return profiles.distinct_per_client(labelled_population(spark, data_dir))


def payment_distinct_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values in each column of the payment rows, per labelled client."""
    payments = labelled_population(spark, data_dir).filter(
        f"evento = {literal(PAYMENT)}"
    )
    return profiles.distinct_per_client(payments)


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows per event type."""
    return profiles.event_counts(labelled_population(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and clients per class in the training rows."""
    return profiles.class_counts(labelled_population(spark, data_dir))


def daily_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the training rows' amounts by client, day and event type."""
    return profiles.daily_event_totals(labelled_population(spark, data_dir))


def missing_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the event types missing from each ledger file's scoring rows."""
    return profiles.missing_event_types(read_table(spark, data_dir, HISTORY))


def ledger_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ledger file's duplicate events, both within the file and across files."""
    return profiles.file_overlap(read_table(spark, data_dir, HISTORY))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients with more than one distinct label in the ledger."""
    return profiles.label_conflicts(read_table(spark, data_dir, HISTORY))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount percentiles per event type and label."""
    return profiles.amount_quantiles(read_table(spark, data_dir, HISTORY))


def rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vouchers and payments over the trailing 30 days, per client and active day."""
    return behaviour.compute_rolling_activity(read_table(spark, data_dir, HISTORY))


def payment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each client's payment intervals and time since their last payment."""
    return behaviour.compute_payment_gaps(read_table(spark, data_dir, HISTORY))


def feature_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training matrix: client uniqueness, missing values, feature ranges and zeros."""
    matrix = build_training_features(read_table(spark, data_dir, HISTORY))
    return profiles.matrix_summary(matrix, TRAINING_WINDOW.features)


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and labels of the first five training clients in long format."""
    return profiles.matrix_preview(
        build_training_features(read_table(spark, data_dir, HISTORY))
    )
