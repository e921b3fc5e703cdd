"""Ingestion, cleaning and data quality queries for the four source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.jobs import cleaning
from riskledger.jobs.ingestion import SourceStore
from riskledger.operators import sketches
from riskledger.plans import accounts, quality
from riskledger.session import create_scratch_dir
from riskledger.sources import deliveries
from riskledger.sources.schemas import CHANGES, DELIVERIES, MASTER, PAYMENTS, VOUCHERS
from riskledger.sources.tables import read_sources, read_table, read_tables


def validate_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered CSV file's name, header and records without ingesting it."""
    parsed_df = deliveries.parse_deliveries(read_table(spark, data_dir, DELIVERIES))
    return deliveries.summarize_file_statuses(parsed_df)


def ingest_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delivered CSVs into typed tables, quarantine rejects and return accepted records."""
    store = SourceStore(spark, create_scratch_dir(spark))
    store.apply(read_table(spark, data_dir, DELIVERIES))
    return store.records()


def clean_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts on or after enrolment, with normalized payment codes and day offsets."""
    return cleaning.write_clean_facts(
        read_sources(spark, data_dir), create_scratch_dir(spark)
    ).rows


def get_source_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the facts excluded from the ledger, with their rejection reasons."""
    return cleaning.quarantine_rejects(
        read_sources(spark, data_dir), create_scratch_dir(spark)
    ).rows


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source's row counts and amounts with the ledger, by rejection reason."""
    return quality.reconcile_sources(read_sources(spark, data_dir))


def client_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the client master to one row per client."""
    return accounts.deduplicate_client_master(read_table(spark, data_dir, MASTER))


def payment_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw and normalized payment codes, including amounts not covered by any feature."""
    return quality.profile_payment_codes(read_table(spark, data_dir, PAYMENTS))


def day_first_date_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rejected facts that would be recovered by parsing day/month/year dates."""
    return quality.find_recoverable_day_first_facts(read_sources(spark, data_dir))


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate vouchers and payments, which the ledger does not deduplicate."""
    return quality.find_duplicate_transactions(
        *read_tables(spark, data_dir, MASTER, VOUCHERS, PAYMENTS)
    )


def change_log_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find limit mismatches between consecutive changes, or the last change and the master."""
    return quality.find_change_log_breaks(
        *read_tables(spark, data_dir, MASTER, CHANGES)
    )


def misspelled_status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients mislabelled because a status differs in case, accents or whitespace padding."""
    return quality.find_misspelled_status_labels(
        *read_tables(spark, data_dir, MASTER, CHANGES)
    )


def branch_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find branch name variants, with the most common spelling and the affected client count."""
    return quality.find_branch_name_variants(read_table(spark, data_dir, MASTER))


def find_high_volume_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that account for at least 0.2% of all payment rows."""
    heavy_hitters_df = sketches.find_heavy_hitters(
        read_table(spark, data_dir, PAYMENTS), "id_cliente", one_in=500
    )
    return heavy_hitters_df.withColumnRenamed("n_rows", "estimated_rows")
