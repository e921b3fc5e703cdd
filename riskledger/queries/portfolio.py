"""Portfolio-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.plans import coverage, exposure, portfolio, receivables
from riskledger.plans.accounts import build_accounts
from riskledger.queries.period import MONTH_ENDS, YEAR_END
from riskledger.sources.schemas import CHANGES, MASTER, PAYMENTS, VOUCHERS
from riskledger.sources.tables import read_sources, read_tables


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account status transition rates between consecutive month ends."""
    return portfolio.compute_status_roll_rates(
        *read_tables(spark, data_dir, MASTER, CHANGES), MONTH_ENDS
    )


def delinquency_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each status's probability of delinquency within 1 to 24 months from roll rates."""
    return portfolio.project_delinquency(status_roll_rates(spark, data_dir))


def vintage_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each enrolment cohort's cumulative default rate at 0 to 12 months on book."""
    accounts = build_accounts(*read_tables(spark, data_dir, MASTER, CHANGES))
    return portfolio.compute_vintage_delinquency(accounts, YEAR_END)


def time_to_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival per branch, censoring non-defaulted accounts at year end."""
    accounts = build_accounts(*read_tables(spark, data_dir, MASTER, CHANGES))
    return portfolio.estimate_time_to_delinquency(accounts, YEAR_END)


def branch_portfolio_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity, amounts and delinquent clients by branch and month, with totals."""
    return portfolio.build_branch_rollup(read_sources(spark, data_dir))


def voucher_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each voucher's outstanding balance at year end and its settlement date, if any."""
    tables = read_tables(spark, data_dir, MASTER, VOUCHERS, PAYMENTS)
    return receivables.compute_voucher_aging(*tables, YEAR_END)


def default_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the debt at default, amount recovered and cure date for each defaulted account."""
    return exposure.compute_default_recovery(read_sources(spark, data_dir), YEAR_END)


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each client's eligibility for training or scoring, or the reason for exclusion."""
    return coverage.compute_model_coverage(read_sources(spark, data_dir))


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active clients over the trailing 30 days, per branch and date."""
    return portfolio.active_clients(
        *read_tables(spark, data_dir, MASTER, VOUCHERS, PAYMENTS)
    )
