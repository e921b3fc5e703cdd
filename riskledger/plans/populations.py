"""Filters that select the ledger rows eligible for features, training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskledger.config import DELINQUENT, GOOD
from riskledger.sources.schemas import get_ledger_columns

IS_COMPLETE_EXCEPT_BRANCH = " AND ".join(
    f"{name} IS NOT NULL" for name in get_ledger_columns(with_branch=False)
)
IS_COMPLETE = f"{IS_COMPLETE_EXCEPT_BRANCH} AND sucursal IS NOT NULL"
IS_LABELLED = f"estatus_cli IN ({GOOD}, {DELINQUENT})"
HAS_EVENT_NAME = "evento != ''"


def filter_complete_rows(ledger: DataFrame) -> DataFrame:
    """Return rows with no nulls in any ledger column other than the branch."""
    return ledger.filter(IS_COMPLETE_EXCEPT_BRANCH)


def filter_training_rows(ledger: DataFrame) -> DataFrame:
    """Return rows labelled good or delinquent with no nulls in any ledger column."""
    return ledger.filter(f"{IS_COMPLETE} AND {IS_LABELLED}")


def filter_scoring_rows(ledger: DataFrame) -> DataFrame:
    """Return complete rows with an undetermined label. The branch may be null."""
    return ledger.filter(f"{IS_COMPLETE_EXCEPT_BRANCH} AND NOT {IS_LABELLED}")


def drop_unnamed_events(ledger: DataFrame) -> DataFrame:
    """Drop the payments whose code is blank or null."""
    return ledger.filter(HAS_EVENT_NAME)


def drop_rows_with_blanks(ledger: DataFrame) -> DataFrame:
    """Drop rows with a blank or null event or branch, matching how ledger files are read."""
    return ledger.filter(f"{HAS_EVENT_NAME} AND sucursal != ''")
