"""Jobs that separate valid source rows from rejected rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation

from riskledger.config import DEFAULT_RULES, Rules
from riskledger.functions.sql import exprs
from riskledger.plans.facts import FACT_TABLES
from riskledger.plans.quality import classify_facts
from riskledger.sources.tables import Sources, write_table

logger = logging.getLogger(__name__)


class RowCounts(NamedTuple):
    read: int
    kept: int

    @property
    def rejected(self) -> int:
        return self.read - self.kept


class CleaningResult(NamedTuple):
    """A job's output table and its row counts per source."""

    rows: DataFrame
    counts: dict[str, RowCounts]


def write_clean_facts(
    sources: Sources, path: str, rules: Rules = DEFAULT_RULES
) -> CleaningResult:
    """Write facts dated on or after client enrolment, replacing dates with days since enrolment."""
    columns = ("source", "seq", "id_cliente", "dias_desde_ingreso", "code", "amount")
    valid_condition = "dias_desde_ingreso >= 0"
    return _write_and_count(
        classify_facts(sources, rules), valid_condition, valid_condition, columns, path
    )


def quarantine_rejects(
    sources: Sources, path: str, rules: Rules = DEFAULT_RULES
) -> CleaningResult:
    """Write every fact that produces no ledger event, with its rejection reason."""
    columns = ("source", "seq", "id_cliente", "date_text", "reason")
    classified_df = classify_facts(sources, rules)
    return _write_and_count(
        classified_df, "reason IS NULL", "reason IS NOT NULL", columns, path
    )


def _write_and_count(
    classified_df: DataFrame,
    valid_condition: str,
    write_condition: str,
    columns: Sequence[str],
    path: str,
) -> CleaningResult:
    """Write rows matching ``write_condition``, and count total and valid rows per source.

    The counts are observed during the write, which avoids an extra scan.
    """
    observation = Observation()
    metric_exprs = (
        f"count_if(source = '{source}' AND {condition}) AS {source}_{name}"
        for source in FACT_TABLES
        for name, condition in (("read", "true"), ("kept", valid_condition))
    )
    observed_df = classified_df.selectExpr(*columns).observe(
        observation, *exprs(*metric_exprs)
    )
    output_df = write_table(observed_df.filter(write_condition), path)
    metrics = observation.get
    counts = {
        name: RowCounts(metrics[f"{name}_read"], metrics[f"{name}_kept"])
        for name in FACT_TABLES
    }
    for source, n in counts.items():
        logger.info(
            "%s: %d rows read, %d kept, %d rejected", source, n.read, n.kept, n.rejected
        )
    return CleaningResult(output_df, counts)
