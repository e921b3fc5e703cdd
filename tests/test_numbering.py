"""Tests for deriving row indexes from line numbers."""

from __future__ import annotations

import pytest

from riskledger.operators.ordering import with_row_index_from_counter
from tests.support import collect_rows, task_metrics


@pytest.mark.usefixtures("many_partitions")
def test_row_index_shuffles_only_ranges_with_gaps(spark, tmp_path):
    skipped_ids = (100_003, 100_500)
    lines = spark.range(101_000).filter(f"id NOT IN {skipped_ids}")
    df = lines.selectExpr("id", "id div 100000 AS part", "id % 100000 + 7 AS line")
    with task_metrics(spark, tmp_path / "events") as tasks:
        actual = collect_rows(
            with_row_index_from_counter(df, ["part"], "line").select("place", "id")
        )
    assert sorted(actual) == list(
        enumerate(n for n in range(101_000) if n not in skipped_ids)
    )
    assert sum(task.rows_shuffled for task in tasks) < 1200
