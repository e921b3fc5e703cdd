"""Performance tests for the ledger export: shuffles, skew and output size."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import udf

from riskledger.errors import TrainingError
from riskledger.jobs.ledger import export_ledger
from riskledger.jobs.scoring import run_initial_scoring
from riskledger.operators.joins import lookup, range_partitioned_lookup
from riskledger.sources.csv_files import read_written_csv
from riskledger.sources.schemas import LEDGER_COLUMNS, MASTER, PAYMENTS
from riskledger.sources.tables import write_table
from tests.support import (
    assert_same_rows,
    read_csv_parts,
    collect_rows,
    make_sources,
    spark_settings,
    task_metrics,
)

TABLES = {
    MASTER: [(c, c, "2024-01-01", "ACTIVO", 700, "N") for c in range(40)],
    PAYMENTS: [
        (n, 7 if n % 2 else n % 40, "2024-03-01", "PAG", n) for n in range(6000)
    ],
}


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_export_joins_sorts_and_balances_skew_in_one_shuffle(
    spark, tmp_path, broadcast_limit
):
    settings = spark_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    )
    with settings, task_metrics(spark, tmp_path / "events") as tasks:
        export_ledger(make_sources(spark, TABLES), str(tmp_path / "ledger"))
    actual = [
        (int(r["id_cliente"]), float(r["monto"]))
        for r in read_csv_parts(tmp_path / "ledger")
    ]
    assert actual == sorted(
        (client, amount) for _, client, _, _, amount in TABLES[PAYMENTS]
    )
    assert max(task.rows_written for task in tasks) < len(actual) / 4
    stages = {task.stage for task in tasks}
    shuffle_counts = [
        sum(t.rows_shuffled for t in tasks if t.stage == stage) for stage in stages
    ]
    assert sum(n_rows >= len(actual) for n_rows in shuffle_counts) == 1


def test_initial_scoring_stages_compressed_ledger_matching_export(spark, tmp_path):
    sources = make_sources(spark, TABLES)
    dirs = (tmp_path / "ledger", tmp_path / "plain")
    with pytest.raises(TrainingError):
        run_initial_scoring(sources, str(tmp_path))
    staged_df = read_written_csv(spark, str(dirs[0]), LEDGER_COLUMNS)
    assert_same_rows(staged_df, export_ledger(sources, str(dirs[1])))
    staged_size, export_size = (
        sum(part.stat().st_size for part in d.glob("part-*")) for d in dirs
    )
    assert staged_size < export_size / 3


@pytest.fixture
def wide_rows(spark, tmp_path):
    """Return a multi-megabyte table with a hot key (a third of rows), null days and duplicate seqs."""
    df = spark.range(50_000).selectExpr(
        "if(id % 3 = 0, 7, id % 500) AS k",
        "nullif(id % 10, 0) AS day",
        "if(id % 100 = 0, NULL, id DIV 2) AS seq",
        "sha2(string(id), 512) AS padding",
    )
    return write_table(df, str(tmp_path / "rows")).drop("padding")


def test_range_boundary_sampling_recomputes_few_rows(spark, wide_rows):
    n_calls = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def track_call(day):
        n_calls.add(1)
        return day

    df = wide_rows.withColumn("day", track_call("day"))
    assert len(
        collect_rows(
            range_partitioned_lookup(
                df, spark.range(400).toDF("k"), "k", ["day", "seq"]
            )
        )
    )
    assert 50_000 <= n_calls.value < 1.5 * 50_000


def test_sampled_range_partitions_are_balanced_ordered_and_preserve_rows(
    spark, wide_rows
):
    dimension = spark.range(400).selectExpr("id AS k", "-id AS v")
    joined_df = range_partitioned_lookup(wide_rows, dimension, "k", ["day", "seq"])
    assert_same_rows(joined_df, lookup(wide_rows, dimension, "k"))
    rows = collect_rows(
        joined_df.selectExpr(
            "k", "nvl(day, -1)", "nvl(seq, -1)", "spark_partition_id()"
        )
    )
    partition_ids = [partition_id for *_, partition_id in sorted(rows)]
    assert partition_ids == sorted(partition_ids)
    assert (
        max(Counter(partition_ids).values())
        < 1.5 * 50_000 / spark.sparkContext.defaultParallelism
    )
