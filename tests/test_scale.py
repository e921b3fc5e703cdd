"""Test query plan scalability: scan pruning, shuffle counts and skew handling."""

from __future__ import annotations

import re
from collections import Counter
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from riskledger.errors import RiskLedgerError
from riskledger.operators.joins import lookup, salted_lookup
from riskledger.plans.ledger import build_ledger
from riskledger.queries import features, monitoring, portfolio
from riskledger.session import (
    CHECKPOINT_SETTING,
    bind_to_session,
    create_isolated_session,
    create_scratch_dir,
    get_shared_dir,
)
from riskledger.sources import filesystem
from riskledger.sources.tables import read_sources
from tests.support import assert_same_rows, collect_rows, spark_settings

pytestmark = pytest.mark.usefixtures("many_partitions")

# Thresholds low enough for AQE to detect skew in a small table with a hot key.
TINY_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_final_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def build_skewed_join(spark, join_fn, hot_key: str) -> DataFrame:
    """Join a fact table with a third of its rows on one key to an aggregated dimension."""
    fact_df = spark.range(60_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id % 5000) AS k"
    )
    return join_fn(
        fact_df,
        spark.range(4000).selectExpr("id % 4000 AS k").groupBy("k").count(),
        "k",
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salting_distributes_hot_key_evenly_and_preserves_rows(spark, hot_key):
    salted_df = build_skewed_join(
        spark, partial(salted_lookup, spread_by="id"), hot_key
    )
    rows_per_partition = Counter(
        row[-1]
        for row in collect_rows(salted_df.selectExpr("*", "spark_partition_id()"))
    )
    assert (
        len(rows_per_partition) == 8
        and max(rows_per_partition.values()) < 1.5 * 60_000 / 8
    )
    assert_same_rows(salted_df, build_skewed_join(spark, lookup, hot_key))


def test_dimension_is_broadcast_only_below_threshold(spark, small_dir, capsys):
    sources = read_sources(spark, small_dir)
    assert "Broadcast" not in get_final_plan(build_ledger(sources), capsys)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan = get_final_plan(build_ledger(sources), capsys)
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_lookup_uses_skew_join_even_when_aggregated_on_join_key(spark, capsys):
    with spark_settings(spark, TINY_SKEW_THRESHOLDS):
        joined_df = build_skewed_join(spark, lookup, "7")
        for result_df in (joined_df, joined_df.groupBy("k").sum("id", "count")):
            assert "SortMergeJoin(skew=true)" in get_final_plan(result_df, capsys)


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (features.training_features, 2),
        (features.daily_series, 2),
        (features.feature_matrix, 5),
        (portfolio.status_roll_rates, 5),
    ],
)
def test_plans_use_native_operators_and_share_shuffles(
    spark, small_dir, capsys, query, n_shuffles
):
    plan = get_final_plan(query(spark, small_dir), capsys)
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)
    assert plan.count("Exchange hashpartitioning") == n_shuffles


def test_ledger_prunes_notes_column_and_pushes_down_filters(spark, small_dir, capsys):
    build_ledger(read_sources(spark, small_dir)).explain("formatted")
    plan = capsys.readouterr().out
    assert "motivo" not in plan and "In(tipo," in plan


def test_watchlist_applies_group_limit_before_shuffle(spark, small_dir, capsys):
    plan = get_final_plan(monitoring.branch_watchlist(spark, small_dir), capsys)
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = create_scratch_dir(spark)
    second_dir = create_scratch_dir(spark)
    assert first_dir != second_dir and first_dir.startswith(get_shared_dir(spark))


def test_remove_temporary_folder_only_deletes_scratch_dirs(spark, tmp_path):
    paths = create_scratch_dir(spark), str(tmp_path)
    for path in paths:
        filesystem.remove_temporary_folder(spark, path)
    assert [filesystem.exists(spark, path) for path in paths] == [False, True]


def test_isolated_session_config_applies_only_to_bound_dataframes(spark):
    original_df = spark.range(100).repartition("id").selectExpr("spark_partition_id()")
    isolated_session = create_isolated_session(
        spark, {"spark.sql.shuffle.partitions": "3"}
    )
    assert [
        len(set(collect_rows(df)))
        for df in (bind_to_session(original_df, isolated_session), original_df)
    ] == [3, 8]


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_dir(SimpleNamespace(conf={CHECKPOINT_SETTING: "/shared"}))
        == "/shared"
    )
    with pytest.raises(RiskLedgerError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
