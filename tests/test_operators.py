"""Tests for the generic operators against brute-force results on multi-partition data."""

from __future__ import annotations

import bisect
import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest

from riskledger.operators import joins, markov, ordering, sampling, sketches
from riskledger.session import create_small_dataframe
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_diff_rows_uses_null_safe_equality(spark):
    old = create_small_dataframe(
        spark, [(1, None), (2, None), (3, "a"), (4, "a")], "k int, v string"
    )
    new = create_small_dataframe(
        spark, [(1, None), (2, "b"), (3, None), (5, None)], "k int, v string"
    )
    expected = [(2, "b", "updated"), (3, None, "updated"), (4, None, "deleted")]
    assert_same_rows(joins.diff_rows(old, new, "k"), [*expected, (5, None, "inserted")])


def test_upserts_affect_only_incoming_keys_including_null(spark):
    existing = create_small_dataframe(
        spark, [(None, 1), ("a", 2), ("b", 3)], "k string, n int"
    )
    incoming = create_small_dataframe(
        spark, [(None, 10), ("c", 20), ("c", 30)], "k string, n int"
    )
    upserts = joins.compute_upserts(existing, incoming, ["k"], ["sum(n) AS n"])
    assert_same_rows(upserts, [(None, 11, "updated"), ("c", 50, "inserted")])


def test_running_totals_carry_across_blocks_of_a_hot_key(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", "hot", "a", None]), i, rng.randrange(5)) for i in range(400)
    ]
    df = create_small_dataframe(spark, rows, "g string, i int, n int")
    blocks = ordering.assign_range_blocks(df, ["g", "i"]).filter("g = 'hot'")
    assert blocks.select(ordering.BLOCK_COLUMN).distinct().count() > 2

    def sum_before(group: str | None, upper_bound: float) -> int:
        return sum(n for g, i, n in rows if g == group and i < upper_bound)

    actual = ordering.with_running_totals(df, ["g"], ["i"], ["n"]).select(
        "i", "n_before", "n_total"
    )
    assert_same_rows(
        actual, [(i, sum_before(g, i), sum_before(g, math.inf)) for g, i, _ in rows]
    )


def test_with_previous_value_matches_lag_and_lead(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice([5, 5, rng.randrange(40)]), i, rng.choice([i, None]))
        for i in range(400)
    ]
    df = create_small_dataframe(spark, rows, "k int, i int, v int")
    window = "OVER (PARTITION BY k ORDER BY i)"
    expected = df.selectExpr("*", f"lag(v) {window}", f"lead(i) {window} IS NULL")
    assert_same_rows(ordering.with_previous_value(df, "k", ["i"], "v"), expected)


def test_split_matches_test_fraction_and_is_independent_of_partitioning(spark):
    split = dict(collect_rows(sampling.train_test_split(spark.range(20_000), "id")))
    for ids in (
        range(20_000),
        range(10_000),
        range(10_000, 20_000),
        range(0, 20_000, 2),
    ):
        n_test = sum(split[i] == "test" for i in ids)
        assert abs(n_test - 0.3 * len(ids)) <= 1 + 2 * math.sqrt(len(ids))
    subset_split = sampling.train_test_split(spark.range(500).repartition(3), "id")
    assert dict(collect_rows(subset_split)) == {i: split[i] for i in range(500)}


@pytest.mark.parametrize("n_rows", [7, 5_003])
def test_stratified_folds_are_balanced_and_deterministic(spark, n_rows):
    df = spark.range(n_rows).selectExpr("id", "int(id % 3 = 0) AS label")
    folds = collect_rows(sampling.assign_stratified_folds(df, "id", "label", 10))
    for labels in ({0}, {1}, {0, 1}):
        sizes = Counter(fold for _, label, fold in folds if label in labels)
        assert set(sizes) <= set(range(10))
        assert max(sizes.values()) - min(sizes[fold] for fold in range(10)) <= 1
    assert_same_rows(
        sampling.assign_stratified_folds(df.repartition(3), "id", "label", 10), folds
    )


def test_permute_column_returns_distinct_permutation_per_repeat(spark):
    df = spark.range(300).selectExpr("id", "id AS value")
    rows = collect_rows(sampling.permute_column(df, "id", "value", 3, rows_per_ring=50))
    permutations = {
        tuple(s for _, _, r, s in sorted(rows) if r == repeat) for repeat in (1, 2, 3)
    }
    assert len(permutations) == 3
    for permutation in permutations:
        assert sorted(permutation) == list(range(300))
        assert abs(np.corrcoef(permutation, range(300))[0, 1]) < 0.2


def test_absorption_probabilities_match_transition_matrix_powers(spark):
    transitions = [
        ("a", "a", 5),
        ("a", "b", 1),
        ("a", "b", 2),
        ("a", "end", 2),
        ("b", "bad", 1),
    ]
    transitions += [("b", "a", 3), ("bad", "a", 9)]
    states = ["a", "b", "bad", "end"]
    matrix = np.array(
        [[0.5, 0.3, 0, 0.2], [0.75, 0, 0.25, 0], [0, 0, 1, 0], [0, 0, 0, 1]]
    )
    expected = [
        (state, n, float(np.linalg.matrix_power(matrix, n)[i, 2]))
        for i, state in enumerate(states)
        for n in (1, 2, 3, 4)
    ]
    df = create_small_dataframe(
        spark, transitions, "state string, target string, n int"
    )
    assert_same_rows(markov.compute_absorption_probabilities(df, ["bad"], 4), expected)


def test_quantiles_are_observed_values_within_rank_tolerance(spark):
    group_expr = (
        "CASE WHEN id = 0 THEN 'single' WHEN id < 40 THEN NULL ELSE 'large' END AS g"
    )
    df = spark.range(400_000).selectExpr(group_expr, "xxhash64(id % 150000) AS v")
    values = {
        g: sorted(v)
        for g, v in collect_rows(df.groupBy("g").agg({"v": "collect_list"}))
    }
    actual = collect_rows(sketches.estimate_quantiles(df, ["g"], "v", [1, 25, 50, 99]))
    assert len(actual) == 12
    for g, percentile, n_rows, value in actual:
        ordered = values[g]
        ranks = range(
            bisect.bisect_left(ordered, value) + 1, bisect.bisect(ordered, value) + 1
        )
        assert n_rows == len(ordered)
        assert any(
            abs(rank - n_rows * percentile / 100) <= 1 + n_rows / 1000 for rank in ranks
        )


def test_rolling_distinct_counts_are_within_three_percent(spark):
    rng = random.Random(5)
    days = [date(2024, 1, 1) + timedelta(days=n) for n in [*range(0, 60, 2), 89, 200]]
    rows = [("big", rng.choice(days), rng.randrange(20_000)) for _ in range(30_000)]
    rows += [(None, rng.choice(days), rng.randrange(30)) for _ in range(60)]
    df = create_small_dataframe(spark, rows, "g string, day date, k bigint")
    actual = collect_rows(sketches.estimate_rolling_distinct(df, ["g"], "day", "k", 30))
    assert {row[:2] for row in actual} == {row[:2] for row in rows}
    for group, day, estimate in actual:
        exact = len({k for g, d, k in rows if g == group and 0 <= (day - d).days < 30})
        assert abs(estimate - exact) <= 0.03 * exact


def test_finds_heavy_hitters_among_many_rare_keys(spark):
    key = "CASE WHEN id < 100 THEN -1 WHEN id % 3 = 0 THEN -2 WHEN id >= 49852 THEN -3 ELSE id END"
    df = spark.range(50_000).selectExpr(f"{key} AS k")
    counts = Counter(k for (k,) in collect_rows(df))
    expected = [(k, n, 50_000) for k, n in counts.items() if n >= 100]
    assert counts[-3] == 99
    assert_same_rows(sketches.find_heavy_hitters(df, "k", one_in=500), expected)
