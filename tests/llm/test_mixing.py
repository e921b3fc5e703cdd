from __future__ import annotations

from collections import Counter
from dataclasses import replace
from itertools import cycle

import numpy as np
import pytest

from riskledger.errors import InputError
from riskledger.llm import mixing, queries
from riskledger.llm.mixing import (
    Recipe,
    mixed_blocks,
    mixed_documents,
    plan_mixture,
    sample_shard_counts,
)
from riskledger.session import create_small_dataframe
from tests.llm.corpora import (
    make_edge_case_documents,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows, spark_settings

RECIPE = Recipe((5, 2, 1), block_words=16, shard_blocks=20)
SOURCES = ["B", *["a"] * 3, *["é"] * 12, *[None] * 4]
# Each word encodes its document ID and its position in that document.
ROWS = [
    (n, " ".join(f"{n}:{k}" for k in range(n * 7 % 53)), SOURCES[n % 20])
    for n in range(200)
]


def make_source_df(spark, rows, n_partitions=3):
    df = create_small_dataframe(spark, rows, "doc_id long, text string, source string")
    return df.repartition(n_partitions)


def test_targets_are_capped_at_three_epochs_and_excess_is_redistributed():
    targets = Recipe((5, 2, 1)).targets({None: 0, "c": 890, "b": 100, "a": 10})
    assert list(targets.items()) == [("a", 30), ("b", 300), ("c", 670), (None, 0)]
    config = Recipe({"a": 1, "b": 3}, share=0.5)
    assert config.targets({"a": 40, "b": 40, "c": 80}) == {"a": 20, "b": 60, "c": 0}


def test_shard_counts_fill_shards_and_assign_each_draw_once():
    n_draws = np.array([5000, 0, 1999, 3, 1000])
    offsets, counts = map(
        np.array,
        zip(*(sample_shard_counts(n_draws, 100, shard, 0) for shard in range(81))),
    )
    assert counts.sum(axis=1).tolist() == [100] * 80 + [2]
    assert counts.sum(axis=0).tolist() == n_draws.tolist()
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert 3.5 < counts[:-1, 0].std() < 6.5


def test_each_source_meets_target_word_count(spark, many_partitions):
    rows = [
        *ROWS,
        *((doc_id, text, "odd") for doc_id, text in make_edge_case_documents()),
        (1, "", "void"),
    ]
    docs = add_conflicting_columns(
        make_source_df(spark, rows), ["size", "start", "row_key", "target"]
    )
    plan = plan_mixture(docs, RECIPE).collect()
    assert Counter((r.doc_id, r.size) for r in plan) == Counter(
        (i, len(split_words(t))) for i, t, _ in rows
    )
    assert all(row.taken <= 3 * row.size for row in plan)
    sizes, sampled_counts = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    targets = RECIPE.targets(sizes)
    assert {(r.source, r.source_size, r.target) for r in plan} == {
        (s, sizes[s], float(t)) for s, t in targets.items()
    }
    assert dict(sampled_counts) == {
        source: round(target) for source, target in targets.items()
    }


def reference_targets(sizes):
    """Allocate words by weight, cap each source at three epochs, and redistribute the excess."""
    names = [*sorted(set(sizes) - {None}), *({None} & set(sizes))]
    weights, capped = dict(zip(names, cycle([5, 2, 1]))), {}
    while True:
        budget = sum(sizes.values()) - sum(capped.values())
        weight_sum = sum(weights[name] for name in names if name not in capped)
        targets = {
            name: budget * weights[name] / weight_sum
            for name in names
            if name not in capped
        }
        if not (
            over_cap := [name for name in targets if targets[name] > 3 * sizes[name]]
        ):
            return targets | capped
        capped |= {name: 3.0 * sizes[name] for name in over_cap}


def test_query_matches_reference_targets(spark, tmp_path):
    rows = [
        *ROWS,
        (300, None, "void"),
        (301, "a few\twords", "Z"),
        (302, "x " * 900, "𝔘"),
    ]
    make_source_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    sizes, sampled_counts = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    actual = queries.source_mixture(spark, str(tmp_path)).toArrow()
    expected = [
        (n, len(split_words(text)), sizes[s], targets[s], s) for n, text, s in rows
    ]
    assert_same_rows(actual.drop_columns("taken"), expected)
    for _, size, source_size, target, n_sampled, source in collect_rows(actual):
        epochs = round(target) // max(source_size, 1)
        assert epochs * size <= n_sampled <= min(epochs + 1, 3) * size
        sampled_counts[source] += n_sampled
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_blocks_and_documents_contain_planned_words(spark):
    docs = add_conflicting_columns(
        make_source_df(spark, ROWS + ROWS[:9]), ["row", "takes", "cut"]
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    planned_words = Counter(
        f"{row.doc_id}:{span.first_word + k}"
        for row in plan_mixture(docs, RECIPE).collect()
        for span in row.takes
        for k in range(span.n_words)
    )
    blocks = mixed_blocks(docs, RECIPE).collect()
    assert Counter(word for block in blocks for word in block.words) == planned_words
    assert sorted((b.shard, b.slot) for b in blocks) == [
        divmod(n, 20) for n in range(len(blocks))
    ]
    assert sum(len(block.words) != 16 for block in blocks) <= 3 * len(set(SOURCES))
    mixed = mixed_documents(docs, RECIPE)
    assert mixed.dtypes == docs.dtypes
    rows = mixed.collect()
    assert Counter(word for row in rows for word in row.text.split()) == planned_words
    assert all(row.n_chars == len(row.text) and row.cut == "extra" for row in rows)


def test_plan_depends_on_seed_but_not_row_order_or_partitioning(spark):
    baseline = plan_mixture(make_source_df(spark, ROWS), RECIPE)
    baseline = baseline.selectExpr("doc_id", "string(takes)").toArrow()
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        repartitioned = plan_mixture(make_source_df(spark, ROWS[::-1], 7), RECIPE)
        assert_same_rows(repartitioned.selectExpr("doc_id", "string(takes)"), baseline)
    reseeded = plan_mixture(make_source_df(spark, ROWS), replace(RECIPE, seed=1))
    assert set(collect_rows(reseeded.selectExpr("doc_id", "string(takes)"))) != set(
        collect_rows(baseline)
    )


def test_handles_empty_input_and_rejects_too_many_sources(spark, monkeypatch):
    assert mixed_documents(make_source_df(spark, []), RECIPE).count() == 0
    assert (
        plan_mixture(make_source_df(spark, [(1, None, None)]), RECIPE).first().taken
        == 0
    )
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(InputError):
        plan_mixture(make_source_df(spark, ROWS), RECIPE)
