from __future__ import annotations

import math
import random
import re
from os.path import commonprefix
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskledger.llm import queries, suffix_dedup
from riskledger.llm.suffix_array import compute_lcp_array, suffix_array
from riskledger.llm.suffix_dedup import remove_duplicate_substrings
from riskledger.llm.tasks import map_batches
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


def reference_suffix_dedup(rows, min_bytes=50):
    texts = [(math.inf if i is None else i, (text or "").encode()) for i, text in rows]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(texts):
        for start in range(len(data) - min_bytes + 1):
            min_doc_id_by_window.setdefault(data[start : start + min_bytes], doc_id)
    for (original_id, _), (doc_id, data) in zip(rows, texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if min_doc_id_by_window[data[start : start + min_bytes]] < doc_id:
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
        span_offsets = [
            offset for run in re.finditer(b"\1+", removal_mask) for offset in run.span()
        ]
        yield original_id, len(data), span_offsets, bytes(
            b for b, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_reference(docs, rows, **options):
    result = remove_duplicate_substrings(docs, **options).selectExpr(
        "doc_id",
        "n_bytes",
        "flatten(transform(removed, r -> array(r.start, r.end)))",
        "kept",
    )
    assert_same_rows(result, reference_suffix_dedup(rows, options.get("min_bytes", 50)))


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(b"\0ab\xff"), max_size=200), st.integers(1, 4))
def test_suffix_and_lcp_arrays_match_naive_sort(byte_values, repeats):
    text = bytes(byte_values) * repeats
    data = np.frombuffer(text, np.uint8)
    suffix_order = suffix_array(data)
    assert suffix_order.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    lcp_lengths = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *suffix_order], suffix_order)
    ]
    assert compute_lcp_array(data, suffix_order, 50).tolist() == [
        min(n, 50) for n in lcp_lengths
    ]


@pytest.mark.parametrize(
    ("min_bytes", "shard_bytes"), [(50, 3000), (50, 1 << 19), (17, 900)]
)
def test_duplicates_shared_passages_and_edge_cases_match_reference(
    spark, min_bytes, shard_bytes
):
    passage = generate_text(1, 60)
    texts = [generate_text(seed, 120) for seed in range(10, 40)]
    texts += [
        apply_random_edits(text, 4, seed) for seed, text in enumerate(texts[:10])
    ] + texts[5:15]
    texts += [
        f"{generate_text(seed, 30)} {passage} {generate_text(-seed - 1, 9)}"
        for seed in range(50, 70)
    ]
    texts += ["ab" * 200, "ba" * 30, "\0" * 49, "\0" * 50, "\0" * 51, "x" * 120]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_documents()]
    docs = add_conflicting_columns(
        documents(spark, rows), ["shard", "lost", "kept", "n_bytes"]
    )
    assert_matches_reference(docs, rows, min_bytes=min_bytes, shard_bytes=shard_bytes)


def test_default_minimum_match_length_is_50_bytes(spark):
    text = "".join(f"{n:03d}" for n in range(40))
    texts = [text, f"<{text[:49]}>", f"<{text[60:110]}>", text[:30], text[30:60]]
    docs = documents(spark, list(enumerate(texts, 1)), n_partitions=1)
    result = remove_duplicate_substrings(docs).selectExpr(
        "doc_id", "n_bytes - length(kept)"
    )
    assert_same_rows(result, [(1, 0), (2, 0), (3, 50), (4, 0), (5, 0)])


@pytest.mark.parametrize("frequent", [100, 10_000])
def test_frequent_boilerplate_in_varied_contexts_matches_reference(
    spark, many_partitions, monkeypatch, frequent
):
    monkeypatch.setattr(suffix_dedup, "_FREQUENT_ANCHOR", frequent)
    monkeypatch.setattr(suffix_dedup, "_SUFFIXES_PER_MERGE", 500)
    boilerplate = "all rights reserved by the made-up publisher"
    rows = [(n, f"{n % 977:04d} {boilerplate} {n % 1301:04d}") for n in range(4000)]
    assert_matches_reference(documents(spark, rows), rows, shard_bytes=20_000)


@pytest.mark.parametrize(
    ("step", "idle"),
    [
        (
            "suffix_shards.suffix_array",
            lambda data: np.arange(len(data), dtype=np.int32),
        ),
        (
            "suffix_merge.merge_order",
            lambda runs: (None, np.arange(sum(map(len, runs)))),
        ),
    ],
)
def test_cross_shard_matches_require_suffix_sort_and_merge(spark, tmp_path, step, idle):
    for doc_id in range(2):
        duplicate_doc = documents(spark, [(doc_id, generate_text(1, 3000))], 1)
        duplicate_doc.write.parquet(str(tmp_path / "documents.parquet"), "append")

    def compute_max_removed_fraction():
        result = queries.suffix_dedup(spark, str(tmp_path))
        return result.selectExpr("max(n_removed / n_bytes)").first()[0]

    def map_batches_with_stubbed_step(df, batch_fn, schema):
        def run_with_stub(batches):
            with mock.patch(f"riskledger.llm.{step}", idle):
                yield from batch_fn(batches)

        return map_batches(df, run_with_stub, schema)

    assert compute_max_removed_fraction() == 1
    with mock.patch.object(suffix_dedup, "map_batches", map_batches_with_stubbed_step):
        assert compute_max_removed_fraction() < 0.5


def test_texts_below_min_bytes_and_empty_input(spark):
    rows = [(1, None), (2, "short"), (3, "x" * 49), (4, "x" * 49)]
    assert_matches_reference(documents(spark, rows), rows)
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
