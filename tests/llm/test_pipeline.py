"""Test the pipeline end to end and the predefined queries on the sample tables."""

from __future__ import annotations

import hashlib
import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

import corpus_pipeline
from riskledger.llm import queries
from riskledger.llm.mixing import plan_mixture
from riskledger.llm.tasks import release, stored
from riskledger.llm.token_files import read_token_files
from riskledger.session import create_small_dataframe
from tests.llm import (
    test_decontamination,
    test_near_duplicates,
    test_quality,
    test_secret_scan,
    test_suffix_dedup,
)
from tests.llm.corpora import (
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(77, 30)


def write_inputs(spark, data_dir, rows):
    docs = create_small_dataframe(
        spark,
        [(i, text, None, source, None) for i, text, source in rows],
        DOCUMENT_SCHEMA,
    )
    docs = add_conflicting_columns(
        docs, ["row", "quality", "digest", "leaks", "size", "start"]
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    items = create_small_dataframe(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    )
    items.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path, library_ids):
    rows = [(n, generate_text(n, 300), "a" if n < 2 else "b") for n in range(10)]
    rows += [
        (20, " | ".join(generate_text(20, 200).split()), "a"),
        (21, generate_text(3, 300), "a"),
        (22, apply_random_edits(generate_text(4, 300), 2, 0), "a"),
        (
            23,
            f"{generate_text(23, 200)} {apply_random_edits(BENCHMARK_ITEM, 1, 0)}",
            "a",
        ),
        *((doc_id, text, None) for doc_id, text in make_edge_case_documents()),
    ]
    data_dir = write_inputs(spark, tmp_path, rows)
    results = [queries.read_corpus_table(spark, data_dir)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    _, filtered, deduped, clean, mixed, tokenized = (
        [row.doc_id for row in r.collect()] for r in results
    )
    assert set(filtered) == {*range(10), 21, 22, 23, None, 904, 908, 2**62}
    assert sorted(deduped) == [*range(10), 23, 904, 904, 908, 2**62]
    assert set(deduped) - set(clean) == {23}
    assert [mixed.count(n) for n in range(10)] == [3] * 10
    counts = [
        (row.doc_id, len(library_ids(row.text)) + 1) for row in results[4].collect()
    ]
    assert_same_rows(results[5].select("doc_id", "n_tokens"), counts)
    assert len(tokenized) == len(mixed)


def test_token_files_preserve_mixture_order(spark, tmp_path, many_partitions):
    data_dir = write_inputs(
        spark, tmp_path, [(n, generate_text(n, 90), "abbbbb"[n % 6]) for n in range(90)]
    )
    docs = queries.read_corpus_table(spark, data_dir)
    positions = {}
    for row in plan_mixture(docs, queries.SOURCE_MIX).collect():
        for span in sorted(row.takes, key=lambda span: span.first_word):
            positions.setdefault(
                (row.doc_id, span.epoch), (span.shard, span.slot, span.offset)
            )
    planned_order = [doc_id for doc_id, _ in sorted(positions, key=positions.get)]
    assert planned_order != sorted(planned_order) and planned_order.count(0) == 3

    mixed = corpus_pipeline.mix_sources(spark, docs, data_dir)
    output = str(tmp_path / "tokens")
    for df, path in ((stored(mixed), output), (mixed, None)):
        written = corpus_pipeline.write_tokens(spark, df, data_dir, path)
        assert [
            row.doc_id for row in written.orderBy("start").collect()
        ] == planned_order
    subset = read_token_files(spark, output, between=(10, 30)).orderBy("start")
    assert [row.doc_id for row in subset.collect()] == [
        n for n in planned_order if 10 <= n <= 30
    ]


def test_release_deletes_materialized_copy_but_not_source(spark, tmp_path):
    docs = queries.read_corpus_table(
        spark, write_inputs(spark, tmp_path, [(1, "text", "a")])
    )
    materialized = stored(docs)
    files = [Path(urlparse(df.inputFiles()[0]).path) for df in (docs, materialized)]
    release(docs, materialized)
    assert [file.exists() for file in files] == [True, False]


def test_handles_empty_corpus(spark, tmp_path):
    data_dir = write_inputs(spark, tmp_path, [])
    output = str(tmp_path / "tokens")
    assert corpus_pipeline.run(spark, data_dir, output).count() == 0
    assert read_token_files(spark, output).count() == 0


@pytest.fixture(scope="module")
def sample(spark, small_dir):
    return collect_rows(
        queries.read_corpus_table(spark, small_dir).select("doc_id", "text")
    )


def test_suffix_dedup_matches_reference(spark, small_dir, sample):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(bounds) // 2,
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, bounds, deduped in test_suffix_dedup.reference_suffix_dedup(
            sample
        )
    ]
    assert_same_rows(queries.suffix_dedup(spark, small_dir), expected)


def test_secret_spans(spark, small_dir, sample):
    def summarize(text):
        spans = test_secret_scan.reference_secret_spans(text, whole_matches=True)
        kinds = "assign", "access", "hex"
        base_spans = ",".join(
            span for span in spans.split(",") if span.startswith(kinds)
        )
        return (
            *map(base_spans.count, kinds),
            hashlib.sha256(base_spans.encode()).hexdigest(),
            spans,
        )

    assert_same_rows(
        queries.secret_spans(spark, small_dir), [(i, *summarize(t)) for i, t in sample]
    )


def test_quality_rules(spark, small_dir, sample):
    metrics = [
        (doc_id, *test_quality.reference_quality_metrics(text))
        for doc_id, text in sample
    ]
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in metrics]
    assert_same_rows(
        queries.quality_rules(spark, small_dir).drop("kept", "failed_rules"), expected
    )


def test_token_files_and_counts(spark, small_dir, sample, library_ids):
    expected_index = []
    expected_counts = []
    offset = 0
    for doc_id, text in sorted(sample):
        ids = library_ids(text)
        expected_index.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        )
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 512))
        offset += len(ids) + 1
    assert_same_rows(queries.token_files(spark, small_dir), expected_index)
    assert_same_rows(
        queries.token_counts(spark, small_dir).drop("chars_within_limit"),
        expected_counts,
    )


def test_shuffled_shards(spark, small_dir, sample):
    actual = queries.shuffled_shards(spark, small_dir)
    expected = [
        (i, len(t.encode()) + 1, zlib.crc32(t.encode()), "rows", None)
        for i, t in sample
    ]
    assert_same_rows(actual.drop("shard", "slot"), expected)
    assert_same_rows(
        actual.select("slot", "shard"), [divmod(n, 16) for n in range(len(sample))]
    )


def test_benchmark_leaks(spark, small_dir, sample):
    items = collect_rows(queries.read_corpus_table(spark, small_dir, "benchmark"))
    leaks = sorted(test_decontamination.reference_matches(sample, items))
    expected = []
    for doc_id, _ in sample:
        matches = {
            item_id: dist
            for leak_doc_id, item_id, dist in leaks
            if leak_doc_id == doc_id
        }
        item_ids = ",".join(map(str, matches))
        expected.append(
            (
                doc_id,
                bool(matches),
                len(matches),
                item_ids,
                min(matches.values(), default=None),
            )
        )
    assert leaks
    assert_same_rows(queries.benchmark_leaks(spark, small_dir), expected)


def test_warc_round_trip(spark, small_dir):
    pages = queries.read_corpus_table(spark, small_dir, "pages")
    actual = queries.warc_round_trip(spark, small_dir).select(
        "page_id", "payload_bytes", "payload_digest"
    )
    assert_same_rows(
        actual, pages.selectExpr("page_id", "octet_length(html)", "sha1(html)")
    )


def test_near_duplicate_groups(spark, small_dir, sample):
    assert_same_rows(
        queries.near_duplicates(spark, small_dir),
        test_near_duplicates.reference_near_duplicates(sample, 2),
    )


def test_source_mixture(spark, small_dir, sample):
    actual = stored(queries.source_mixture(spark, small_dir))
    assert_same_rows(
        actual.select("doc_id", "size"), [(i, len(split_words(t))) for i, t in sample]
    )
    source_totals = actual.groupBy("source", "target").sum("taken").collect()
    assert all(abs(n_sampled - target) <= 0.5 for _, target, n_sampled in source_totals)
