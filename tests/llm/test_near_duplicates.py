from __future__ import annotations

import random
import re
from itertools import combinations, pairwise
from unittest import mock

import pytest

from riskledger.llm import near_duplicates
from riskledger.llm.components import connected_components
from riskledger.llm.minhash import Similarity
from riskledger.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from riskledger.llm.prefix_filter import prefix_postings
from riskledger.session import create_small_dataframe
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_near_duplicates(rows, width):
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    for (doc_id, _), doc_shingles, group in zip(rows, shingle_sets, groups):
        min_id = min(
            (rows[n][0] for n in group if rows[n][0] is not None), default=None
        )
        yield doc_id, len(doc_shingles), min_id, doc_id == min_id


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_reference_on_duplicates_edit_chains_and_edge_cases(spark, width):
    texts = [generate_text(seed, 40 + 9 * seed) for seed in range(60)]
    texts += [
        apply_random_edits(text, seed % 30, seed) for seed, text in enumerate(texts)
    ] + texts[:5]
    for seed in range(25):
        texts.append(apply_random_edits(texts[-1], 1, 100 + seed))
    texts += ["ONE", "one two", "One  Two\n", "É", "é"]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_documents()]
    docs = add_conflicting_columns(documents(spark, rows), ["digest", "node", "kept"])
    assert_same_rows(
        group_near_duplicates(docs, Similarity(width)),
        reference_near_duplicates(rows, width),
    )


@pytest.mark.parametrize("few", [1, 16, 100])
def test_dense_cluster_near_threshold_matches_reference(
    spark, many_partitions, monkeypatch, few
):
    monkeypatch.setattr(near_duplicates, "_FEW_LISTED", few)
    monkeypatch.setattr(near_duplicates, "_BLOCK_MEMBERS", 8)
    rows = [
        (seed, apply_random_edits(generate_text(1, 128), 4 + seed % 4, seed))
        for seed in range(90)
    ]
    expected = list(reference_near_duplicates(rows, 2))
    assert 5 < sum(is_canonical for *_, is_canonical in expected) < 85
    assert_same_rows(
        group_near_duplicates(documents(spark, rows), Similarity(2)), expected
    )


def test_prefix_filter_prunes_pages_sharing_only_boilerplate(spark):
    rows = [
        (n, f"{generate_text(1, 200)} {generate_text(100 + n, 50)}") for n in range(400)
    ]
    rows += [(400 + n, apply_random_edits(rows[50 * n][1], 3, n)) for n in range(8)]
    captured_postings = []

    def capture_postings(*args):
        result = prefix_postings(*args)
        captured_postings.append(result.collect())
        return result

    with mock.patch.object(near_duplicates, "prefix_postings", capture_postings):
        groups = group_near_duplicates(documents(spark, rows), Similarity(2))
    assert_same_rows(groups, reference_near_duplicates(rows, 2))
    [postings] = captured_postings
    assert len(postings) < len(rows) and all(
        posting.n_listed <= 4 for posting in postings
    )


def test_jaccard_threshold_is_inclusive(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e"), (3, "k l m n o"), (4, "k l m n")]
    actual = group_near_duplicates(documents(spark, rows), Similarity(2))
    assert_same_rows(
        actual.select("doc_id", "component_id"), [(1, 1), (2, 1), (3, 3), (4, 4)]
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 300) for seed in range(3))
    rows = [
        (5, text_a),
        (3, apply_random_edits(text_a, 1, 0)),
        (None, text_a),
        (7, text_b),
        (7, text_b),
    ]
    rows += [
        (7, apply_random_edits(text_b, 1, 0)),
        (None, text_c),
        (None, text_c),
        (8, ""),
        (9, ""),
        (10, None),
    ]
    docs = add_conflicting_columns(documents(spark, rows), ["digest", "first", "row"])
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_same_rows(deduped.select("doc_id"), [(3,), (7,), (None,), (8,), (9,), (10,)])


def test_connected_components_on_long_shuffled_paths(spark, many_partitions):
    nodes = random.Random(0).sample(range(200), 200)
    paths = nodes[:150], nodes[150:]
    edges = [(max(pair), min(pair)) for path in paths for pair in pairwise(path)]
    expected = [
        (node, min(path)) for path in paths for node in path if node != min(path)
    ]
    assert_same_rows(
        connected_components(
            create_small_dataframe(spark, edges, "node long, parent long")
        ),
        expected,
    )


def test_handles_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0
