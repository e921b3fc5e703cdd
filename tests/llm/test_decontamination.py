from __future__ import annotations

import re
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskledger.llm import passages
from riskledger.llm.decontamination import LeakSearch, drop_contaminated, find_leaks
from riskledger.llm.edit_distance import distances_within
from riskledger.llm.passages import PassageIndex
from riskledger.llm.words import tokenize_alphanumeric
from riskledger.session import create_small_dataframe
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

BENCHMARK_ITEMS = [
    (n, generate_text(5000 + n, size)) for n, size in enumerate([*range(5, 62, 2), 150])
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_small_dataframe(spark, items, "item_id long, text string")


def reference_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def reference_matches(rows, items):
    """Compare every text with every item, skipping texts missing too many item words to match."""
    items = [(item_id, re.findall(r"[^\W_]+", text.lower())) for item_id, text in items]
    for doc_id, text in rows:
        words = re.findall(r"[^\W_]+", text.lower())
        unique_words = set(words)
        for item_id, item in items:
            if sum(word not in unique_words for word in item) <= len(item) // 5:
                if (distance := reference_edit_distance(item, words)) <= len(item) // 5:
                    yield doc_id, item_id, distance


def search(items, texts):
    index = PassageIndex(tokenize_alphanumeric(pa.array(items)), 0.2, 0.98, 0)
    return set(index.find(tokenize_alphanumeric(pa.array(texts))))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_edit_distance_matches_reference(item, text):
    actual = distances_within(np.array([item, item[::-1]]), np.array([text, text]))
    assert actual.tolist() == [
        reference_edit_distance(item, text),
        reference_edit_distance(item[::-1], text),
    ]


def test_recall_and_distances_against_brute_force(spark):
    rows = []
    for doc_id in range(900):
        item_id, item = BENCHMARK_ITEMS[doc_id % len(BENCHMARK_ITEMS)]
        max_edits = len(item.split()) // 5
        n_edits = [0, 1, max_edits, max_edits, max_edits + 2][
            doc_id // len(BENCHMARK_ITEMS) % 5
        ]
        prefix = generate_text(doc_id, doc_id % 7)
        suffix = generate_text(~doc_id, doc_id % 3)
        rows.append(
            (doc_id, f"{prefix} {apply_random_edits(item, n_edits, doc_id)} {suffix}")
        )
    rows += [(doc_id, generate_text(doc_id, 300)) for doc_id in range(1000, 1100)]
    leaks = find_leaks(documents(spark, rows), benchmark(spark))
    actual = set(collect_rows(leaks.selectExpr("doc_id", "inline(leaks)")))
    expected = set(reference_matches(rows, BENCHMARK_ITEMS))
    assert actual <= expected
    assert len(actual) >= 0.97 * len(expected)
    assert all(distance > 0 for *_, distance in expected - actual)


def test_matches_ignore_case_and_punctuation_and_do_not_span_documents(spark):
    item = BENCHMARK_ITEMS[10][1]
    words = re.findall(r"\w+", item)
    rows = [
        (1, "“" + "”\u00a0— “".join(words).title() + "”"),
        (2, " ".join(words[:12])),
        (3, " ".join(words[12:])),
        (4, f"{generate_text(4, 60_000)} {item}"),
    ]
    leaks = find_leaks(
        documents(spark, rows, 1).sortWithinPartitions("doc_id"), benchmark(spark)
    )
    assert_same_rows(
        leaks.selectExpr("doc_id", "inline(leaks)"), [(1, 10, 0), (4, 10, 0)]
    )


def test_finds_short_items_and_items_in_unsegmented_scripts():
    # Synthetic questions.
    chinese = "一列火车每小时行驶八十公里，三小时之后它离出发的车站有多远？"
    thai = "แมวมีกี่ขา"
    items = ["Paris", "two plus two", "a a a a a a", chinese, thai, "GPU是什么"]
    texts = [
        "in PARIS, two plus two",
        "Parisian two plus three",
        f"题目{chinese}答案",
        chinese.replace("八十", "九十五").replace("，", ","),
        f"ถาม{thai}ครับ 请问gpu是什么呢",
        "b a a a b a a",
    ]
    expected = {
        (0, 0, 0),
        (0, 1, 0),
        (2, 3, 0),
        (3, 3, 2),
        (4, 4, 0),
        (4, 5, 0),
        (5, 2, 1),
    }
    assert search(items, texts) == expected


@pytest.mark.parametrize("first", [0, 150, 300])
def test_finds_long_item_regardless_of_edit_position(first):
    words = generate_text(1, 375).split()
    edited = [*words[:first], *(f"new{n}" for n in range(75)), *words[first + 75 :]]
    assert search([" ".join(words)], [" ".join(edited), " ".join(words[:290])]) == {
        (0, 0, 75)
    }


@pytest.mark.parametrize("n_own", [1, 6, 20])
def test_shared_prefix_recall_against_brute_force(n_own):
    items = [
        f"{generate_text(1, 18)} {generate_text(100 + n, n_own)}" for n in range(60)
    ]
    texts = [
        f"{generate_text(n, 5)} {apply_random_edits(items[n], n % 7, n)}"
        for n in range(40)
    ] + [generate_text(1, 18)]
    actual = search(items, texts)
    expected = set(reference_matches(enumerate(texts), enumerate(items)))
    assert actual <= expected and len(actual) >= 0.97 * len(expected)


def test_verifications_scale_sublinearly_with_shared_prefix_items():
    items = [
        f"{generate_text(1, 18)} {generate_text(1000 + n, 14)}" for n in range(5000)
    ]
    pages = [
        f"{generate_text(n, 20)} {generate_text(1, 18)} {generate_text(200 + n, 25)}"
        for n in range(2, 102)
    ]

    def count_verified(n_items):
        with mock.patch.object(
            passages, "distances_within", wraps=distances_within
        ) as spy:
            assert search(items[:n_items], [items[77], *pages]) == {(0, 77, 0)}
        return sum(len(call.args[0]) for call in spy.call_args_list)

    assert count_verified(5000) < min(
        3 * count_verified(500), len(items) * len(pages) / 100
    )


def test_multi_block_benchmark_with_edge_case_items(spark, caplog):
    items = [
        *BENCHMARK_ITEMS[5:12],
        BENCHMARK_ITEMS[5],
        (None, BENCHMARK_ITEMS[12][1]),
        (50, None),
        (51, "..."),
        (52, "of the"),
    ]
    text = " of the ".join(text for _, text in BENCHMARK_ITEMS[:13])
    docs = documents(spark, [(1, text), (1, text), (2, None)])
    leaks = find_leaks(docs, benchmark(spark, items), LeakSearch(block_bytes=400))
    expected = [None, *range(5, 12), 52]
    assert_same_rows(
        leaks.select("doc_id", "leaks.item_id"), [(1, expected)] * 2 + [(2, [])]
    )
    assert "[51]" in caplog.text
    leaks = find_leaks(docs, benchmark(spark, items), LeakSearch(min_words=3))
    assert (
        leaks.filter("array_contains(leaks.item_id, 52)").isEmpty()
        and "[51, 52]" in caplog.text
    )


def test_drop_contaminated_preserves_clean_edge_case_rows(spark):
    leaked = [(None, BENCHMARK_ITEMS[9][1]), (904, BENCHMARK_ITEMS[20][1])]
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_documents() + leaked), ["leaks", "row", "whole"]
    )
    clean_docs = drop_contaminated(docs, benchmark(spark))
    assert clean_docs.columns == docs.columns
    assert_same_rows(clean_docs.select("doc_id", "text"), make_edge_case_documents())


def test_handles_empty_tables(spark):
    assert find_leaks(documents(spark, []), benchmark(spark)).collect() == []
    assert (
        drop_contaminated(documents(spark, [(1, "text")]), benchmark(spark, [])).count()
        == 1
    )
