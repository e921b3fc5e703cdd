from __future__ import annotations

import re
from collections import Counter

import pytest

from riskledger.errors import SettingError
from riskledger.llm.quality import Rule, evaluate_quality, filter_by_quality
from riskledger.llm.queries import quality_rules, read_corpus_table
from riskledger.session import create_small_dataframe
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    uses_python_workers,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark, capsys):
    texts = [
        "a b",
        "a a a a",
        "a b c x a b c",
        "A b c a b c",
        "x\n \nx\n \nx \nx\r",
        "<#> a|b",
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    result = evaluate_quality(
        add_conflicting_columns(documents(spark, rows), ["quality", "_m", "_words"])
    )
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    actual = result.select("doc_id", *(f"quality.{name}" for name in metrics))
    assert_same_rows(
        actual, [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows]
    )
    assert not uses_python_workers(result, capsys)


def test_each_rule_flags_matching_low_quality_text(spark):
    # The low-quality samples are synthetic, derived from one clean text.
    clean_text = generate_text(1, 200)
    words = clean_text.split()
    lines = [" ".join(words[start : start + 10]) for start in range(0, 200, 10)]
    failing_text_by_rule = {
        "length": generate_text(1, 49),
        "repeated_phrases": " ".join(words[:60] * 3),
        "word_length": " ".join(word if len(word) < 4 else word * 3 for word in words),
        "symbols": " # ".join(words),
        "capitals": " ".join(word if len(word) < 4 else word.upper() for word in words),
        "digits": " ".join(f"{word} {n:05d}" for n, word in enumerate(words)),
        "stop_words": " ".join(word for word in words if len(word) > 4),
        "repeated_lines": "\nmenu\n".join(lines),
        "bullets": "\n".join(f"- {line}" for line in lines),
        "ellipses": "...\n".join(lines),
    }
    docs = create_small_dataframe(
        spark,
        [*failing_text_by_rule.items(), ("", clean_text), ("", generate_text(1, 50))],
        "rule string, text string",
    )
    for row in evaluate_quality(docs).collect():
        assert row.rule in row.quality.failed if row.rule else row.quality.kept


def test_ratio_threshold_is_inclusive(spark):
    rules = [Rule("symbols", "n_symbols", "n_words", high=0.3)]
    docs = documents(spark, [(1, "# # # a b c d e f g"), (2, "# # # a b c d e f")])
    assert [row.doc_id for row in filter_by_quality(docs, rules).collect()] == [1]
    with pytest.raises(SettingError):
        evaluate_quality(docs, [Rule("typo", "n_symbol", high=1)])


def test_stop_word_rule_skips_unsupported_languages(spark):
    text = " ".join(word for word in generate_text(1, 200).split() if len(word) > 4)
    docs = create_small_dataframe(
        spark, [("fi", text), ("en", text), (None, text)], "lang string, text string"
    )
    assert [row.lang for row in filter_by_quality(docs).collect()] == ["fi"]


def test_filter_preserves_columns_and_duplicate_rows(spark):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_documents()), ["quality", "row"]
    )
    filtered = filter_by_quality(docs)
    assert filtered.columns == docs.columns
    assert Counter(row.doc_id for row in filtered.collect()) == {
        None: 2,
        904: 3,
        908: 1,
        2**62: 1,
    }
    assert filter_by_quality(documents(spark, [])).count() == 0


def test_filter_decisions_match_labels(spark, medium_dir):
    labels = read_corpus_table(spark, medium_dir, "labels")
    labelled = (
        quality_rules(spark, medium_dir).join(labels, "doc_id").where("n_words >= 50")
    )
    pass_rate = labelled.toPandas().groupby("quality").kept.mean()
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.05
