from __future__ import annotations

import hashlib
import random
import re

import pytest

from riskledger.errors import SettingError
from riskledger.llm import queries
from riskledger.llm.secret_scan import RULES, SecretRule, find_secrets
from riskledger.llm.tasks import stored
from riskledger.llm.trigrams import build_trigram_postings, build_trigram_query
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    uses_python_workers,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

# All credentials in this file are fake test data.
FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "SECRET",
        "token",
        "api_key",
        "ApiKey",
        "toKen",
        "AKIA",
        "akia",
    ),
    *("=", ": ", " = '", '":"', " ", "\n", "é", "🙂", "İ"),
    *("0123456789abcdef", "0123456789a", "MADEUP0EXAMPLE", "madeup/value", "x"),
    *("Bearer ", "ghp_" + "madeup" * 6, "xoxb-", "-----BEGIN RSA PRIVATE KEY-----"),
]
SECRET_SPANS_EXPR = (
    "array_join(transform(secrets, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
)


def reference_secret_spans(text, whole_matches=False):
    spans = sorted(
        (
            match.start(0 if whole_matches else rule.group),
            rule_index,
            match.end(),
            rule.kind,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)


def test_scan_matches_brute_force_regex_search(spark, many_partitions, capsys):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14)))) for n in range(1500)
    ]
    rows += [
        *make_edge_case_documents(),
        (None, "token=0123456789abcdef"),
        (7, "0123456789abcdef " * 5000),
    ]
    result = find_secrets(
        add_conflicting_columns(
            documents(spark, rows), ["row", "met", "doc_key", "secrets"]
        )
    )
    expected = [
        (doc_id, reference_secret_spans(text), "extra") for doc_id, text in rows
    ]
    assert_same_rows(result.selectExpr("doc_id", SECRET_SPANS_EXPR, "met"), expected)
    assert all(
        any(f"{kind}:" in row[1] for row in expected)
        for kind in ("assign", "access", "hex")
    )
    assert not uses_python_workers(result, capsys)


def test_spans_use_code_point_offsets_and_exclude_short_matches(spark):
    rows = [
        (1, "🙂 Token: 'madeup-value'"),
        (2, "token=madeup-valu"),
        (3, "secret=0123456789abcdef"),
        (4, "AKIAMADEUP0EXAMPL AKIAMADEUP0EXAMPLE"),
    ]
    docs = documents(spark, rows)
    result = find_secrets(docs, postings=stored(build_trigram_postings(docs)))
    expected = [
        (1, "assign:10:22"),
        (2, ""),
        (3, "assign:7:23,hex:7:23"),
        (4, "access:18:36"),
    ]
    assert_same_rows(result.selectExpr("doc_id", SECRET_SPANS_EXPR), expected)


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        ("AKIA[A-Z0-9]+", {"aki", "kia"}),
        ("api_?key", {"api", "pi_", "i_k", "_ke", "pik", "ike", "key"}),
        (r"(abc\d+|xyz)+", {"abc", "xyz"}),
        ("[0-9a-f]{16,}", None),
        ("abc|de", None),
        ("(abc)*d", None),
        ("[^a]bc", None),
    ],
)
def test_trigram_query_contains_only_required_trigrams(pattern, trigrams):
    query = build_trigram_query(pattern)
    assert (query and query.trigrams()) == trigrams


def test_rules_without_trigrams_and_empty_input(spark):
    result = find_secrets(
        documents(spark, [(1, "a 1234")]), [SecretRule("pin", r"\d{4}")]
    )
    assert_same_rows(result.selectExpr(SECRET_SPANS_EXPR), [("pin:2:6",)])
    assert find_secrets(documents(spark, [])).collect() == []
    with pytest.raises(SettingError):
        find_secrets(documents(spark, []), [SecretRule("anything", "a*")])


def test_query_returns_whole_matches_sorted_by_start_offset(spark, tmp_path):
    rows = [
        (1, "🙂 Token: 'madeup-value'"),
        (2, "0123456789abcdefapikey=0123456789abcdef"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, spans in [
            (1, "assign:2:22"),
            (2, "hex:0:17,assign:16:39,hex:23:39"),
        ]
    ]
    result = queries.secret_spans(spark, str(tmp_path))
    assert_same_rows(result.select("doc_id", "base_sha256", "spans"), expected)
