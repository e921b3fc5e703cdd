"""Scan text for credentials: select candidates with a trigram index, then verify with regexes."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskledger.errors import SettingError
from riskledger.functions.sql import literal, quoted
from riskledger.llm.expressions import let, running_sums
from riskledger.llm.tasks import TEXT, stored
from riskledger.llm.trigrams import (
    DOC_KEY,
    search,
    build_trigram_postings,
    build_trigram_query,
)
from riskledger.operators.joins import lookup


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret. ``pattern`` uses syntax common to Java and Python.

    Capture group ``group`` holds the secret and must end where the match ends. Matches whose secret
    is shorter than ``min_length`` are dropped, and the matched text is not rescanned.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Publicly documented key and token formats.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer\x20+([A-Za-z0-9._~+/=-]+)", group=1, min_length=20),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` array of (kind, start, end, match_start), sorted by start and rule order.

    ``start`` is the offset of the secret, and ``match_start`` is the offset of the full match,
    including any key name. Offsets are zero-based code points, and ``end`` is exclusive. Matches of
    the same kind are leftmost and non-overlapping. Each rule runs only on texts that pass its
    trigram prefilter, or on all texts if it has no required trigram. ``postings`` is an optional
    materialized result of ``build_trigram_postings(docs)``.

    Each row is scanned independently and without truncation, so ids may be null or duplicated. Null
    or empty text yields an empty array. An existing ``secrets`` column is replaced, and all other
    columns are preserved. Empty input returns an empty result.
    """
    _validate_rules(rules)
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern))
    }
    candidates_df = search(
        build_trigram_postings(docs) if postings is None else postings, queries
    )
    keyed_df = docs.selectExpr(
        "struct(*) AS row", f"{TEXT} AS text", f"{DOC_KEY} AS doc_key"
    )
    span_exprs = (
        (
            f"if(array_contains(met, {literal(rule.kind)}), {_match_spans(rule, rank)}, array())"
            if rule.kind in queries
            else _match_spans(rule, rank)
        )
        for rank, rule in enumerate(rules)
    )
    # Materialize the candidates so Spark knows their size and avoids shuffling the text when they
    # are small enough to broadcast.
    return lookup(keyed_df, stored(candidates_df), "doc_key").selectExpr(
        *(f"row.{quoted(name)}" for name in docs.columns if name.lower() != "secrets"),
        f"""transform(sort_array(concat({", ".join(span_exprs)})),
                      _s -> struct(_s.kind AS kind, _s.start AS start, _s.end AS end,
                                   _s.match_start AS match_start)) AS secrets""",
    )


def _validate_rules(rules: Sequence[SecretRule]) -> None:
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise SettingError(
            "A scan needs at least one rule, and a kind of its own for each"
        )
    for rule in rules:
        pattern = re.compile(rule.pattern)
        if rule.group > pattern.groups or pattern.match(""):
            raise SettingError(
                f"Rule {rule.kind} lacks its group or matches the empty text"
            )


def _match_spans(rule: SecretRule, rank: int) -> str:
    """Build a SQL expression for the spans matched by ``rule``.

    Spark does not report match offsets, so they come from a running sum of match and gap lengths.
    """
    pattern = literal(rule.pattern)
    lengths = f"""zip_with(_matches, slice(split(text, {pattern}), 1, size(_matches)),
                         (_match, _gap) -> length(_gap) + length(_match))"""
    secrets = (
        f"regexp_extract_all(text, {pattern}, {rule.group})"
        if rule.group
        else "_matches"
    )
    offsets = f"""zip_with(_matches, {running_sums(lengths)},
                          (_match, _end) -> struct(_end - length(_match) AS start, _end AS end))"""
    spans = f"""zip_with({secrets}, {offsets}, (_secret, _place) -> struct(
        _place.end - length(_secret) AS start, {rank} AS rank, _place.end AS end,
        {literal(rule.kind)} AS kind, _place.start AS match_start))"""
    return let(
        "_matches",
        f"regexp_extract_all(text, {pattern}, 0)",
        f"""if(size(_matches) = 0, array(),
               filter({spans}, _s -> _s.end - _s.start >= {rule.min_length}))""",
    )
