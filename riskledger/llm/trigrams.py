"""A trigram inverted index, and Boolean queries that prefilter candidates for a regex search."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskledger.functions.sql import exprs, literal, is_in
from riskledger.llm.tasks import TEXT

# Identifies a row in the index. Rows with the same key share their postings, which can only add
# candidates.
DOC_KEY = f"xxhash64(bigint(doc_id), {TEXT})"

_MAX_EXPANSIONS = 16


class TrigramQuery(NamedTuple):
    """Trigrams and subqueries combined with AND or OR."""

    operator: str
    terms: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        return {
            g
            for term in self.terms
            for g in ([term] if _is_trigram(term) else term.trigrams())
        }

    def holds_for(self, trigrams_col: str) -> str:
        """Return this query as a SQL predicate on an array of a text's trigrams."""
        conditions = (
            (
                f"array_contains({trigrams_col}, {literal(t)})"
                if _is_trigram(t)
                else t.holds_for(trigrams_col)
            )
            for t in self.terms
        )
        return "(" + f" {self.operator} ".join(conditions) + ")"


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Return the query that lowercased text must satisfy for ``pattern`` to match, if any."""
    return _sequence_query(regex_parser.parse(pattern))


def build_trigram_postings(docs: DataFrame) -> DataFrame:
    """Build an inverted index of ``trigram`` and ``doc_key`` over byte trigrams of lowercased text.

    The index can be persisted and searched repeatedly. When it is searched directly, Spark filters
    the postings to the query's trigrams before any shuffle.
    """
    return (
        docs.selectExpr(f"{DOC_KEY} AS doc_key", f"binary(lower({TEXT})) AS bytes")
        .selectExpr("*", "explode(sequence(1, greatest(length(bytes) - 2, 1))) AS at")
        .selectExpr("string(substring(bytes, at, 3)) AS trigram", "doc_key")
        .distinct()
    )


def search(postings: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each ``doc_key`` that matches a query, with the matching query names in ``met``."""
    query_trigrams = sorted(
        {trigram for query in queries.values() for trigram in query.trigrams()}
    )
    matches_sql = ", ".join(
        f"if({query.holds_for('present')}, {literal(name)}, NULL)"
        for name, query in queries.items()
    )
    return (
        postings.filter(is_in("trigram", query_trigrams))
        .groupBy("doc_key")
        .agg(*exprs("collect_set(trigram) AS present"))
        .selectExpr(
            "doc_key",
            f"array_compact(CAST(array({matches_sql}) AS array<string>)) AS met",
        )
        .filter("size(met) > 0")
    )


def _is_trigram(term: TrigramQuery | str) -> bool:
    return isinstance(term, str)


def _sequence_query(nodes: Iterable[tuple]) -> TrigramQuery | None:
    """Group nodes into runs with few literal expansions, and require one expansion of each run."""
    clauses: list[TrigramQuery | None] = []
    run = {""}
    for node in nodes:
        expansions = _expand_literals([node])
        if expansions is not None and len(run) * len(expansions) <= _MAX_EXPANSIONS:
            run = {prefix + suffix for prefix in run for suffix in expansions}
            continue
        clauses.append(_expansions_query(run))
        run = expansions or {""}
        if expansions is None:
            clauses.append(_subpattern_query(*node))
    terms = tuple(dict.fromkeys(filter(None, [*clauses, _expansions_query(run)])))
    return TrigramQuery("AND", terms) if terms else None


def _subpattern_query(opcode: int, argument: tuple) -> TrigramQuery | None:
    if opcode is regex_parser.SUBPATTERN:
        return _sequence_query(argument[-1])
    if opcode is regex_parser.BRANCH:
        branches = tuple(map(_sequence_query, argument[1]))
        return TrigramQuery("OR", branches) if all(branches) else None
    if opcode in (regex_parser.MAX_REPEAT, regex_parser.MIN_REPEAT) and argument[0] > 0:
        return _sequence_query(argument[2])
    return None


def _expansions_query(expansions: set[str]) -> TrigramQuery | None:
    if any(len(expansion) < 3 for expansion in expansions):
        return None
    options = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in expansions}
    minimal_sets = sorted(
        sorted(o) for o in options if not any(other < o for other in options)
    )
    return TrigramQuery(
        "OR", tuple(TrigramQuery("AND", tuple(option)) for option in minimal_sets)
    )


def _expand_literals(nodes: Iterable[tuple]) -> set[str] | None:
    """Return all matching strings, lowercased, or None if too many, non-ASCII or unsupported."""
    expansions = {""}
    for opcode, argument in nodes:
        if opcode is regex_parser.LITERAL and argument < 128:
            options = [{chr(argument).lower()}]
        elif opcode is regex_parser.IN:
            options = [_expand_literals([member]) for member in argument]
        elif opcode is regex_parser.SUBPATTERN:
            options = [_expand_literals(argument[-1])]
        elif opcode is regex_parser.BRANCH:
            options = [_expand_literals(branch) for branch in argument[1]]
        elif opcode is regex_parser.MAX_REPEAT and argument[:2] == (0, 1):
            options = [{""}, _expand_literals(argument[2])]
        else:
            return None
        if None in options:
            return None
        expansions = {
            prefix + suffix
            for prefix in expansions
            for option in options
            for suffix in option
        }
        if len(expansions) > _MAX_EXPANSIONS:
            return None
    return expansions
