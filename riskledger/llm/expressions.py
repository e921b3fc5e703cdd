"""SQL expressions that several corpus operators share."""

from __future__ import annotations

from riskledger.functions.sql import literal

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def split_words(text: str) -> str:
    """Return SQL that splits ``text`` into words on ASCII whitespace."""
    return f"regexp_extract_all({text}, {literal(WORD)}, 0)"


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` in ``body``.

    Spark does not eliminate common subexpressions inside a lambda, so an inlined value would be
    recomputed for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def running_sums(array_expr: str) -> str:
    """Return SQL that computes an array's prefix sums in about log2(size) passes."""
    return let(
        "_terms",
        array_expr,
        """aggregate(
               sequence(0, int(log2(size(_terms) + 1))), _terms,
               (_sums, _pass) -> transform(
                   _sums,
                   (_sum, _i) -> _sum + coalesce(get(_sums, _i - shiftleft(1, _pass)), 0)))""",
    )
