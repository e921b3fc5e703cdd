"""Quality rules: a table of thresholds compiled into a single projection of built-in functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskledger.errors import SettingError
from riskledger.functions.sql import literal, is_in
from riskledger.llm.expressions import WORD, let, split_words
from riskledger.llm.tasks import TEXT


class Rule(NamedTuple):
    """A threshold rule that a document passes if ``low * per <= measure <= high * per``.

    ``measure`` and ``per`` are names from ``METRICS``. Without ``per``, the bounds are absolute
    counts.
    """

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None


METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_digits",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

BASE_RULES = (
    Rule("length", "n_words", low=50),
    Rule("repeated_phrases", "n_repeat_words", "n_words", high=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", low=3, high=10),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("capitals", "n_capitals", "word_chars", high=0.3),
    Rule("digits", "n_digits", "word_chars", high=0.3),
    Rule("stop_words", "n_stop_words", "n_words", low=0.05),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.4),
    Rule("bullets", "n_bullet_lines", "n_lines", high=0.9),
    Rule("ellipses", "n_ellipsis_lines", "n_lines", high=0.3),
)

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "a and are as at be by for from have in is it not of on or that the this to was with",
    "fr": "au avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une",
    "de": "auch auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "es": "al como con de del el en es la las lo los no para por que se su un una y",
}

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_UPPERCASE_PATTERN = r"\p{Lu}"
_BULLET_PATTERN = r"^\s*[-*•‣◦]\s"
_ELLIPSIS_PATTERN = r"(\.\.\.|…)\s*$"


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Add a ``quality`` struct with the ``METRICS``, the ``failed`` rule names and a ``kept`` flag.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_repeat_words`` counts the
    words covered by a word trigram that occurs more than once in the text. Stop words from all
    configured languages are counted. Stop word rules are skipped for rows whose optional ``lang``
    column names any other language.

    Each row is evaluated independently and without truncation, so ids may be null or duplicated.
    Null text is treated as empty and has zero counts. An existing ``quality`` column is replaced,
    and all other columns are preserved. Empty input returns an empty result.
    """
    is_unsupported_lang = "false"
    if "lang" in docs.columns:
        is_unsupported_lang = f"NOT {is_in('CAST(lang AS string)', stop_words)}"
    checks = ", ".join(
        f"if({_violates_rule(rule)}, {literal(rule.name)}, NULL)" for rule in rules
    )
    fields = ", ".join(f"_m.{name} AS {name}" for name in METRICS)
    quality_expr = let(
        "_failed",
        f"array_compact(CAST(array({checks}) AS array<string>))",
        f"struct({fields}, _failed AS failed, size(_failed) = 0 AS kept)",
    )
    return docs.withColumn(
        "quality",
        expr(let("_m", _measures(stop_words, is_unsupported_lang), quality_expr)),
    )


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass every rule in ``evaluate_quality``, with columns unchanged."""
    input_cols = [name for name in ("text", "lang") if name in docs.columns]
    evaluated_df = evaluate_quality(
        docs.selectExpr("struct(*) AS row", *input_cols), rules
    )
    return evaluated_df.filter("quality.kept").select("row.*")


def _violates_rule(rule: Rule) -> str:
    """Build the SQL predicate for a violation. Decimal bounds let exact boundary values pass."""
    unknown_metrics = {rule.measure, rule.per} - {None, *METRICS}
    if unknown_metrics or (rule.low is None and rule.high is None):
        raise SettingError(
            f"Rule {rule.name} needs a bound and measures out of {METRICS}"
        )
    denominator = f"_m.{rule.per}" if rule.per else "1"
    return " OR ".join(
        f"_m.{rule.measure} {op} CAST({literal(bound)} AS decimal(18, 6)) * {denominator}"
        for op, bound in (("<", rule.low), (">", rule.high))
        if bound is not None
    )


def _measures(stop_words: Mapping[str, str], is_unsupported_lang: str) -> str:
    stop_word_set = {word for words in stop_words.values() for word in words.split()}
    is_stop_word = is_in(
        "_w", sorted(stop_word_set | {word.capitalize() for word in stop_word_set})
    )
    metric_exprs = {
        "n_words": "size(_words)",
        "word_chars": "length(concat_ws('', _words))",
        "n_symbols": f"regexp_count({TEXT}, {literal(_SYMBOL_PATTERN)})",
        "n_capitals": f"regexp_count({TEXT}, {literal(_UPPERCASE_PATTERN)})",
        "n_digits": f"regexp_count({TEXT}, '[0-9]')",
        "n_stop_words": f"if({is_unsupported_lang}, NULL, size(filter(_words, _w -> {is_stop_word})))",
        "n_repeat_words": _count_repeated_phrase_words("_words"),
        "n_lines": "size(_lines)",
        "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
        "n_bullet_lines": f"size(filter(_lines, _l -> _l RLIKE {literal(_BULLET_PATTERN)}))",
        "n_ellipsis_lines": f"size(filter(_lines, _l -> _l RLIKE {literal(_ELLIPSIS_PATTERN)}))",
    }
    fields = ", ".join(f"bigint({metric_exprs[name]}) AS {name}" for name in METRICS)
    lines = rf"filter(split({TEXT}, '\n'), _l -> _l RLIKE {literal(WORD)})"
    return let("_words", split_words(TEXT), let("_lines", lines, f"struct({fields})"))


def _count_repeated_phrase_words(words: str) -> str:
    """Build a SQL expression that counts the words covered by repeated word trigrams.

    Sorting makes duplicate trigrams adjacent, so the cost is O(n log n) rather than O(n^2).
    """
    sorted_trigrams = f"""sort_array(transform(
        slice({words}, 1, greatest(size({words}) - 2, 0)),
        (_w, _i) -> struct(concat_ws(' ', _w, {words}[_i + 1], {words}[_i + 2]) AS phrase,
                           _i AS start)))"""
    duplicates = """filter(_phrases, (_p, _i) ->
        _p.phrase = get(_phrases, _i - 1).phrase OR _p.phrase = get(_phrases, _i + 1).phrase)"""
    word_indices = (
        f"flatten(transform({duplicates}, _p -> sequence(_p.start, _p.start + 2)))"
    )
    return let("_phrases", sorted_trigrams, f"size(array_distinct({word_indices}))")
