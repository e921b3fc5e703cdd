"""SQL expressions for monetary sums, ratios and score arithmetic."""

from __future__ import annotations

from collections.abc import Iterable

from riskledger.config import MONEY_SUM_TYPE, require_valid_threshold
from riskledger.functions.sql import literal


def sum_money(amount: str, over: str = "") -> str:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return f"CAST(coalesce(sum({amount}) {over}, 0) AS {MONEY_SUM_TYPE})"


def to_cents(amount: str) -> str:
    return f"bigint({amount} * 100)"


def sum_cents_as_money(cents: str, condition: str) -> str:
    """Sum ``cents`` over rows matching ``condition`` as an exact amount; null if none match.

    A decimal sum deserializes and reserializes a byte array for every row, even one that adds
    nothing. Summing billions of cents and the remainder as two integers is far cheaper and equally
    safe from overflow.
    """
    billions, remainder = (
        f"sum(if({condition}, {cents} {op} {10**9}, NULL))" for op in ("div", "%")
    )
    return f"CAST((CAST({billions} AS decimal(19)) * {10**9} + {remainder}) * 0.01 AS {MONEY_SUM_TYPE})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"


def ratio_if_positive(numerator: str, denominator: str) -> str:
    """Return the ratio as a double if ``denominator`` is positive, otherwise null."""
    return f"if({denominator} > 0, double({numerator}) / double({denominator}), NULL)"


def signed_log(value: str) -> str:
    """Return ln(1 + |x|) with the sign of x, which keeps a few huge accounts from dominating."""
    return f"signum({value}) * log1p(abs({value}))"


def threshold_index(score: str, steps: int) -> str:
    """Return the largest k such that ``score >= k / steps``.

    Flooring the product would be wrong on the boundaries: 0.29 * 100 is 28.999... in doubles.
    """
    nearest = f"rint({score} * {steps})"
    return f"int(if({score} >= {nearest} / {steps}, {nearest}, {nearest} - 1))"


def meets_threshold(score: str, threshold: float) -> str:
    """Return a predicate that is true for scores at or above the threshold."""
    require_valid_threshold(threshold)
    return f"({score} >= {literal(float(threshold))})"


def smoothed_proportion(count: str, total: str, n_bins: str | int) -> str:
    """Return a bin's proportion with additive smoothing of 0.5, so that no bin is empty."""
    return f"(({count} + 0.5D) / ({total} + 0.5D * {n_bins}))"


def psi_term(proportion: str, baseline: str) -> str:
    """Return one bin's contribution to the population stability index (PSI)."""
    return f"(({proportion} - {baseline}) * ln({proportion} / {baseline}))"


def fingerprint(columns: Iterable[str]) -> str:
    """Aggregate rows into an order-independent checksum, sensitive to duplicates and nulls."""
    hash_inputs = ", ".join(f"{name}, isnull({name})" for name in columns)
    return (
        f"concat(count(*), '_', sum(CAST(xxhash64({hash_inputs}) AS decimal(28, 0))))"
    )
