"""Strict date parsing and calendar helpers."""

from __future__ import annotations

import calendar
from datetime import date

from riskledger.functions.sql import literal

_YEAR_FIRST_PATTERN = literal(r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
_DAY_FIRST_PATTERN = literal(r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z")


def parse_date(text: str, day_first: bool = False) -> str:
    """Parse a date like ``2024-3-9`` or ``2024-03-09``; invalid dates or extra text yield null.

    With ``day_first``, ``9/3/2024`` and ``09/03/2024`` are also accepted.

    A cast alone would also accept a bare year, padding or a time of day, and a regex match costs
    ten times as much as the cast. Nearly all dates have the form ``????-??-?9``, for which the cast
    accepts only what the regex does, so they skip the regex.
    """
    is_standard_format = (
        f"octet_length({text}) = 10 AND substr({text}, 5, 1) = '-' AND substr({text}, 8, 1) = '-'"
        f" AND substr({text}, 10) >= '0' AND substr({text}, 10) <= '9' AND {text} >= '0001'"
    )
    when_clauses = (
        f"WHEN ({is_standard_format}) OR {text} RLIKE {_YEAR_FIRST_PATTERN} THEN {text}"
    )
    if day_first:
        reordered = f"regexp_replace({text}, {_DAY_FIRST_PATTERN}, '$3-$2-$1')"
        when_clauses += f" WHEN {text} RLIKE {_DAY_FIRST_PATTERN} THEN {reordered}"
    return f"try_cast(CASE {when_clauses} END AS date)"


def month_ends(start: date, end: date) -> list[date]:
    """Return the month-end dates from the month of ``start`` through the month of ``end``."""
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    months = ((index // 12, index % 12 + 1) for index in month_indices)
    return [
        date(year, month, calendar.monthrange(year, month)[1]) for year, month in months
    ]
