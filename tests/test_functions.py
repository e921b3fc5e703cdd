"""Tests comparing column expressions with Python references. All malformed text is synthetic."""

from __future__ import annotations

import bisect
import math
import random
import re
from datetime import date
from decimal import Decimal
from itertools import product

import pytest

from riskledger.config import MONEY_TYPE, FeatureWindow
from riskledger.errors import SettingError
from riskledger.functions import numeric, schedules, text
from riskledger.functions.dates import month_ends, parse_date
from riskledger.functions.sql import exprs, literal, is_in
from riskledger.session import create_small_dataframe
from tests.support import collect_rows


def evaluate(spark, expression: str, values: list, data_type: str = "string") -> list:
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in collect_rows(df.selectExpr(expression))]


def reference_parse_date(value: str, day_first: bool) -> date | None:
    match = re.fullmatch(r"(?P<y>[0-9]{4})-(?P<m>[0-9]{1,2})-(?P<d>[0-9]{1,2})", value)
    if day_first and not match:
        match = re.fullmatch(
            r"(?P<d>[0-9]{1,2})/(?P<m>[0-9]{1,2})/(?P<y>[0-9]{4})", value
        )
    try:
        return match and date(int(match["y"]), int(match["m"]), int(match["d"]))
    except ValueError:
        return None


@pytest.mark.parametrize("day_first", [False, True])
def test_parse_date_matches_strict_reference_with_one_or_two_typos(spark, day_first):
    def generate_typos(value: str) -> set[str]:
        chars = ["", *"0139-/+ T\n\t:Z٣é"]
        edits = product(range(len(value) + 1), chars, (0, 1))
        return {
            value[:i] + char + value[i + n_replaced :] for i, char, n_replaced in edits
        }

    single_edits = set().union(
        *map(generate_typos, ["2024-02-29", "2023-2-9", "0001-01-01", "05/01/2024"])
    )
    values = sorted(
        single_edits.union(
            *map(generate_typos, sorted(generate_typos("2024-12-31"))[::3])
        )
    )
    expected = [reference_parse_date(value, day_first) for value in values]
    assert evaluate(spark, parse_date("x", day_first), values) == expected


def test_month_ends_handles_year_boundaries_and_leap_days():
    actual = month_ends(date(2023, 12, 5), date(2024, 2, 1))
    assert actual == [date(2023, 12, 31), date(2024, 1, 31), date(2024, 2, 29)]


def test_code_normalization_strips_only_surrounding_whitespace(spark):
    codes = ["P ", "\tB\xa0", " P\n", "p", "P P", "PB", "  ", "\u200bP", None]
    recode_expr = text.recode(text.strip_whitespace("x"), {"P": "PAG", "B": "BOD"})
    expected = ["PAG", "BOD", "PAG", "p", "P P", "PB", "", "\u200bP", None]
    assert evaluate(spark, recode_expr, codes) == expected


def test_parse_number_is_stricter_than_cast(spark):
    amounts = {
        "12": "12",
        "+1.005": "1.01",
        "-1.005": "-1.01",
        ".5": "0.5",
        "9" * 16: "9" * 16,
    }
    invalid = [
        "$1200",
        " 1",
        "1\n",
        "1e3",
        "1,200.5",
        "1.2.3",
        "-",
        ".",
        "9" * 16 + ".995",
    ]
    actual = evaluate(spark, text.parse_number("x", MONEY_TYPE), [*amounts, *invalid])
    assert actual == [*map(Decimal, amounts.values()), *[None] * len(invalid)]

    bigint_inputs = ["+7", "-007", str(2**63 - 1), str(2**63), "7.0"]
    expected = [7, -7, 2**63 - 1, None, None]
    assert evaluate(spark, text.parse_number("x", "bigint"), bigint_inputs) == expected


def test_parse_csv_value_accepts_integers_formatted_as_floats(spark):
    values = ["7", "7.0", "7.5", "NA", "", None]
    assert evaluate(spark, text.parse_csv_value("x", "int"), values) == [
        7,
        7,
        *[None] * 4,
    ]


def test_literals_preserve_quotes_backslashes_and_precision(spark):
    values = ["it's", "back\\slash\\", 'a "b"\n', "'; DROP"]
    values += [0.1 + 0.2, -1e-300, -5, date(2024, 2, 9)]
    assert collect_rows(spark.range(1).selectExpr(*map(literal, values))) == [
        tuple(values)
    ]
    assert evaluate(spark, is_in("x", []), ["a"]) == [False]


def test_threshold_index_is_exact_at_and_around_boundaries(spark):
    edges = [k / 100 for k in range(101)]
    scores = [s for e in edges for s in (math.nextafter(e, 0), e, math.nextafter(e, 1))]
    expected = [bisect.bisect_right(edges, score) - 1 for score in scores]
    assert (
        evaluate(spark, numeric.threshold_index("x", 100), scores, "double") == expected
    )


def test_value_as_of_returns_latest_value_for_any_schedule_length(spark):
    rng = random.Random(1)
    steps = {
        n: {t: rng.choice([t, None]) for t in rng.sample(range(70), n)}
        for n in range(36)
    }
    rows = [
        (n, *step)
        for n, schedule in steps.items()
        for step in [*schedule.items(), (None, None)]
    ]
    as_of_df = (
        create_small_dataframe(spark, rows, "n int, t int, v int")
        .groupBy("n")
        .agg(
            *exprs(f"{schedules.collect_schedule('t', 'v', 't IS NOT NULL')} AS steps")
        )
        .selectExpr(
            "n", f"{schedules.to_searchable_schedule('steps', '-1')} AS schedule"
        )
        .selectExpr("*", "explode(sequence(-1, 70)) AS time")
        .selectExpr("n", "time", schedules.value_as_of("schedule", "time"))
    )
    for n, time, value in collect_rows(as_of_df):
        effective_times = [t for t in steps[n] if t <= time]
        assert value == (steps[n][max(effective_times)] if effective_times else -1)


@pytest.mark.parametrize("threshold", [-0.1, 1.1, math.nan])
def test_threshold_must_be_valid_probability(threshold):
    with pytest.raises(SettingError):
        numeric.meets_threshold("x", threshold)


@pytest.mark.parametrize("days", [(30, -1, 6), (5, 0, 6), (30, 0, 0)])
def test_feature_window_rejects_invalid_durations(days):
    with pytest.raises(SettingError):
        FeatureWindow(*days)
