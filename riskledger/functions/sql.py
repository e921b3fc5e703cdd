"""Helpers for safely embedding Python values and identifiers in SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

Value = str | int | float | date


def literal(value: Value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(int(value))


def array_of(values: Iterable[Value]) -> str:
    return f"array({', '.join(map(literal, values))})"


def is_in(column: str, values: Iterable[Value]) -> str:
    literals = ", ".join(map(literal, values))
    return f"({column} IN ({literals}))" if literals else "false"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for ``agg``, which has no ``selectExpr`` equivalent."""
    return [expr(expression) for expression in expressions]
