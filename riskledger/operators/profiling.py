"""Column profiling: counts and value ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskledger.functions.sql import array_of, exprs, literal, quoted


def unpivot_features(
    df: DataFrame, keep: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns to long format with ``position``, ``feature`` name and ``value``."""
    values = ", ".join(f"double({quoted(name)})" for name in columns)
    long_df = df.selectExpr(*keep, f"posexplode(array({values})) AS (position, value)")
    return long_df.selectExpr(
        *keep, "position", f"{array_of(columns)}[position] AS feature", "value"
    )


def null_profile(
    df: DataFrame, columns: Sequence[str], stages: Mapping[str, str]
) -> DataFrame:
    """Count rows and nulls per column for each stage (a named filter) in one pass.

    Every stage is reported, even an empty one.
    """
    stage_flags = [
        f"({condition}) <=> true AS in_{i}"
        for i, condition in enumerate(stages.values())
    ]
    null_flags = [
        f"{quoted(name)} IS NULL AS null_{j}" for j, name in enumerate(columns)
    ]
    flags_df = df.selectExpr(*stage_flags, *null_flags)
    stats_structs = ", ".join(
        f"struct({literal(stage)} AS stage, {literal(name)} AS column_name,"
        f" coalesce(sum(if(in_{i}, count, 0)), 0) AS n_rows,"
        f" coalesce(sum(if(in_{i} AND null_{j}, count, 0)), 0) AS n_null)"
        for i, stage in enumerate(stages)
        for j, name in enumerate(columns)
    )
    pattern_counts = flags_df.groupBy(*flags_df.columns).count()
    return pattern_counts.selectExpr(f"array({stats_structs}) AS cells").selectExpr(
        "inline(cells)"
    )


def summarise_table(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count, along with the row count."""
    stats_structs = ", ".join(
        f"struct({position} AS position, {literal(name)} AS column_name,"
        f" {literal(data_type)} AS data_type, count(*) AS n_rows, count({quoted(name)}) AS n_filled)"
        for position, (name, data_type) in enumerate(df.dtypes)
    )
    return df.selectExpr(f"array({stats_structs}) AS cells").selectExpr("inline(cells)")


def count_distinct_per_key(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the exact distinct count of each column per key, as ``n_<column>``.

    Spark shuffles by key and value before counting, so a hot key is spread across partitions.
    """
    counts = (f"count(DISTINCT {name}) AS n_{name}" for name in columns)
    return df.groupBy(key).agg(*exprs(*counts))


def summarise_numeric_columns(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return row, distinct key, non-null and zero counts, plus min and max, per numeric column."""
    stats_structs = ", ".join(
        f"struct({literal(name)} AS feature, count(*) AS n_rows, count(DISTINCT {key}) AS n_keys,"
        f" count({column}) AS n_filled, count_if({column} = 0) AS n_zero,"
        f" double(min({column})) AS min_value, double(max({column})) AS max_value)"
        for name, column in zip(columns, map(quoted, columns))
    )
    return df.selectExpr(f"array({stats_structs}) AS cells").selectExpr("inline(cells)")
