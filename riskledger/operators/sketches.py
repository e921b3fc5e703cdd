"""Approximate aggregations using sketches whose size is independent of the data volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskledger.functions.sql import array_of, exprs, is_in

# About 0.02% rank error and 0.8% relative error.
_KLL_SIZE = 16384
_HLL_LOG2_SIZE = 14

# Number of input partitions whose sketches are merged in one task before the final merge.
_PARTITIONS_PER_MERGE = 512


def estimate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_expr: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Return the approximate ``value`` and exact ``n_rows`` per group and ``percentile``.

    ``value_expr`` is a bigint expression. A KLL sketch stores its items unchanged, so the result
    always occurs in the input, which ``percentile_approx`` cannot guarantee beyond 15 digits.
    """
    merge_group = f"spark_partition_id() div {_PARTITIONS_PER_MERGE} AS stretch"
    ranks = array_of(percentile / 100 for percentile in percentiles)
    merged = f"kll_merge_agg_bigint(sketch, {_KLL_SIZE})"
    return (
        df.selectExpr(*group_cols, f"{value_expr} AS value", merge_group)
        .groupBy(*group_cols, "stretch")
        .agg(
            *exprs(
                f"kll_sketch_agg_bigint(value, {_KLL_SIZE}) AS sketch", "count(*) AS n"
            )
        )
        .groupBy(*group_cols)
        .agg(
            *exprs(
                f"kll_sketch_get_quantile_bigint({merged}, {ranks}) AS at",
                "sum(n) AS n_rows",
            )
        )
        .selectExpr(*group_cols, "n_rows", "posexplode(at) AS (i, value)")
        .selectExpr(
            *group_cols, f"{array_of(percentiles)}[i] AS percentile", "n_rows", "value"
        )
    )


def estimate_rolling_distinct(
    df: DataFrame, group_cols: Sequence[str], date_col: str, key: str, window_days: int
) -> DataFrame:
    """Estimate distinct keys over the trailing ``window_days`` per group and date in the input."""
    window_spec = (
        f"PARTITION BY {', '.join(group_cols)} ORDER BY unix_date({date_col})"
        f" RANGE BETWEEN {window_days - 1} PRECEDING AND CURRENT ROW"
    )
    estimate = (
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({window_spec})) AS estimate"
    )
    sketch = f"hll_sketch_agg({key}, {_HLL_LOG2_SIZE}) AS sketch"
    return (
        df.groupBy(*group_cols, date_col)
        .agg(*exprs(sketch))
        .selectExpr(*group_cols, date_col, estimate)
    )


def find_heavy_hitters(df: DataFrame, key: str, one_in: int) -> DataFrame:
    """Return keys with frequency at least ``1 / one_in``, with exact ``n_rows`` and ``total_rows``.

    A frequent-items pass yields at most ``2 * one_in`` candidates with no false negatives. A
    second pass counts only those, so the long tail of keys is never shuffled.
    """
    keys_df = df.filter(f"{key} IS NOT NULL").select(key)
    candidates = keys_df.freqItems([key], support=1 / (2 * one_in)).first()[0]
    return (
        keys_df.selectExpr(f"if({is_in(key, candidates)}, {key}, NULL) AS {key}")
        .groupBy(key)
        .agg(*exprs("count(*) AS n_rows", "sum(count(*)) OVER () AS total_rows"))
        .filter(f"{key} IS NOT NULL AND n_rows * {one_in} >= total_rows")
    )
