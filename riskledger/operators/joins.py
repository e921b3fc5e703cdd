"""Joins, unions and comparisons of tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from riskledger.functions.sql import array_of, exprs, literal
from riskledger.session import fits_broadcast, estimate_num_partitions

LeftJoinType = Literal["left", "left_semi", "left_anti"]

ROW_COUNT_COLUMN = "_n_rows"

_MAX_SALTED_KEYS = 16
_SAMPLE_FRACTION = 0.01
# Salts are hashed to partitions, so an even distribution requires many salts per partition.
_SALTS_PER_PARTITION = 32
# Compressed size on disk; a task that sorts these rows needs about 20 times as much memory.
_BYTES_PER_RANGE = 1 << 24
_SAMPLES_PER_RANGE = 60
# An average on-disk row size up to this value leaves enough candidates to fill the sample.
_BYTES_PER_CANDIDATE = 1 << 10


def lookup(
    rows: DataFrame, dimension: DataFrame, *keys: str, how: LeftJoinType = "left"
) -> DataFrame:
    """Left-join ``rows`` to a dimension with one row per key, using null-safe equality.

    Spark broadcasts the dimension, never ``rows``, if it is under the size threshold. Otherwise,
    adaptive query execution (AQE) splits skewed partitions across tasks, but only if the join reads
    directly from two shuffles and nothing downstream relies on their partitioning. An aggregated
    dimension, or a later aggregation on the key, would silently disable this. The null-safe
    comparison gives the join its own shuffle keys, so skew handling is always available.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(dimension.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_lookup(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: str,
    how: LeftJoinType = "left",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup`` with salting for skewed keys; ``spread_by`` distinguishes rows within a key.

    A small enough dimension is broadcast to avoid a shuffle. Otherwise, hot keys are detected by
    sampling and salted in proportion to their frequency, and their dimension rows are replicated
    for each salt. The sample affects only partitioning, never the result.

    If ``rows`` is expensive to compute, pass its source as ``origin`` to sample that key column
    instead. Sampling is skipped if ``origin`` has one row per key and a ``ROW_COUNT_COLUMN``.
    """
    if fits_broadcast(dimension):
        return lookup(rows, broadcast(dimension), key, how=how)
    n_salts = _salt_count_expr(rows if origin is None else origin, key)
    salted_df = rows.selectExpr("*", f"pmod(hash({spread_by}), {n_salts}) AS _salt")
    replicated_df = dimension.selectExpr(
        "*", f"explode(sequence(0, {n_salts} - 1)) AS _salt"
    )
    return lookup(salted_df, replicated_df, key, "_salt", how=how).drop("_salt")


def range_partitioned_lookup(
    rows: DataFrame, dimension: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Run a lookup join, range-partitioned by the non-null ``key`` and then ``order``.

    One shuffle serves both the join and a global sort. Boundaries come from a hash-based sample,
    so a hot key spans many ranges and its dimension row is replicated to each. Sample candidates
    are prefiltered on the key and the last ``order`` expression, which distinguishes rows within
    a key, so the remaining sort expressions are recomputed for only a few rows.
    """
    n_ranges = estimate_num_partitions(rows, _BYTES_PER_RANGE)
    fields = (f"{sort_expr} AS _{i}" for i, sort_expr in enumerate([key, *order]))
    keyed_df = rows.selectExpr("*", f"struct({', '.join(fields)}) AS _place")
    n_samples = _SAMPLES_PER_RANGE * n_ranges
    sample_modulus = max(
        estimate_num_partitions(rows, _BYTES_PER_CANDIDATE) // n_samples, 1
    )
    candidates = keyed_df.filter(f"xxhash64({key}, {order[-1]}) % {sample_modulus} = 0")
    sample_df = candidates.select("_place").orderBy(xxhash64("_place")).limit(n_samples)
    is_boundary = f"i > 0 AND bigint(i) * {n_ranges} % size(places) < {n_ranges}"
    (bounds_json,) = (
        sample_df.selectExpr("sort_array(collect_list(_place)) AS places")
        .selectExpr(f"to_json(filter(places, (place, i) -> {is_boundary}))")
        .first()
    )
    bounds_schema = f"array<{keyed_df.schema['_place'].dataType.simpleString()}>"
    bounds = f"from_json({literal(bounds_json)}, {literal(bounds_schema)})"
    strides = array_of(1 << bit for bit in reversed(range(n_ranges.bit_length())))

    def count_bounds(comparison: str) -> str:
        search_step = (
            f"if(get({bounds}, _n + _stride - 1){comparison}, _n + _stride, _n)"
        )
        return f"aggregate({strides}, 0, (_n, _stride) -> {search_step})"

    first_range, last_range = (count_bounds(f"._0 {op} {key}") for op in ("<", "<="))
    ranged_df = keyed_df.selectExpr(
        "* EXCEPT (_place)", f"{count_bounds(' <= _place')} AS _range"
    )
    replicated_df = dimension.selectExpr(
        "*", f"explode(sequence({first_range}, {last_range})) AS _range"
    )
    left, right = (
        df.repartitionById(n_ranges, "_range") for df in (ranged_df, replicated_df)
    )
    return left.join(right.hint("shuffle_hash"), ["_range", key], "left").drop("_range")


def semi_join(rows: DataFrame, other_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key exists in ``other_df``."""
    return lookup(rows, other_df.select(*keys).distinct(), *keys, how="left_semi")


def anti_join(rows: DataFrame, other_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key does not exist in ``other_df``."""
    return lookup(rows, other_df.select(*keys), *keys, how="left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame, *keys: str) -> DataFrame:
    """Return the row changes from ``old_df`` to ``new_df``, matched on a unique, non-null key.

    ``action`` is 'inserted', 'updated' or 'deleted'; a deleted row keeps only its key. The
    comparison is null-safe, and unchanged rows are omitted.
    """
    values = f"struct({', '.join(name for name in new_df.columns if name not in keys)})"
    before = old_df.selectExpr(*keys, f"{values} AS _old")
    after = new_df.selectExpr(*keys, f"{values} AS _new")
    return (
        before.join(after, list(keys), "full")
        .filter("_old IS DISTINCT FROM _new")
        .selectExpr(
            *keys,
            "_new.*",
            """CASE WHEN _old IS NULL THEN 'inserted' WHEN _new IS NULL THEN 'deleted'
                    ELSE 'updated' END AS action""",
        )
    )


def compute_upserts(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    aggregates: Iterable[str],
) -> DataFrame:
    """Merge incoming rows with existing rows of the same key using ``aggregates``.

    ``action`` is 'updated' for existing keys and 'inserted' for new ones. Keys absent from
    ``incoming_df`` are omitted.
    """
    matched_df = semi_join(existing_df, incoming_df, *keys).selectExpr(
        "*", "true AS _stored"
    )
    action = "if(bool_or(_stored), 'updated', 'inserted') AS action"
    return (
        union_all([matched_df, incoming_df])
        .groupBy(*keys)
        .agg(*exprs(*aggregates, action))
    )


def _salt_count_expr(rows: DataFrame, key: str) -> str:
    """Build the SQL for each key's salt count. Null keys, which rarely match, get the maximum."""
    max_salts = _SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    if ROW_COUNT_COLUMN in rows.columns:
        counts_df = rows.select(key, ROW_COUNT_COLUMN).dropna()
        hot_key_counts = dict(
            counts_df.orderBy(ROW_COUNT_COLUMN, ascending=False).take(_MAX_SALTED_KEYS)
        )
        (total,) = counts_df.selectExpr(f"sum({ROW_COUNT_COLUMN})").first()
    else:
        sample_counts_df = (
            rows.select(key)
            .sample(_SAMPLE_FRACTION, seed=0)
            .dropna()
            .rollup(key)
            .count()
        )
        hot_key_counts = dict(
            sample_counts_df.orderBy("count", ascending=False).take(
                _MAX_SALTED_KEYS + 1
            )
        )
        total = hot_key_counts.pop(None, 0)
    hot_key_cases = " ".join(
        f"WHEN {key} = {literal(value)} THEN {math.ceil(max_salts * count / total)}"
        for value, count in hot_key_counts.items()
    )
    return f"CASE WHEN {key} IS NULL THEN {max_salts} {hot_key_cases} ELSE 1 END"
