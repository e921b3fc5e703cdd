"""Window functions over groups too large for one task.

Spark processes each window partition in a single task. These operators use blocks instead:
contiguous ranges of the sort order, identified by ``BLOCK_COLUMN``. Each block is processed
independently, and a summary with one row per block propagates state across block boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from riskledger.functions.sql import exprs
from riskledger.operators.joins import lookup
from riskledger.session import materialize

BLOCK_COLUMN = "_block"

_COUNTED_BLOCK_BITS = 16


def over(by: Sequence[str], order: Sequence[str] = ()) -> str:
    """Build an OVER clause covering the whole partition, or up to the current row if ordered."""
    partition = f"PARTITION BY {', '.join(by)}" if by else ""
    frame = f"ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING" if order else ""
    return f"OVER ({partition} {frame})"


def assign_range_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Assign rows to evenly sized blocks by range-partitioning on ``order``, ascending.

    The boundaries are sampled, so the result is materialized: every consumer and every retried
    task must see the same blocks.
    """
    partitioned_df = df.repartitionByRange(*order)
    return materialize(
        partitioned_df.selectExpr("*", f"spark_partition_id() AS {BLOCK_COLUMN}")
    )


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Add ``c_before`` and ``c_total`` for each column c in ``counts``.

    These sum c over the group's preceding rows and over the whole group. ``order`` must be unique
    within a group. If ``df`` already has a ``BLOCK_COLUMN``, it is the leading sort key.
    """
    blocked_df = (
        df if BLOCK_COLUMN in df.columns else assign_range_blocks(df, [*by, *order])
    )
    offsets = blocked_df.groupBy(*by, BLOCK_COLUMN).agg(
        *exprs(
            *(
                f"sum(sum({c})) {over(by, [BLOCK_COLUMN])} - sum({c}) AS {c}_offset"
                for c in counts
            ),
            *(f"sum(sum({c})) {over(by)} AS {c}_total" for c in counts),
        )
    )
    block_window = over([*by, BLOCK_COLUMN], order)
    return (
        lookup(blocked_df, offsets, *by, BLOCK_COLUMN)
        .selectExpr(
            "*",
            *(
                f"{c}_offset + sum({c}) {block_window} - {c} AS {c}_before"
                for c in counts
            ),
        )
        .drop(BLOCK_COLUMN, *(f"{c}_offset" for c in counts))
    )


def with_row_index(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``place``, the zero-based row index within each group, and ``group_size``."""
    indexed_df = with_running_totals(
        df.selectExpr("*", "1 AS _row"), by, order, ["_row"]
    ).drop("_row")
    return indexed_df.withColumnsRenamed(
        {"_row_before": "place", "_row_total": "group_size"}
    )


def with_row_index_from_counter(
    df: DataFrame, group_cols: Sequence[str], counter: str
) -> DataFrame:
    """Add ``place``, a zero-based global row index ordered by ``group_cols`` and then ``counter``.

    The counter usually increments by one within a group, like a line number. In blocks without
    gaps the index is derived directly from the counter, so only blocks with gaps are shuffled.
    """
    block_expr = f"struct({', '.join(group_cols)}, shiftright({counter}, {_COUNTED_BLOCK_BITS}) AS _stretch)"
    blocked_df = df.selectExpr(
        "*", f"{block_expr} AS _counted", f"{counter} AS _counter"
    )
    aggregates = (
        "count(*) AS _size",
        "min(_counter) AS _first",
        "max(_counter) AS _last",
        "0 AS _all",
    )
    block_stats = materialize(blocked_df.groupBy("_counted").agg(*exprs(*aggregates)))
    offsets = materialize(
        with_running_totals(block_stats, ["_all"], ["_counted"], ["_size"])
    )

    def index_rows(block_filter: str, local_index: str) -> DataFrame:
        matched_df = blocked_df.join(
            broadcast(offsets.filter(block_filter)), "_counted"
        )
        return matched_df.select(
            *df.columns, expr(f"_size_before + {local_index} AS place")
        )

    is_contiguous = "_last - _first + 1 = _size"
    rank_expr = f"row_number() {over(['_counted'], ['_counter'])} - 1"
    return index_rows(is_contiguous, "(_counter - _first)").unionByName(
        index_rows(f"NOT {is_contiguous}", rank_expr)
    )


def with_previous_value(
    df: DataFrame, key: str, order: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``previous``, the lagged value within each key, and ``is_last``, marking its last row.

    The key must be non-null, and ``order`` must be unique within each key.
    """
    blocked_df = assign_range_blocks(df, [key, *order])
    row_struct = f"struct({', '.join([key, *order, value_col])})"
    boundaries = blocked_df.groupBy(BLOCK_COLUMN).agg(
        *exprs(
            f"lag(max({row_struct})) OVER (ORDER BY {BLOCK_COLUMN}) AS _entry_before",
            f"lead(min({key})) OVER (ORDER BY {BLOCK_COLUMN}) AS _key_after",
        )
    )
    block_window = (
        f"OVER (PARTITION BY {key}, {BLOCK_COLUMN} ORDER BY {', '.join(order)})"
    )
    return (
        lookup(blocked_df, boundaries, BLOCK_COLUMN)
        .selectExpr(
            "*",
            f"""CASE WHEN row_number() {block_window} > 1 THEN lag({value_col}) {block_window}
                     WHEN _entry_before.{key} = {key} THEN _entry_before.{value_col} END AS previous""",
            f"coalesce(lead({key}) {block_window}, _key_after) IS DISTINCT FROM {key} AS is_last",
        )
        .drop(BLOCK_COLUMN, "_entry_before", "_key_after")
    )
