"""Global row offsets and pseudorandom index permutations using built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length, monotonically_increasing_id, struct

from riskledger.functions.sql import exprs
from riskledger.llm.expressions import let
from riskledger.llm.tasks import get_shuffle_partitions, stored
from riskledger.operators.joins import union_all
from riskledger.operators.ordering import over

_FEISTEL_ROUNDS = 6
# Buckets are hash-partitioned, so many are needed per partition to avoid skew.
_BUCKETS_PER_PARTITION = 16


class OffsetResult(NamedTuple):
    """Rows with their ``start`` offset, and each group's ``total`` size."""

    rows: DataFrame
    totals: DataFrame


def assign_offsets(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], size_col: str
) -> OffsetResult:
    """Add a ``start`` offset: the sum of ``size_col`` over the preceding rows in each group.

    The first column of ``order_by`` must be a 64-bit hash. Its leading bits split every group into
    evenly sized buckets, so no task holds a whole group and no sampled range boundaries are needed.
    Each bucket's base offset is prepended as a sentinel row, so the rows are shuffled only once and
    no join is required.
    """
    bits = (
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    bucketed = df.selectExpr("*", f"shiftright({order_by[0]}, {64 - bits}) AS _lane")
    bucket_totals = stored(
        bucketed.groupBy(*group_by, "_lane").agg(*exprs(f"sum({size_col}) AS total"))
    )
    offsets = bucket_totals.selectExpr(
        *group_by,
        "_lane",
        f"sum(total) {over(group_by, ['_lane'])} - total AS {size_col}",
    )
    return OffsetResult(
        union_all([bucketed, offsets])
        .selectExpr(
            "*",
            f"sum({size_col}) {over([*group_by, '_lane'], order_by)} - {size_col} AS start",
        )
        .filter(f"{order_by[0]} IS NOT NULL")
        .drop("_lane"),
        bucket_totals.groupBy(*group_by).agg(
            *exprs("coalesce(sum(total), 0) AS total")
        ),
    )


def row_order(df: DataFrame) -> Column:
    """Return a sort key for the current row order, or for a Parquet table's write order.

    Spark reads a table's files in no particular order, but their names preserve the write order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        sort_key = struct(
            length(metadata["file_path"]), metadata["file_path"], metadata["row_index"]
        )
        df.select(sort_key)
    except AnalysisException:
        return monotonically_increasing_id()
    return sort_key


def permute_index(index: str, count: str, key: str) -> str:
    """Return SQL that maps ``index`` through a permutation of 0 to ``count - 1`` seeded by ``key``.

    A Feistel network permutes a domain whose size is the smallest perfect square of at least
    ``count``. Out-of-range results are permuted again until they are in range (cycle walking). No
    out-of-range value is visited twice, so the number of such values is an exact bound on the walk.
    """

    def build_feistel_expr(value: str) -> str:
        return f"""aggregate(sequence(1, {_FEISTEL_ROUNDS}), bigint({value}), (_x, _round) ->
            _x % _side * _side
            + (_x DIV _side + pmod(xxhash64({key}, _round, _x % _side), _side)) % _side)"""

    cycle_walk = f"""aggregate(sequence(1, _side * _side - {count}), _image,
                         (_y, _step) -> if(_y < {count}, _y, {build_feistel_expr("_y")}))"""
    permuted = let(
        "_image",
        build_feistel_expr(index),
        f"if(_image < {count}, _image, {cycle_walk})",
    )
    return let("_side", f"greatest(ceil(sqrt({count})), 1)", permuted)
