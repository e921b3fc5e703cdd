"""Deterministic splits, folds and permutations.

Randomness comes from hashing each row's unique key rather than from a random number generator, so
results do not depend on row order, cluster size or task retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskledger.operators.ordering import BLOCK_COLUMN, with_row_index

SPLIT_SEED = 42
TEST_FRACTION = 0.3

_SPLIT_HASH_BUCKETS = 1_000_000
_HASH_BLOCKS = 4096


def train_test_split(
    df: DataFrame,
    key: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add ``split``, 'train' or 'test'. Each key is assigned independently of the other keys."""
    is_test = f"pmod(xxhash64({seed}, {key}), {_SPLIT_HASH_BUCKETS}) < {round(test_fraction * _SPLIT_HASH_BUCKETS)}"
    return df.selectExpr("*", f"if({is_test}, 'test', 'train') AS split")


def assign_stratified_folds(
    df: DataFrame, key: str, label_col: str, n_folds: int, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``fold``. Fold sizes differ by at most one, within each label and overall.

    Rows are ordered by label and then by hash, and assigned to folds round-robin.
    """
    block_expr = f"struct({label_col}, pmod(_draw, {_HASH_BLOCKS})) AS {BLOCK_COLUMN}"
    hashed_df = df.selectExpr(
        "*", f"xxhash64('fold', {seed}, {key}) AS _draw"
    ).selectExpr("*", block_expr)
    return (
        with_row_index(hashed_df, [], ["_draw", key])
        .selectExpr("*", f"int(place % {n_folds}) AS fold")
        .drop("_draw", "place", "group_size")
    )


def permute_column(
    df: DataFrame, key: str, column: str, n_repeats: int, rows_per_ring: int = 10_000
) -> DataFrame:
    """Replicate the rows once per ``repeat``, adding ``shuffled``, a permutation of ``column``.

    Rows are hashed into buckets (rings) of bounded size, and values are cyclically shifted by one
    row within each bucket. This gives a random permutation without a global sort.
    """
    n_rings = df.count() // rows_per_ring + 1
    ring_window = f"PARTITION BY repeat, pmod(_draw, {n_rings}) ORDER BY _draw, {key}"
    next_value = f"coalesce(lead({column}) OVER ({ring_window}), first({column}) OVER ({ring_window}))"
    return (
        df.selectExpr("*", f"explode(sequence(1, {n_repeats})) AS repeat")
        .selectExpr("*", f"xxhash64('shuffle', repeat, {key}) AS _draw")
        .selectExpr("*", f"{next_value} AS shuffled")
        .drop("_draw")
    )
