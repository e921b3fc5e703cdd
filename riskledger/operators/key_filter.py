"""Predicates that filter a large table by a set of keys at scan time.

A join filters before the shuffle only if the keys can be broadcast, and never reduces the data
read by the scan. These predicates have a bounded size for any number of keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, isnull

from riskledger.functions.sql import exprs, literal, is_in

MAX_LISTED_KEYS = 1000

# Four keys per 64-bit word give a false positive rate of about 0.5%. The largest filter is 16 MiB.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_MAX_WORDS = 1 << 21


def build_key_filter(df: DataFrame, key: str, kind: str) -> Column:
    """Build a predicate on column ``key``, of SQL type ``kind``, that matches all keys in ``df``.

    Up to ``MAX_LISTED_KEYS`` values use an IN list, which allows Parquet data skipping. Larger sets
    use a range check and a Bloom filter, which can give false positives. Null is treated as a
    regular key value.
    """
    keys = df.selectExpr(f"CAST({key} AS {kind}) AS {key}")
    key_values = [value for (value,) in keys.distinct().take(MAX_LISTED_KEYS + 1)]
    if len(key_values) <= MAX_LISTED_KEYS:
        has_null = None in key_values
        predicate = expr(
            is_in(key, sorted(value for value in key_values if value is not None))
        )
    else:
        n_keys, min_key, max_key, has_null = keys.selectExpr(
            f"approx_count_distinct({key})",
            f"min({key})",
            f"max({key})",
            f"bool_or({key} IS NULL)",
        ).first()
        in_range = expr(f"{key} >= {literal(min_key)} AND {key} <= {literal(max_key)}")
        predicate = in_range & _build_bloom_filter(keys, key, n_keys)
    return predicate | isnull(key) if has_null else predicate


def _build_bloom_filter(keys: DataFrame, key: str, n_keys: int) -> Column:
    """Build a blocked Bloom filter predicate, with all of a key's bits in one word.

    The bitset is passed as a scalar subquery to keep query plans small.
    """
    n_words = min(n_keys // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = f"int(shiftrightunsigned(xxhash64(1, {key}), 32) % {n_words})"
    bit_offsets = (
        f"int(shiftright(xxhash64(1, {key}), {6 * n}) & 63)"
        for n in range(_BITS_PER_KEY)
    )
    mask = " | ".join(f"shiftleft(1L, {offset})" for offset in bit_offsets)
    nonzero_words = (
        keys.groupBy(*exprs(f"{word_index} AS place"))
        .agg(*exprs(f"bit_or({mask})"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    words_subquery = keys.sparkSession.createDataFrame(
        pa.table({"words": [words]})
    ).scalar()
    return get(words_subquery, expr(word_index)).bitwiseAND(expr(mask)) == expr(mask)
