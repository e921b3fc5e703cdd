"""Detect documents that contain exact or approximate matches of benchmark items."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, concat

from riskledger.errors import SettingError
from riskledger.functions.sql import exprs, quoted
from riskledger.llm.arrays import RaggedArray, chunk_slices
from riskledger.llm.passages import PassageIndex
from riskledger.llm.tasks import VALID_TEXT, stored
from riskledger.llm.words import tokenize_alphanumeric
from riskledger.operators.joins import lookup, union_all
from riskledger.session import distribute_library

logger = logging.getLogger(__name__)

_LEAKS_TYPE = "array<struct<item_id: bigint, distance: int>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("distance", pa.int32())])
)
_DIGEST = "unhex(sha2(text, 256)) AS digest"
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class LeakSearch:
    """Match threshold and recall settings for benchmark leak detection.

    A leak is a text span whose word-level edit distance to an item is at most ``edit_share`` of the
    item's length. Exact matches are always found; matches at the edit limit are found with
    probability ``recall``. Very short items can match by chance; raise ``min_words`` to skip them
    with a warning. Each corpus scan covers about ``block_bytes`` of the benchmark, which bounds the
    size of the broadcast index; a larger benchmark requires multiple scans.
    """

    edit_share: float = 0.2
    recall: float = 0.98
    min_words: int = 1
    block_bytes: int = 1 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.edit_share < 0.5 and 0 < self.recall < 1):
            raise SettingError(
                "edit_share must be from 0 to below 0.5, and recall between 0 and 1"
            )
        if min(self.min_words, self.block_bytes) < 1:
            raise SettingError("min_words and block_bytes must be at least 1")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearch = LeakSearch()
) -> DataFrame:
    """Add a ``leaks`` column with the (item_id, distance) of each matched item, sorted by id.

    ``benchmark`` has ``item_id`` and ``text`` columns. Matching is word-level, ignores case and
    punctuation, and considers every word offset in the document. In scripts without spaces, each
    character is a word. Every leak is verified by its exact word-level edit ``distance``. A
    single-block benchmark needs no corpus shuffle; for additional blocks, only the leaks are
    materialized and joined back to the rows.

    Rows are searched independently, so ids may be null or duplicated. A null or empty text has no
    leaks, and an item without words matches nothing. Benchmark items are deduplicated. An existing
    ``leaks`` column is replaced, and all other columns are preserved. Either table may be empty.
    """
    df = docs.selectExpr("struct(*) AS row", f"{VALID_TEXT} AS text")
    *prior_blocks, last_block = _split_benchmark(benchmark, config.block_bytes)
    prior_leaks = array()
    if prior_blocks:
        matches = union_all(
            _materialize_leaks(df, items, config) for items in prior_blocks
        )
        matches = matches.groupBy("digest").agg(
            *exprs("flatten(collect_list(leaks)) AS known")
        )
        df = lookup(df.selectExpr("*", _DIGEST), matches, "digest")
        prior_leaks = coalesce("known", prior_leaks)
    df = df.withColumn(
        "leaks",
        concat(prior_leaks, _build_leaks_column(_broadcast_index(last_block, config))),
    )
    passthrough_cols = (
        f"row.{quoted(name)}" for name in docs.columns if name.lower() != "leaks"
    )
    return df.selectExpr(*passthrough_cols, "sort_array(leaks) AS leaks")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearch = LeakSearch()
) -> DataFrame:
    """Drop rows in which ``find_leaks`` detects a leak, preserving the input columns."""
    with_leaks = find_leaks(
        docs.selectExpr("struct(*) AS whole", "text"), benchmark, config
    )
    return with_leaks.filter("size(leaks) = 0").select("whole.*")


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = benchmark.selectExpr(
        "CAST(item_id AS bigint) AS item_id", f"{VALID_TEXT} AS text"
    )
    items = items.filter("text != ''").distinct()
    n_bytes = items.selectExpr("coalesce(sum(octet_length(text)), 1)").first()[0]
    n_blocks = -(-n_bytes // block_bytes)
    block_expr = f"pmod(xxhash64(item_id, text), {n_blocks})"
    return [items.filter(f"{block_expr} = {block_id}") for block_id in range(n_blocks)]


def _materialize_leaks(
    df: DataFrame, items: DataFrame, config: LeakSearch
) -> DataFrame:
    index = _broadcast_index(items, config)
    contaminated = df.withColumn("leaks", _build_leaks_column(index)).filter(
        "size(leaks) > 0"
    )
    matches = stored(contaminated.selectExpr(_DIGEST, "leaks").distinct())
    index.destroy()
    return matches


def _broadcast_index(items: DataFrame, config: LeakSearch) -> Broadcast:
    block = items.toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
    words = tokenize_alphanumeric(block["text"].combine_chunks())
    has_min_words = words.sizes >= config.min_words
    if skipped := block["item_id"].filter(~has_min_words).to_pylist():
        logger.warning(
            "Not searching for items of under %d words: %s", config.min_words, skipped
        )
    eligible_items = words.take(np.flatnonzero(has_min_words))
    index = PassageIndex(eligible_items, config.edit_share, config.recall, config.seed)
    distribute_library(items.sparkSession)
    item_ids = block["item_id"].filter(has_min_words).to_pylist()
    return items.sparkSession.sparkContext.broadcast((index, item_ids))


def _build_leaks_column(index: Broadcast) -> Column:
    def detect_leaks(texts: pa.Array) -> pa.Array:
        return _find_batch_leaks(*index.value, texts)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on its result.
    return arrow_udf(detect_leaks, _LEAKS_TYPE).asNondeterministic()("text")


def _find_batch_leaks(
    index: PassageIndex, item_ids: list[int | None], texts: pa.Array
) -> pa.Array:
    leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
    for chunk in chunk_slices(RaggedArray.of_bytes(texts).bounds, _BATCH_BYTES):
        for text_idx, item_idx, distance in index.find(
            tokenize_alphanumeric(texts[chunk])
        ):
            leaks[chunk.start + text_idx].append((item_ids[item_idx], distance))
    return pa.array(leaks, _LEAKS_ARROW_TYPE)
