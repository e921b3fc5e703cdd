"""Read and write token ids as shards of whole documents, each compressed with its own grammar.

A directory holds two Parquet tables. ``shards`` has one row per shard, in document order, with the
document ids and token counts, and the grammar's rules, expansion lengths and sequence. Each grammar
array is unsigned 32-bit, stored as four zstd-compressed byte planes, least significant first. A
shard's ``offset`` is relative to the start of its ``part``, the output of one task. ``parts`` holds
the start offset of each part; it is written last and marks the directory as complete.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from riskledger.errors import InputError, SettingError
from riskledger.functions.sql import exprs
from riskledger.llm.arrays import RaggedArray, sizes_to_offsets, pack, unpack
from riskledger.llm.grammar import Grammar, compress
from riskledger.llm.tasks import (
    DOC_ID,
    VALID_TEXT,
    Batches,
    make_batch,
    split_batches_by_bytes,
    iter_rows,
    map_batches,
)
from riskledger.llm.tokenizer import encoder_for, read_tokenizer_definition
from riskledger.operators.ordering import over
from riskledger.sources import filesystem
from riskledger.sources.tables import write_table

ORDER_BY_ID = ("bigint(doc_id)", "xxhash64(text)")

_GRAMMAR_ARRAY_FIELDS = Grammar._fields[1:]
_SHARD_SCHEMA = f"""offset bigint, n_tokens bigint, min_doc_id bigint, max_doc_id bigint,
             doc_ids array<bigint>, doc_tokens array<bigint>, n_ids bigint,
             {", ".join(f"{name} binary" for name in _GRAMMAR_ARRAY_FIELDS)}"""


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = 0,
    shard_bytes: int = 1 << 20,
    order: Sequence[str] = ORDER_BY_ID,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to a new directory at ``path``.

    A shard holds up to ``shard_bytes`` of text, or a single oversized document. Null text is
    treated as empty and produces only ``end_id``. Documents are sorted ascending by the ``order``
    expressions: by default null ids come first, and rows with duplicate ids are all written,
    ordered by text hash. Other columns are ignored. Empty input gives a directory with no shards.
    """
    if not 0 <= end_id < 1 << 20 or shard_bytes < 1:
        raise SettingError(
            "end_id must be from 0 to below 2**20, and shard_bytes positive"
        )
    sort_keys = [f"key_{i}" for i in range(len(order))]
    sorted_df = (
        docs.selectExpr(DOC_ID, "text", *map(" AS ".join, zip(order, sort_keys)))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr("doc_id", f"{VALID_TEXT} AS text")
    )
    encode = partial(
        _encode_shards, read_tokenizer_definition(tokenizer), end_id, shard_bytes
    )
    shards = map_batches(sorted_df, encode, _SHARD_SCHEMA).selectExpr(
        "spark_partition_id() AS part", "*"
    )
    parts = (
        write_table(shards, filesystem.join(path, "shards"))
        .groupBy("part")
        .agg(
            *exprs(
                f"sum(sum(n_tokens)) {over([], ['part'])} - sum(n_tokens) AS part_start"
            )
        )
    )
    write_table(parts, filesystem.join(path, "parts"))


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each stored document.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned
    32-bit integers, including the end id. ``between`` filters to an inclusive ``doc_id`` range:
    shards outside it are pruned, and only the matching span of each remaining shard is decoded.
    """
    if (
        filesystem.get_write_completion_time(spark, filesystem.join(path, "parts"))
        is None
    ):
        raise InputError(f"{path} holds no finished token files")
    shards, parts = (
        spark.read.parquet(filesystem.join(path, name)) for name in ("shards", "parts")
    )
    if between:
        shards = shards.filter(
            f"max_doc_id >= {between[0]:d} AND min_doc_id <= {between[1]:d}"
        )
    return map_batches(
        shards.join(parts, "part", "left"),
        partial(_decode_shards, between),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _encode_shards(
    definition: str, end_id: int, shard_bytes: int, batches: Batches
) -> Batches:
    offset = 0
    for batch in split_batches_by_bytes(batches, "text", shard_bytes):
        encoder = encoder_for(definition)
        encoded = encoder.encode(RaggedArray.of_bytes(batch["text"]))
        ids = np.insert(encoded.values, encoded.bounds[1:], end_id)
        grammar = compress(ids, max(encoder.n_ids, end_id + 1))
        yield make_batch(
            offset=pa.array([offset]),
            n_tokens=pa.array([len(ids)]),
            min_doc_id=pa.repeat(pc.min(batch["doc_id"]), 1),
            max_doc_id=pa.repeat(pc.max(batch["doc_id"]), 1),
            doc_ids=pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            doc_tokens=pa.array([encoded.sizes + 1]),
            n_ids=pa.array([grammar.n_ids]),
            **{
                name: pa.array([pack(getattr(grammar, name).astype("<u4"))])
                for name in _GRAMMAR_ARRAY_FIELDS
            },
        )
        offset += len(ids)


def _decode_shards(between: tuple[int, int] | None, batches: Batches) -> Batches:
    for shard in iter_rows(batches):
        doc_ids = shard["doc_ids"]
        indices = [
            i
            for i, doc_id in enumerate(doc_ids)
            if not between
            or (doc_id is not None and between[0] <= doc_id <= between[1])
        ]
        if not indices:
            continue
        bounds = sizes_to_offsets(shard["doc_tokens"])[indices[0] : indices[-1] + 2]
        grammar = Grammar(
            shard["n_ids"],
            *(unpack(shard[name], "<u4") for name in _GRAMMAR_ARRAY_FIELDS),
        )
        ids = RaggedArray(grammar.decode(bounds[0], bounds[-1]), bounds - bounds[0])
        yield make_batch(
            doc_id=pa.array(doc_ids[indices[0] : indices[-1] + 1], pa.int64()),
            start=pa.array(shard["part_start"] + shard["offset"] + bounds[:-1]),
            n_tokens=pa.array(ids.sizes),
            ids=ids.to_binary(),
        ).take(np.subtract(indices, indices[0]))
