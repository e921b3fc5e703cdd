"""Align the tokens of a byte-level BPE (A) with those of a SentencePiece model (B).

Texts are deduplicated by shuffling on the full text, so each distinct text is tokenised and aligned
once. A text is split into groups at the byte offsets where both tokenizers end a token, and the
last A and B tokens of each group form a link. Link counts over a corpus show which A token
corresponds to each B token.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from riskledger.functions.sql import exprs
from riskledger.llm.arrays import RaggedArray, sizes_to_offsets, chunk_slices
from riskledger.llm.tasks import (
    DOC_ID,
    SMALL_BATCH_CONF,
    TEXT,
    Batches,
    make_batch,
    split_batches_by_bytes,
    map_batches,
    stored,
)
from riskledger.llm.vocabularies import TokenizerPair, Vocabulary, load_pair
from riskledger.operators.joins import lookup

_VALID_TEXT_OR_EMPTY = f"coalesce(try_validate_utf8({TEXT}), '')"
_ALIGNED_SCHEMA = """digest binary, copies long, n_a long, n_b long, groups string,
              links_a array<int>, links_b array<int>"""
_BATCH_BYTES = 1 << 18
_BATCH_LINKS = 1 << 18


def align_distinct_texts(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return one row per distinct ``text`` with its ``digest``, number of ``copies`` and alignment.

    A encodes the text with a leading space; B adds that space itself. ``n_a`` and ``n_b`` are the
    token counts. ``groups`` lists the token IDs as ``a1,a2|b1;a3|b2,b3``, and ``links_a`` and
    ``links_b`` hold the last IDs of each group. Special-token strings are treated as plain text.

    A text has no tokens if it is null, empty or invalid UTF-8, or if either tokenizer fails to
    round-trip it byte for byte. Long texts are not truncated. Other columns are ignored, and empty
    input returns no rows. Duplicates are aggregated before the shuffle, so they do not cause skew.
    """
    texts = docs.groupBy(*exprs(f"{_VALID_TEXT_OR_EMPTY} AS text")).agg(
        *exprs("count(*) AS copies")
    )
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(tokenizers)
    return map_batches(
        texts.selectExpr("*", _digest("text")),
        partial(_align_batches, tokenizers_bc),
        _ALIGNED_SCHEMA,
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Return the ``count`` of each linked (``id_a``, ``id_b``) pair, including duplicate texts.

    ``is_best`` flags the pairs with the highest count for their ``id_b``.
    """
    links = aligned.select("copies", "links_a", "links_b")
    counts = (
        map_batches(links, _count_links_in_partition, "id_a int, id_b int, count long")
        .groupBy("id_a", "id_b")
        .agg(*exprs("sum(count) AS count"))
        .selectExpr("*", "count = max(count) OVER (PARTITION BY id_b) AS is_best")
    )
    return stored(counts, SMALL_BATCH_CONF)


def compute_alignment_metrics(
    docs: DataFrame, aligned: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return the ``doc_id`` and link frequency metrics for each row of ``docs``.

    ``n_links`` is the number of links, ``n_best`` the number whose pair is flagged ``is_best``, and
    ``count_sum`` the sum of their pairs' ``counts`` (0 for a missing pair). The other columns of
    ``aligned`` are passed through. Rows with a null or duplicate ID are preserved.

    Linked tokens end at the same offset, so one is a suffix of the other. The number of pairs is
    therefore bounded by the total bytes in the two vocabularies, regardless of corpus size, which
    makes the counts safe to broadcast.
    """
    counts_table = counts.toArrow().sort_by(
        [("id_a", "ascending"), ("id_b", "ascending")]
    )
    counts_bc = docs.sparkSession.sparkContext.broadcast(counts_table)
    passthrough_schema = aligned.drop("links_a", "links_b").schema.toDDL()
    schema = f"{passthrough_schema}, n_links long, n_best long, count_sum long"
    metrics = stored(
        map_batches(aligned, partial(_compute_batch_metrics, counts_bc), schema),
        SMALL_BATCH_CONF,
    )
    return lookup(
        docs.selectExpr(DOC_ID, _digest(_VALID_TEXT_OR_EMPTY)), metrics, "digest"
    ).drop("digest")


def _digest(text_expr: str) -> str:
    return f"unhex(sha2({text_expr}, 256)) AS digest"


def _align_batches(tokenizers: Broadcast, batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        vocab_a, vocab_b = load_pair(tokenizers.value)
        ids_a, ids_b = _encode_lossless(batch["text"], vocab_a, vocab_b)
        ends_a = vocab_a.token_bounds(ids_a)[1:]
        ends_b = vocab_b.token_bounds(ids_b)[1:]
        groups_a, links_a = _format_token_groups(
            ids_a, np.isin(ends_a, ends_b, kind="table")
        )
        groups_b, links_b = _format_token_groups(
            ids_b, np.isin(ends_b, ends_a, kind="table")
        )
        groups = pc.binary_join_element_wise(groups_a, groups_b, "|")
        yield make_batch(
            digest=batch["digest"],
            copies=batch["copies"],
            n_a=pa.array(ids_a.sizes),
            n_b=pa.array(ids_b.sizes),
            groups=pc.binary_join(RaggedArray(groups, links_a.bounds).to_lists(), ";"),
            links_a=links_a.to_lists(),
            links_b=links_b.to_lists(),
        )


def _encode_lossless(texts: pa.Array, *vocabs: Vocabulary) -> list[RaggedArray]:
    """Encode texts with each vocabulary. Texts that are empty or fail any round trip get no IDs."""
    prefixed_texts = pc.utf8_replace_slice(texts, 0, 0, " ").cast(pa.binary())
    encoded = [vocab.encode(texts) for vocab in vocabs]
    is_lossless = RaggedArray.of_bytes(texts).sizes > 0
    for vocab, ids in zip(vocabs, encoded):
        is_lossless &= np.asarray(pc.equal(vocab.spell(ids), prefixed_texts))
    return [
        RaggedArray(
            ids.values[np.repeat(is_lossless, ids.sizes)],
            sizes_to_offsets(ids.sizes * is_lossless),
        )
        for ids in encoded
    ]


def _format_token_groups(
    ids: RaggedArray, is_group_end: np.ndarray
) -> tuple[pa.Array, RaggedArray]:
    """Return each group's IDs as a comma-separated string and, per text, each group's last ID."""
    offsets = np.append(0, np.flatnonzero(is_group_end) + 1)
    group_strings = pc.binary_join(
        RaggedArray(pa.array(ids.values).cast(pa.string()), offsets).to_lists(), ","
    )
    return group_strings, RaggedArray(
        ids.values[is_group_end], np.searchsorted(offsets, ids.bounds)
    )


def _pack_pair_keys(ids_a: pa.Array, ids_b: pa.Array) -> np.ndarray:
    return np.asarray(ids_a, np.int64) << 32 | np.asarray(ids_b, np.int64)


def _split_batches_by_links(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in chunk_slices(np.asarray(batch["links_a"].offsets), _BATCH_LINKS):
            yield batch[chunk]


def _count_links_in_partition(batches: Batches) -> Batches:
    totals = []
    for batch in _split_batches_by_links(batches):
        weights = batch["copies"].take(pc.list_parent_indices(batch["links_a"]))
        links = {"id_a": batch["links_a"].flatten(), "id_b": batch["links_b"].flatten()}
        combined = pa.concat_tables([*totals, pa.table({**links, "count": weights})])
        aggregated = combined.group_by(list(links), use_threads=False).aggregate(
            [("count", "sum")]
        )
        totals = [aggregated.rename_columns({"count_sum": "count"})]
    for table in totals:
        yield from table.to_batches()


def _compute_batch_metrics(counts: Broadcast, batches: Batches) -> Batches:
    counts_table = counts.value
    pair_keys = pa.array(_pack_pair_keys(counts_table["id_a"], counts_table["id_b"]))
    for batch in _split_batches_by_links(batches):
        links_a = batch["links_a"]
        links_b = batch["links_b"]
        indices = pc.index_in(
            _pack_pair_keys(links_a.flatten(), links_b.flatten()), pair_keys
        )
        offsets = sizes_to_offsets(np.asarray(links_a.value_lengths()))
        metrics = batch.drop_columns(["links_a", "links_b"])
        metrics = metrics.append_column("n_links", pa.array(np.diff(offsets)))
        for name, column in (("n_best", "is_best"), ("count_sum", "count")):
            link_values = np.asarray(
                counts_table[column].cast(pa.int64()).take(indices).fill_null(0)
            )
            metrics = metrics.append_column(
                name, pa.array(np.diff(sizes_to_offsets(link_values)[offsets]))
            )
        yield metrics
