"""Exact substring deduplication: remove byte sequences that occur in an earlier document.

A *window* is a substring of ``min_bytes`` bytes within one document. It is a *duplicate* if it also
occurs in a document with a smaller id. Every byte covered by a duplicate window is removed.

1. Documents are packed into volumes, which are split into shards. Each shard's suffix array and LCP
   array group its identical windows, and only the first of each remains a candidate (``is_open``).
2. A window's *anchor* is its minimizer, the short substring with the smallest hash. Identical
   windows have it at the same offset, and adjacent windows usually share it. Suffixes at anchors
   are therefore enough to find every cross-shard match, and the suffix arrays are kept for those.
   Most anchors are unique, so shards first exchange anchor hashes to find the repeated ones.
3. Suffixes at repeated anchors are partitioned into buckets by anchor, in suffix array order, and
   the sorted runs are merged by binary search. Identical windows then belong to adjacent entries of
   the merged array. To avoid skew, the windows of a very frequent anchor are hashed individually,
   which spreads them across all buckets.

Each volume merges its shards' runs before the shuffle, so rows stay large even with many buckets.
Hashes only determine where bytes are compared, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from riskledger.errors import SettingError
from riskledger.functions.sql import exprs
from riskledger.llm import arrays, suffix_merge
from riskledger.llm.arrays import RaggedArray, pack, unpack
from riskledger.llm.suffix_array import MAX_BYTES
from riskledger.llm.suffix_merge import SortedRun
from riskledger.llm.suffix_shards import (
    ShardConfig,
    VolumeIndex,
    Volume,
    index_volume,
    sorted_anchors,
)
from riskledger.llm.tasks import (
    DOC_ID,
    TEXT,
    Batches,
    make_batch,
    split_batches_by_bytes,
    iter_rows,
    map_batches,
    release,
    get_shuffle_partitions,
    stored,
)

# These sizes limit memory use per task and do not affect the result.
_SHARDS_PER_VOLUME = 16
_BYTES_PER_ANCHOR_BUCKET = 1 << 25
_SUFFIXES_PER_BUCKET = 1 << 18
_SUFFIXES_PER_MERGE = 1 << 18
_FREQUENT_ANCHOR = 1 << 16

_MAX_WIDTH = 400
_LAST_ID = np.iinfo(np.int64).max
_UNIQUE, _SHARED, _FREQUENT = range(3)
# Rows can be several megabytes, so flush each row group as soon as it is full.
_LARGE_ROWS = {
    "parquet.block.size": str(1 << 24),
    "parquet.page.size.row.check.min": "1",
}


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove all substrings of ``min_bytes`` bytes that also occur in a document with a smaller id.

    Text is compared as UTF-8 bytes. Matches never span document boundaries and are always evaluated
    against the original input. Each output row has ``doc_id``, ``n_bytes``, the maximal ``removed``
    spans as (start, end) and the remaining bytes in ``kept``. Span boundaries may split a multibyte
    character. ``shard_bytes`` only affects performance.

    Null text is treated as empty, and long text spans multiple shards. Rows with the same id are
    not deduplicated against each other, and a null id is treated as the largest possible id. Other
    columns are ignored. Empty input returns an empty result.
    """
    max_shard_bytes = MAX_BYTES - 2 * _MAX_WIDTH
    if not 16 <= min_bytes <= _MAX_WIDTH or not 0 < shard_bytes <= max_shard_bytes:
        raise SettingError(
            f"min_bytes must be 16 to {_MAX_WIDTH}, and shard_bytes 1 to {max_shard_bytes}"
        )
    geometry = ShardConfig(min_bytes, shard_bytes)
    packed_df = map_batches(
        docs.selectExpr(DOC_ID, f"{TEXT} AS text"),
        partial(_build_volumes, geometry),
        f"""doc_ids array<bigint>, sizes array<bigint>, n_bytes bigint, text binary,
            {", ".join(f"`{name}` binary" for name in VolumeIndex._fields)}""",
    )
    volumes_df = stored(
        packed_df.selectExpr("monotonically_increasing_id() AS volume", "*"),
        _LARGE_ROWS,
    )
    anchor_kinds_df = _classify_anchors(volumes_df, geometry)
    duplicates_df = _find_cross_shard_duplicates(volumes_df, anchor_kinds_df, geometry)
    release(anchor_kinds_df)
    return map_batches(
        volumes_df.join(duplicates_df, "volume", "left"),
        partial(_remove_duplicate_spans, geometry),
        """doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>,
           kept binary""",
    )


def _classify_anchors(volumes_df: DataFrame, geometry: ShardConfig) -> DataFrame:
    """Classify each volume's anchors as unique, shared or frequent, by bucket in ``answers``."""
    n_buckets = _n_buckets(volumes_df, "n_bytes", _BYTES_PER_ANCHOR_BUCKET)
    anchors_df = map_batches(
        volumes_df,
        partial(_emit_anchors, geometry, n_buckets),
        "bucket int, asks boolean, volume bigint, anchors binary, counts binary",
    )
    classified_df = map_batches(
        anchors_df.repartitionById(n_buckets, "bucket").sortWithinPartitions("asks"),
        partial(_classify_anchor_batches, _FREQUENT_ANCHOR),
        "volume bigint, bucket int, kinds binary, n_shared bigint, n_frequent bigint",
    )
    agg_exprs = exprs(
        "sort_array(collect_list(struct(bucket, kinds))).kinds AS answers",
        f"sum(n_shared + {geometry.reach // 2} * n_frequent) AS n_suffixes",
    )
    return stored(classified_df.groupBy("volume").agg(*agg_exprs))


def _find_cross_shard_duplicates(
    volumes_df: DataFrame, anchor_kinds_df: DataFrame, geometry: ShardConfig
) -> DataFrame:
    """Return ``losses`` per volume: window ranges that occur with a smaller id in another shard."""
    n_buckets = _n_buckets(anchor_kinds_df, "n_suffixes", _SUFFIXES_PER_BUCKET)
    runs_df = map_batches(
        volumes_df.join(anchor_kinds_df, "volume"),
        partial(_emit_runs, geometry, n_buckets),
        suffix_merge.RUN_SCHEMA,
    )
    duplicates_df = map_batches(
        runs_df.repartitionById(n_buckets, "bucket"),
        partial(
            suffix_merge.find_losses,
            geometry.width,
            geometry.reach,
            _SUFFIXES_PER_MERGE,
        ),
        "volume bigint, starts binary, n_windows binary",
    )
    agg_exprs = exprs("collect_list(struct(starts, n_windows)) AS losses")
    return stored(duplicates_df.groupBy("volume").agg(*agg_exprs), _LARGE_ROWS)


def _n_buckets(df: DataFrame, size: str, bucket_size: int) -> int:
    total = df.selectExpr(f"coalesce(sum({size}), 0)").first()[0]
    return max(get_shuffle_partitions(df.sparkSession), -(-total // bucket_size))


def _build_volumes(geometry: ShardConfig, batches: Batches) -> Batches:
    for docs in split_batches_by_bytes(
        batches, "text", geometry.shard_bytes * _SHARDS_PER_VOLUME
    ):
        texts = RaggedArray.of_bytes(docs["text"])
        index = index_volume(Volume(texts, _precedence(docs["doc_id"]), geometry))
        yield make_batch(
            doc_ids=pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            sizes=pa.array([texts.sizes]),
            n_bytes=pa.array([len(texts.values)]),
            text=pa.array([pack(texts.values)]),
            is_open=pa.array([pack(np.packbits(index.is_open))]),
            echoes=pa.array([pack(np.diff(index.echoes, prepend=np.int32(0)))]),
            sources=pa.array([pack(np.diff(index.sources, prepend=np.int32(0)))]),
            order=pa.array([pack(index.order)]),
        )


def _deserialize_volume(row: dict, geometry: ShardConfig) -> tuple[Volume, VolumeIndex]:
    texts = RaggedArray(
        unpack(row["text"], np.uint8), arrays.sizes_to_offsets(row["sizes"])
    )
    index = VolumeIndex(
        np.unpackbits(unpack(row["is_open"], np.uint8), count=row["n_bytes"]).view(
            bool
        ),
        *(np.cumsum(unpack(row[name], np.int32)) for name in ("echoes", "sources")),
        unpack(row["order"], np.int32),
    )
    return (
        Volume(texts, _precedence(pa.array(row["doc_ids"], pa.int64())), geometry),
        index,
    )


def _precedence(doc_ids: pa.Array) -> np.ndarray:
    return doc_ids.fill_null(_LAST_ID).to_numpy()


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition hashes by their upper 32 bits. The lower 32 are the key within a bucket."""
    return ((hashes >> 32) * n_buckets >> 32).astype(np.min_scalar_type(n_buckets))


def _emit_anchors(geometry: ShardConfig, n_buckets: int, batches: Batches) -> Batches:
    """Emit each distinct anchor twice, for counting and lookup, so buckets need not buffer rows."""
    for row in iter_rows(batches):
        shards = sorted_anchors(*_deserialize_volume(row, geometry))
        hashes = np.concatenate(
            [np.zeros(0, np.uint64), *(hashes for _, hashes in shards)]
        )
        hashes, counts = np.unique(hashes, return_counts=True)
        buckets = _hash_to_bucket(hashes, n_buckets)
        offsets = arrays.run_offsets(buckets)
        counts = [
            pack(counts[start:stop].astype(np.int32))
            for start, stop in pairwise(offsets)
        ]
        for is_lookup in (False, True):
            yield make_batch(
                bucket=pa.array(buckets[offsets[:-1]], pa.int32()),
                asks=pa.repeat(is_lookup, len(counts)),
                volume=pa.repeat(row["volume"], len(counts)),
                anchors=RaggedArray(hashes.astype(np.uint32), offsets).to_binary(),
                counts=pa.array(
                    [None] * len(counts) if is_lookup else counts, pa.binary()
                ),
            )


def _classify_anchor_batches(frequent: int, batches: Batches) -> Batches:
    for is_lookup, rows in groupby(iter_rows(batches), itemgetter("asks")):
        if not is_lookup:
            repeated_anchors, counts = _count_repeated_anchors(rows)
            anchor_kinds = np.where(counts > frequent, _FREQUENT, _SHARED).astype(
                np.uint8
            )
            continue
        for chunk in arrays.batch_by_size(rows, _count_anchors, _SUFFIXES_PER_MERGE):
            queries = RaggedArray.of_bytes(pa.array([row["anchors"] for row in chunk]))
            query_idx, anchor_idx = repeated_anchors.find(
                queries.values.view(np.uint32).astype(np.uint64) << 32
            )
            kinds = np.full(len(queries.values) // 4, _UNIQUE, np.uint8)
            kinds[query_idx] = anchor_kinds[anchor_idx]
            yield make_batch(
                volume=pa.array([row["volume"] for row in chunk]),
                bucket=pa.array([row["bucket"] for row in chunk], pa.int32()),
                kinds=pa.array(map(pack, np.split(kinds, queries.bounds[1:-1] // 4))),
                n_shared=pa.array(
                    np.add.reduceat(kinds == _SHARED, queries.bounds[:-1] // 4)
                ),
                n_frequent=pa.array(
                    np.add.reduceat(kinds == _FREQUENT, queries.bounds[:-1] // 4)
                ),
            )


def _count_anchors(row: dict) -> int:
    return len(row["anchors"]) // 4


def _count_repeated_anchors(
    rows: Iterable[dict],
) -> tuple[arrays.SortedHashes, np.ndarray]:
    """Return the anchors that occur more than once, along with their counts."""
    distinct_anchors = np.empty(0, np.uint32)
    counts = np.empty(0)
    for chunk in arrays.batch_by_size(
        rows, _count_anchors, _BYTES_PER_ANCHOR_BUCKET // 16
    ):
        anchors = np.concatenate(
            [distinct_anchors, *(np.frombuffer(r["anchors"], np.uint32) for r in chunk)]
        )
        counts = np.concatenate(
            [counts, *(unpack(row["counts"], np.int32) for row in chunk)]
        )
        distinct_anchors, inverse = np.unique(anchors, return_inverse=True)
        counts = np.bincount(inverse, counts)
    return (
        arrays.SortedHashes(distinct_anchors[counts > 1].astype(np.uint64) << 32),
        counts[counts > 1],
    )


def _emit_runs(geometry: ShardConfig, n_buckets: int, batches: Batches) -> Batches:
    for row in iter_rows(batches):
        runs = _iter_candidate_runs(row, geometry, n_buckets)
        for chunk in arrays.batch_by_size(runs, SortedRun.size, _SUFFIXES_PER_MERGE):
            yield suffix_merge.partition_run(
                suffix_merge.merge_sorted_runs(chunk), row["volume"]
            )


def _iter_candidate_runs(
    row: dict, geometry: ShardConfig, n_buckets: int
) -> Iterator[SortedRun]:
    """Yield two sorted runs per shard: shared-anchor suffixes and frequent-anchor windows."""
    volume, index = _deserialize_volume(row, geometry)
    anchors_by_shard, hashes = zip(*sorted_anchors(volume, index))
    _, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
    kinds = np.concatenate(
        [unpack(packed_kinds, np.uint8) for packed_kinds in row["answers"]]
    )
    kinds = RaggedArray(kinds[inverse], arrays.sizes_to_offsets(list(map(len, hashes))))
    width, reach = geometry.width, geometry.reach
    contexts = sliding_window_view(
        np.pad(volume.texts.values, (reach, width)), reach + width
    )
    for shard_idx, anchors in enumerate(anchors_by_shard):
        is_shared = kinds.at(shard_idx) == _SHARED
        buckets = _hash_to_bucket(hashes[shard_idx][is_shared], n_buckets)
        yield SortedRun.of(
            contexts[anchors["start"][is_shared]], width, anchors[is_shared], buckets
        )
        windows = _expand_anchor_windows(anchors[kinds.at(shard_idx) == _FREQUENT])
        spans = contexts[windows["start"]]
        buckets = _hash_to_bucket(arrays.hash_rows(spans[:, reach:]), n_buckets)
        run = SortedRun.of(spans, width, windows, buckets)
        yield run.take(np.argsort(run.keys))


def _expand_anchor_windows(anchors: np.ndarray) -> np.ndarray:
    """Expand anchors into one suffix record per window."""
    n_windows = anchors["furthest"].astype(np.int64) - anchors["nearest"] + 1
    windows = np.zeros(n_windows.sum(), anchors.dtype)
    windows["start"] = arrays.concat_ranges(
        anchors["start"] - anchors["furthest"], n_windows
    )
    windows["doc"] = np.repeat(anchors["doc"], n_windows)
    return windows


def _remove_duplicate_spans(geometry: ShardConfig, batches: Batches) -> Batches:
    for row in iter_rows(batches):
        volume, index = _deserialize_volume(row, geometry)
        texts = volume.texts
        removal_mask = volume.is_window() & ~index.is_open
        window_starts, n_windows = (
            np.frombuffer(b"".join(part[name] for part in row["losses"] or []), dtype)
            for name, dtype in (("starts", np.int32), ("n_windows", np.uint8))
        )
        removal_mask[arrays.concat_ranges(window_starts, n_windows)] = True
        removal_mask[index.echoes] = removal_mask[index.sources]
        covered_bytes = 1
        while covered_bytes < geometry.width:
            step = min(covered_bytes, geometry.width - covered_bytes)
            removal_mask[step:] = removal_mask[step:] | removal_mask[:-step]
            covered_bytes += step
        boundaries = np.union1d(arrays.run_offsets(removal_mask), texts.bounds)
        is_removed = removal_mask[boundaries[:-1]]
        starts = boundaries[:-1][is_removed]
        ends = boundaries[1:][is_removed]
        span_offsets = np.searchsorted(starts, texts.bounds)
        output_offsets = (
            texts.bounds - arrays.sizes_to_offsets(ends - starts)[span_offsets]
        )
        doc_starts = texts.bounds[texts.owners(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        yield make_batch(
            doc_id=pa.array(row["doc_ids"], pa.int64()),
            n_bytes=pa.array(texts.sizes),
            removed=pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), spans),
            kept=RaggedArray(texts.values[~removal_mask], output_offsets).to_binary(),
        )
