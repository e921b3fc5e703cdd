"""Merge the sorted suffixes of many shards to find windows duplicated across shards.

Each suffix is shuffled with its first ``width`` bytes and the bytes immediately preceding it. It
represents the windows that start ``nearest`` to ``furthest`` bytes before it. Two windows that
start d bytes before their suffixes are equal if the suffixes share their first ``width - d`` bytes
and the d preceding bytes.

This module does not sort suffixes: runs arrive in the order of their shards' suffix arrays and
only need merging.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskledger.llm import arrays
from riskledger.llm.arrays import RaggedArray, pack, unpack
from riskledger.llm.tasks import Batches, make_batch, iter_rows

RUN_SCHEMA = "bucket int, volume bigint, text binary, origins binary"

ORIGIN_DTYPE = np.dtype(
    [("start", "i4"), ("nearest", "u1"), ("furthest", "u1"), ("doc", "i8")]
)


class SortedRun(NamedTuple):
    """A run of suffixes in ascending order.

    Each row of ``before`` holds the preceding bytes, reversed and zero-padded. ``address`` is the
    destination bucket before the shuffle and the source volume after it.
    """

    keys: np.ndarray
    before: np.ndarray
    origins: np.ndarray
    address: np.ndarray

    @classmethod
    def of(
        cls, spans: np.ndarray, width: int, origins: np.ndarray, address: np.ndarray
    ) -> SortedRun:
        """Build a run from byte rows that end with the first ``width`` bytes of each suffix."""
        keys = np.ascontiguousarray(spans[:, -width:]).view(f"S{width}").ravel()
        before = spans[:, -width - 1 :: -1]
        is_needed = (
            np.arange(before.shape[1], dtype=np.uint8) < origins["furthest"][:, None]
        )
        return cls(keys, np.multiply(before, is_needed, order="C"), origins, address)

    def size(self) -> int:
        return len(self.keys)

    def take(self, indices: np.ndarray) -> SortedRun:
        return SortedRun(*(column.take(indices, axis=0) for column in self))


def merge_sorted_runs(runs: Sequence[SortedRun]) -> SortedRun:
    return SortedRun(*map(np.concatenate, zip(*runs))).take(
        merge_order([run.keys for run in runs])[1]
    )


def merge_order(runs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged keys and their source indices, merging halves by binary search."""
    if len(runs) == 1:
        return runs[0], np.arange(len(runs[0]))
    mid = len(runs) // 2
    (left, left_order), (right, right_order) = merge_order(runs[:mid]), merge_order(
        runs[mid:]
    )
    indices = np.insert(
        np.arange(len(left)),
        np.searchsorted(left, right),
        len(left) + np.arange(len(right)),
    )
    return np.append(left, right).take(indices), np.append(
        left_order, len(left) + right_order
    ).take(indices)


def partition_run(run: SortedRun, volume: int) -> pa.RecordBatch:
    """Partition a volume's run into one ``RUN_SCHEMA`` row per bucket, preserving sort order."""
    order = np.argsort(run.address, kind="stable")
    rows = []
    for bucket_indices in np.split(order, arrays.run_offsets(run.address[order])[1:-1]):
        keys, before, origins, address = run.take(bucket_indices)
        spans = np.hstack([before[:, ::-1], _as_matrix(keys)])
        text = spans[_serialized_byte_mask(origins, keys.itemsize, before.shape[1])]
        rows.append((np.int32(address[0]), volume, pack(text), pack(origins)))
    return pa.record_batch(
        list(map(pa.array, zip(*rows))), ["bucket", "volume", "text", "origins"]
    )


def find_losses(width: int, reach: int, merge_size: int, batches: Batches) -> Batches:
    """Find the windows that also occur in a document with a lower ``doc`` value.

    Yields their ranges as ``starts`` and ``n_windows`` per ``volume``. Duplicate suffixes are
    dropped after each merge, so they do not accumulate in memory.
    """
    retained: list[SortedRun] = []
    runs = (_deserialize_run(row, width, reach) for row in iter_rows(batches))
    for incoming in arrays.batch_by_size(runs, SortedRun.size, merge_size):
        run = merge_sorted_runs([*retained, merge_sorted_runs(incoming)])
        is_duplicate = _is_duplicate_suffix(run)
        retained = [run.take(np.flatnonzero(~is_duplicate))]
        duplicates = run.origins[is_duplicate]
        n_windows = duplicates["furthest"] - duplicates["nearest"] + 1
        yield _build_duplicates_batch(
            run.address[is_duplicate],
            duplicates["start"] - duplicates["furthest"],
            n_windows,
        )
    for run in retained:
        duplicate_mask = np.pad(_duplicate_window_mask(run), [(0, 0), (1, 1)])
        suffixes, edges = np.nonzero(duplicate_mask[:, 1:] != duplicate_mask[:, :-1])
        suffixes = suffixes[::2]
        nearest = edges[::2]
        stop = edges[1::2]
        starts = run.origins["start"][suffixes] - stop + 1
        yield _build_duplicates_batch(run.address[suffixes], starts, stop - nearest)


def _deserialize_run(row: dict, width: int, reach: int) -> SortedRun:
    origins = unpack(row["origins"], ORIGIN_DTYPE)
    spans = np.zeros((len(origins), reach + width), np.uint8)
    spans[_serialized_byte_mask(origins, width, reach)] = unpack(row["text"], np.uint8)
    return SortedRun.of(spans, width, origins, np.full(len(origins), row["volume"]))


def _serialized_byte_mask(origins: np.ndarray, width: int, reach: int) -> np.ndarray:
    return np.arange(reach, -width, -1, dtype=np.int16) <= origins["furthest"][:, None]


def _is_duplicate_suffix(run: SortedRun) -> np.ndarray:
    """Flag suffixes whose windows all duplicate those of the lowest ``doc`` with the same key."""
    docs = run.origins["doc"]
    bounds = arrays.run_offsets(run.keys)
    is_candidate = arrays.above_run_minimum(docs, bounds)
    min_indices = np.flatnonzero(~is_candidate)
    canonical = run.take(
        np.repeat(
            min_indices[np.searchsorted(min_indices, bounds[:-1])], np.diff(bounds)
        )
    )
    for field in ("nearest", "furthest"):
        is_candidate &= run.origins[field] == canonical.origins[field]
    return is_candidate & (run.before == canonical.before).all(axis=1)


def _duplicate_window_mask(run: SortedRun) -> np.ndarray:
    """Return a (suffix, distance before it) mask of windows that also occur in a lower ``doc``."""
    width = run.keys.itemsize
    reach = run.before.shape[1]
    is_duplicate = np.zeros((len(run.keys), reach + 1), bool)
    lcp = _adjacent_prefix_lengths(_as_matrix(run.keys))
    candidates = np.flatnonzero(_is_in_pair(lcp >= width - reach))
    before_order = candidates[
        np.argsort(run.before[candidates].view(f"S{reach}").ravel())
    ]
    before_lcp = _adjacent_prefix_lengths(run.before[before_order])
    rank = np.empty(len(run.keys), np.int64)
    rank[before_order] = np.arange(len(before_order))
    nearest, furthest, docs = (
        run.origins[name].copy() for name in ("nearest", "furthest", "doc")
    )
    for distance in range(reach, -1, -1):
        candidates = candidates[_is_in_pair(lcp[candidates] >= width - distance)]
        window_keys = np.cumsum(lcp[candidates] < width - distance) << 32
        window_keys |= np.cumsum(before_lcp < distance)[rank[candidates]]
        in_range = np.flatnonzero(
            (nearest[candidates] <= distance) & (distance <= furthest[candidates])
        )
        in_range = in_range[np.argsort(window_keys[in_range])]
        suffixes = candidates[in_range]
        bounds = arrays.run_offsets(window_keys[in_range])
        is_duplicate[
            suffixes[arrays.above_run_minimum(docs[suffixes], bounds)], distance
        ] = True
    return is_duplicate


def _as_matrix(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.uint8).reshape(len(keys), keys.itemsize)


def _adjacent_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row and the previous row."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=differs[1:, :-1])
    return differs.argmax(axis=1)


def _is_in_pair(matches_previous: np.ndarray) -> np.ndarray:
    return matches_previous | np.roll(matches_previous, -1)


def _build_duplicates_batch(
    volumes: np.ndarray, starts: np.ndarray, n_windows: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(volumes)
    bounds = arrays.run_offsets(volumes[order])
    return make_batch(
        volume=pa.array(volumes[order[bounds[:-1]]]),
        starts=RaggedArray(starts[order].astype(np.int32), bounds).to_binary(),
        n_windows=RaggedArray(n_windows[order].astype(np.uint8), bounds).to_binary(),
    )
