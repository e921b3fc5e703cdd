"""Suffix array and longest common prefix (LCP) array construction for a single shard of bytes."""

from __future__ import annotations

import numpy as np

from riskledger.llm.arrays import sliding_uint64, is_run_start

# A group, a rank and a position must fit together in one 64-bit sort key.
_BITS = 21
MAX_BYTES = (1 << _BITS) - 1
_FIRST_DEPTH = 5
_LANE_LENGTH = 128


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order, using Larsson-Sadakane prefix doubling.

    Suffixes with the same first h bytes form a group, ranked by its position in the array. Sorting
    a group by the ranks at offset h doubles h. Singleton groups are already sorted and are skipped,
    so each pass only processes suffixes that are still tied.
    """
    n = len(data)
    if n > MAX_BYTES:
        raise ValueError(f"A shard holds at most {MAX_BYTES} bytes")
    order = np.empty(n, np.int32)
    rank = np.zeros(n + 1, np.int32)
    positions = np.arange(n)
    keys = _initial_sort_keys(data) | positions.view(np.uint64)
    depth = _FIRST_DEPTH
    while len(positions):
        keys.sort()
        suffixes = (keys & MAX_BYTES).view(np.int64)
        keys >>= _BITS
        is_group_start = is_run_start(keys)
        groups = np.maximum.accumulate(positions * is_group_start)
        order[positions] = suffixes
        rank[suffixes] = groups + 1
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        positions = positions[tied]
        suffixes = suffixes[tied]
        groups = groups[tied]
        groups <<= _BITS
        groups |= rank.take(suffixes + depth, mode="clip")
        groups <<= _BITS
        groups |= suffixes
        keys = groups.view(np.uint64)
        depth *= 2
    return order


def compute_lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` and its predecessor, capped at ``limit``.

    Uses Kasai's algorithm: the LCP drops by at most one byte from one text position to the next, so
    comparison resumes from there. The scan is vectorized across short blocks (lanes) of the text
    and compares eight bytes at a time.
    """
    n = len(data)
    padded_length = -(-n // _LANE_LENGTH) * _LANE_LENGTH
    predecessors = np.full(padded_length, n, np.int32)
    predecessors[order[1:]] = order[:-1]
    predecessors = np.ascontiguousarray(predecessors.reshape(-1, _LANE_LENGTH).T)
    permuted_lcp = np.empty_like(predecessors)
    words = sliding_uint64(data, beyond=_LANE_LENGTH + limit)
    starts = np.arange(0, padded_length, _LANE_LENGTH)
    lcp = np.zeros(len(starts), np.int64)
    for step, prev_starts in enumerate(predecessors):
        n_matched = _common_prefix_bytes(words[starts + lcp], words[prev_starts + lcp])
        lcp += n_matched
        lanes = np.flatnonzero((n_matched == 8) & (lcp < limit))
        while len(lanes):
            offsets = lcp[lanes]
            n_matched = _common_prefix_bytes(
                words[starts[lanes] + offsets], words[prev_starts[lanes] + offsets]
            )
            lcp[lanes] = offsets + n_matched
            lanes = lanes[(n_matched == 8) & (offsets + 8 < limit)]
        permuted_lcp[step] = np.minimum(
            lcp, np.minimum(n - np.maximum(starts, prev_starts), limit)
        )
        np.maximum(permuted_lcp[step] - 1, 0, out=lcp)
        starts += 1
    return permuted_lcp.T.ravel()[order]


def _initial_sort_keys(data: np.ndarray) -> np.ndarray:
    """Pack each suffix's prefix and prefix length so that end of input sorts before a zero byte."""
    keys = sliding_uint64(data).byteswap()
    keys &= ~np.uint64((1 << 64 - 8 * _FIRST_DEPTH) - 1)
    keys[:-_FIRST_DEPTH] |= np.uint64(_FIRST_DEPTH << _BITS)
    tail = keys[-_FIRST_DEPTH:]
    tail |= np.arange(len(tail), 0, -1).astype(np.uint64) << _BITS
    return keys


def _common_prefix_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length, in bytes, of each pair of little-endian words."""
    difference = left ^ right
    return np.bitwise_count((difference - np.uint64(1)) & ~difference) >> 3
