"""Split document volumes into shards and find duplicate windows with per-shard suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from riskledger.llm import arrays
from riskledger.llm.arrays import RaggedArray
from riskledger.llm.suffix_array import compute_lcp_array, suffix_array
from riskledger.llm.suffix_merge import ORIGIN_DTYPE

# The low bits of a substring's hash store its position, so the minimum hash also gives its location.
_POSITION_MASK = np.uint64((1 << 16) - 1)
_WINDOWS_PER_BATCH = 1 << 15


class ShardConfig(NamedTuple):
    """Window width and shard size, in bytes."""

    width: int
    shard_bytes: int

    @property
    def anchor_bytes(self) -> int:
        """Anchor length, chosen so chance matches are rare but many windows share an anchor."""
        return max(8, self.width * 2 // 5)

    @property
    def reach(self) -> int:
        """Maximum distance from the start of a window to its anchor."""
        return self.width - self.anchor_bytes


class Volume(NamedTuple):
    """Concatenated whole documents. Among equal windows, the lowest ``precedence`` is kept."""

    texts: RaggedArray
    precedence: np.ndarray
    geometry: ShardConfig

    def shards(self) -> list[slice]:
        """Return each shard's windows. Shards ignore document boundaries and their bytes overlap."""
        width, step = self.geometry
        n_windows = len(self.texts.values) - width + 1
        return [
            slice(start, min(start + step, n_windows))
            for start in range(0, n_windows, step)
        ]

    def is_window(self) -> np.ndarray:
        """Return a mask of the start positions where a full window fits within the document."""
        mask = np.ones(len(self.texts.values), bool)
        tail_sizes = np.minimum(self.texts.sizes, self.geometry.width - 1)
        mask[arrays.concat_ranges(self.texts.bounds[1:] - tail_sizes, tail_sizes)] = (
            False
        )
        return mask


class VolumeIndex(NamedTuple):
    """An index derived from the suffix arrays of a volume's shards.

    ``is_open`` marks one representative of each group of equal windows in a shard, to be compared
    against other shards. Occurrences with higher ids are already known duplicates. Those with the
    same id are listed in ``echoes`` and inherit the result of their representative in ``sources``.
    ``order`` permutes each shard's anchors from text order into suffix order.
    """

    is_open: np.ndarray
    echoes: np.ndarray
    sources: np.ndarray
    order: np.ndarray


def index_volume(volume: Volume) -> VolumeIndex:
    is_open = volume.is_window()
    width = volume.geometry.width
    parts = [(np.zeros(0, np.int32),) * 3]
    for shard in volume.shards():
        # The suffix at a shard's last anchor still needs a full ``width``-byte sort key.
        data = volume.texts.values[shard.start : shard.stop + 2 * width]
        suffixes = suffix_array(data)
        duplicates, sources = _find_duplicate_windows(
            volume, shard, data, suffixes, is_open
        )
        is_open[duplicates] = False
        docs = volume.precedence[volume.texts.owners(np.stack([duplicates, sources]))]
        anchors = _select_anchors(volume, shard, is_open)[0]["start"] - shard.start
        anchor_ids = np.full(len(data), -1, np.int32)
        anchor_ids[anchors] = np.arange(len(anchors))
        anchor_ids = anchor_ids[suffixes]
        is_same_doc = docs[0] == docs[1]
        parts.append(
            (duplicates[is_same_doc], sources[is_same_doc], anchor_ids[anchor_ids >= 0])
        )
    return VolumeIndex(
        is_open, *(np.concatenate(part).astype(np.int32) for part in zip(*parts))
    )


def sorted_anchors(
    volume: Volume, index: VolumeIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each shard's anchors as ``ORIGIN_DTYPE`` records and hashes, in suffix array order."""
    offset = 0
    for shard in volume.shards():
        origins, hashes = _select_anchors(volume, shard, index.is_open)
        order = index.order[offset : offset + len(origins)]
        offset += len(origins)
        yield origins[order], hashes[order]


def _find_duplicate_windows(
    volume: Volume,
    shard: slice,
    data: np.ndarray,
    suffixes: np.ndarray,
    is_window: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's duplicate windows in text order, and the representative of each."""
    matches_previous = (
        compute_lcp_array(data, suffixes, volume.geometry.width)
        == volume.geometry.width
    )
    ranks = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
    starts = shard.start + suffixes[ranks]
    groups = np.cumsum(~matches_previous[ranks])
    is_valid = (starts < shard.stop) & is_window[starts]
    starts = starts[is_valid]
    bounds = arrays.run_offsets(groups[is_valid])
    is_later_doc = arrays.above_run_minimum(
        volume.precedence[volume.texts.owners(starts)], bounds
    )
    representatives = np.minimum.reduceat(
        np.where(is_later_doc, shard.stop, starts), bounds[:-1]
    )
    positions = np.arange(shard.start, shard.stop, dtype=np.int32)
    sources = positions.copy()
    sources[starts - shard.start] = np.repeat(representatives, np.diff(bounds))
    return positions[sources != positions], sources[sources != positions]


def _select_anchors(
    volume: Volume, shard: slice, is_open: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return anchor ``ORIGIN_DTYPE`` records and hashes for ``is_open`` windows, in text order."""
    parts = []
    for start in range(shard.start, shard.stop, _WINDOWS_PER_BATCH):
        stop = min(start + _WINDOWS_PER_BATCH, shard.stop)
        data = volume.texts.values[start : stop + volume.geometry.width - 1]
        windows = np.flatnonzero(is_open[start:stop])
        minimizers = _compute_minimizers(data, volume.geometry)[windows]
        bounds = arrays.run_offsets(minimizers)
        hashes = minimizers[bounds[:-1]]
        anchors = (hashes & _POSITION_MASK).view(np.int64)
        offsets = anchors, windows[bounds[:-1]], windows[bounds[1:] - 1]
        parts.append(
            (hashes & ~_POSITION_MASK, *(start + offset for offset in offsets))
        )
    hashes, starts, first_windows, last_windows = map(np.concatenate, zip(*parts))
    bounds = arrays.run_offsets(starts)
    origins = np.empty(len(bounds) - 1, ORIGIN_DTYPE)
    origins["start"] = starts = starts[bounds[:-1]]
    origins["nearest"] = starts - last_windows[bounds[1:] - 1]
    origins["furthest"] = starts - first_windows[bounds[:-1]]
    origins["doc"] = volume.precedence[volume.texts.owners(starts)]
    return origins, arrays.mix(hashes[bounds[:-1]])


def _compute_minimizers(data: np.ndarray, config: ShardConfig) -> np.ndarray:
    """Return the minimum hash of the anchor-length substrings in each window of ``data``."""
    length = config.anchor_bytes
    words = arrays.sliding_uint64(data).copy()
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes ^= hashes >> 32
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= arrays.GOLDEN_RATIO_64
    hashes &= ~_POSITION_MASK
    hashes |= np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered <= config.reach:
        step = min(covered, config.reach + 1 - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes
