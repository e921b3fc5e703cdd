"""NumPy helpers for ragged arrays: variable-length sequences stored in one flat array."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

T = TypeVar("T")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_COMPRESSOR = zstandard.ZstdCompressor(level=1)
_DECOMPRESSOR = zstandard.ZstdDecompressor()


class RaggedArray(NamedTuple):
    """Concatenated sequences, where sequence i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> RaggedArray:
        """Build a ragged byte array from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset :][
            : len(column) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def interleave(
        cls, is_first: np.ndarray, first: RaggedArray, second: RaggedArray
    ) -> RaggedArray:
        """Take the next sequence from ``first`` where ``is_first`` is true, else from ``second``."""
        offsets = np.concatenate([first.bounds[:-1], first.bounds[-1] + second.bounds])
        positions = np.where(
            is_first, np.cumsum(is_first), is_first.sum() + np.cumsum(~is_first)
        )
        return cls(np.concatenate([first.values, second.values]), offsets).take(
            positions - 1
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def at(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the sequence that contains each position in ``values``."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def take(self, indices: np.ndarray) -> RaggedArray:
        starts = self.bounds.take(indices)
        sizes = self.bounds[1:].take(indices) - starts
        return RaggedArray(
            self.values.take(concat_ranges(starts, sizes)), sizes_to_offsets(sizes)
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        offsets_buffer = pa.array(
            self.bounds * self.values.itemsize, pa.int32()
        ).buffers()[1]
        buffers = [
            None,
            offsets_buffer,
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)


class SortedHashes:
    """Distinct 64-bit hashes in ascending order, with a bitmap prefilter that rejects most misses."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._hashes = hashes
        self._shift = 64 - (16 * len(hashes) + 16).bit_length()
        slots = (hashes >> self._shift).view(np.int64)
        self._is_used = np.zeros(1 << 61 - self._shift, np.uint8)
        np.bitwise_or.at(self._is_used, slots >> 3, 1 << (slots.astype(np.uint8) & 7))

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching hashes in ``queries`` and in the stored hashes."""
        slots = (queries >> self._shift).view(np.int64)
        is_used = self._is_used.take(slots >> 3) >> (slots.astype(np.uint8) & 7) & 1
        query_indices = np.flatnonzero(is_used.view(bool))
        hash_indices = np.searchsorted(self._hashes, queries[query_indices])
        is_match = (
            self._hashes.take(hash_indices, mode="clip") == queries[query_indices]
        )
        return query_indices[is_match], hash_indices[is_match]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end of the last run."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def above_run_minimum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the values greater than their run's minimum. Runs must be non-empty."""
    return values > np.repeat(
        np.minimum.reduceat(values, offsets[:-1]), np.diff(offsets)
    )


def chunk_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive sequences totalling at most ``max_size`` values.

    A sequence longer than ``max_size`` gets its own slice.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def batch_by_size(
    items: Iterable[T], size_fn: Callable[[T], int], min_size: int
) -> Iterator[list[T]]:
    """Batch consecutive items, flushing once their total size reaches ``min_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= min_size:
            yield batch
            batch, batch_size = [], 0
    if batch_size:
        yield batch


def mix(values: np.ndarray) -> np.ndarray:
    """Hash each uint64 value with the SplitMix64 finaliser, which is bijective (collision-free)."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, plus ``beyond`` offsets past the end.

    Bytes past the end read as zero.
    """
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, "<u8", padded, strides=(1,))


def padded_rows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Zero-pad slices shorter than ``width`` into rows whose last byte is the size modulo 256."""
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    rows &= np.tril(np.full((width, width), 255, np.uint8), -1).take(sizes, axis=0)
    rows[:, -1] = sizes
    return rows


def hash_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte slice. Slices may have any non-zero length."""
    n_limbs = (sizes + 7) >> 3
    limb_offsets = concat_ranges(0, n_limbs) << 3
    remaining_bytes = np.repeat(sizes, n_limbs) - limb_offsets
    limbs = sliding_uint64(data)[np.repeat(starts, n_limbs) + limb_offsets]
    limbs &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    limbs += remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64
    return np.add.reduceat(mix(limbs), sizes_to_offsets(n_limbs)[:-1])


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of a byte matrix."""
    hashes = np.zeros(len(rows), np.uint64)
    for limbs in np.pad(rows, [(0, 0), (0, -rows.shape[1] % 8)]).view(np.uint64).T:
        hashes = mix(hashes + limbs + GOLDEN_RATIO_64)
    return hashes


def pack(values: np.ndarray) -> bytes:
    """Byte-shuffle an array (all first bytes, then all second bytes, ...) and compress with zstd."""
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return _COMPRESSOR.compress(byte_planes.tobytes())


def unpack(packed: bytes, dtype: np.dtype | type | str) -> np.ndarray:
    byte_planes = np.frombuffer(_DECOMPRESSOR.decompress(packed), np.uint8)
    return byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.ravel().view(dtype)
