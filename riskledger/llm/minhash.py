"""Shingling, MinHash half-band keys and exact set intersection sizes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from riskledger.errors import SettingError
from riskledger.llm import arrays
from riskledger.llm.arrays import RaggedArray
from riskledger.llm.words import tokenize_whitespace

_COLUMNS_PER_BATCH = 1024


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. ``miss_rate`` bounds the false negative probability for a
    pair exactly at the threshold; more similar pairs are missed far less often. Increasing
    ``hashes_per_half`` reduces false positive candidates but requires more hashes.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes_per_half: int = 4
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.hashes_per_half) < 1:
            raise SettingError("shingle_words and hashes_per_half must be at least 1")
        if not (50 <= self.percent <= 100 and 0 < self.miss_rate < 1):
            raise SettingError(
                "percent must be 50 to 100, and miss_rate between 0 and 1"
            )

    @property
    def n_halves(self) -> int:
        """Minimum number of half keys that meets ``miss_rate``, given that two must match."""
        p_match = (self.percent / 100) ** self.hashes_per_half
        n = 2
        while (1 - p_match) ** n + n * p_match * (1 - p_match) ** (
            n - 1
        ) > self.miss_rate:
            n += 1
        return n


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    words = tokenize_whitespace(texts)
    n_shingles = np.where(words.sizes > 0, np.maximum(words.sizes - width + 1, 1), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], width - 1), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = arrays.mix(hashes + padded[offset : offset + len(hashes)])
    starts = words.bounds[:-1] + np.arange(len(texts)) * (width - 1)
    shingles = hashes[arrays.concat_ranges(starts, n_shingles)]
    bounds = arrays.sizes_to_offsets(n_shingles)
    for start, stop in pairwise(bounds.tolist()):
        shingles[start:stop].sort()
    is_new = arrays.is_run_start(shingles)
    is_new[bounds[:-1][n_shingles > 0]] = True
    distinct_indices = np.flatnonzero(is_new)
    return RaggedArray(
        shingles[distinct_indices], np.searchsorted(distinct_indices, bounds)
    )


def compute_half_keys(sets: RaggedArray, similarity: Similarity) -> RaggedArray:
    """Compute ``n_halves`` keys per set, each a hash of ``hashes_per_half`` MinHash values.

    Empty sets get no keys.
    """
    is_nonempty = sets.sizes > 0
    starts = sets.bounds[:-1][is_nonempty]
    values = sets.values.astype(np.uint32)
    permuted = np.empty_like(values)
    shape = (similarity.n_halves, similarity.hashes_per_half, 2)
    seeds = np.arange(1, np.prod(shape) + 1, dtype=np.uint64)
    coefficients = (
        arrays.mix(seeds * arrays.GOLDEN_RATIO_64).astype(np.uint32).reshape(shape)
    )
    keys = np.empty((len(starts), similarity.n_halves), np.uint64)
    for half_index, permutations in enumerate(coefficients):
        key = arrays.mix(np.full(len(starts), half_index + 1, np.uint64))
        for factor, shift in permutations:
            np.multiply(values, factor | 1, out=permuted)
            permuted += shift
            key = arrays.mix(key + np.minimum.reduceat(permuted, starts))
        keys[:, half_index] = key
    return RaggedArray(
        keys.ravel().view(np.int64),
        arrays.sizes_to_offsets(is_nonempty * similarity.n_halves),
    )


def intersection_sizes(
    sets: pa.ListArray, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes of the sets at ``left_indices`` and ``right_indices``.

    Multiplies indicator matrices with one column per element that occurs in at least two sets.
    A set's intersection with itself therefore excludes elements unique to that set.
    """
    _, element_ids, counts = np.unique(
        sets.flatten(), return_inverse=True, return_counts=True
    )
    encoded_sets = RaggedArray(
        element_ids, arrays.sizes_to_offsets(np.asarray(sets.value_lengths()))
    )
    sides = encoded_sets.take(left_indices), encoded_sets.take(right_indices)
    is_shared = counts > 1
    for side in sides:
        is_shared &= np.bincount(side.values, minlength=len(counts)) > 0
    batches, columns = np.divmod(
        np.where(is_shared, np.cumsum(is_shared) - 1, -1), _COLUMNS_PER_BATCH
    )

    def iter_indicator_matrices(side: RaggedArray) -> Iterator[np.ndarray]:
        rows = np.repeat(np.arange(len(side.sizes)), side.sizes)
        side_batches = batches[side.values]
        for batch in range(batches.max() + 1):
            matrix = np.zeros((len(side.sizes), _COLUMNS_PER_BATCH), np.float32)
            matrix[
                rows[side_batches == batch], columns[side.values[side_batches == batch]]
            ] = 1
            yield matrix

    total = np.zeros((len(left_indices), len(right_indices)), np.int64)
    for left, right in zip(*map(iter_indicator_matrices, sides)):
        total += (left @ right.T).astype(np.int32)
    return total
