"""Embedding vector utilities: validation, matrix conversion and int8 quantisation."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

VEC_ID = "CAST(vec_id AS bigint) AS vec_id"
# Unlike a lambda, array_contains supports codegen. It returns null for an array containing a null.
IS_FINITE = """((array_contains(embedding, float('nan')) OR array_contains(embedding, float('inf'))
                 OR array_contains(embedding, float('-inf'))) IS FALSE)"""

_MAX_QUANTISED_CODE = 127
# float32 represents every integer up to this value exactly.
_MAX_EXACT_FLOAT32_INT = 1 << 24
# Well above the rounding error from scaling and summing a bound in float32.
_ROUNDING_TOLERANCE = 1e-5
# Vectors per side of a blocked matrix multiplication, sized to fit in the CPU cache.
_MATMUL_BLOCK_SIZE = 512


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a matrix with one row per vector."""
    return np.asarray(vectors.flatten()).reshape(len(vectors), -1)


def normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalise finite, non-zero vectors in float64, avoiding overflow."""
    rows = to_matrix(vectors).astype(np.float64)
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class QuantisedVectors(NamedTuple):
    """Unit vectors quantised as u = scale * codes + r, with int8 codes and residual r.

    By the Cauchy-Schwarz inequality, the cosine similarity of u and v differs from the scaled dot
    product of their codes by at most |r_u| + |r_v| + |r_u| |r_v|. This is bounded by the sum of
    their error margins, each |r| + |r|^2 / 2.
    """

    codes: np.ndarray
    scales: np.ndarray
    margins: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> QuantisedVectors:
        scales = (np.abs(unit_vectors).max(axis=1) / _MAX_QUANTISED_CODE).astype(
            np.float32
        )
        codes = np.rint(unit_vectors / scales[:, None])
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        margins = errors + errors**2 / 2 + _ROUNDING_TOLERANCE
        return cls(codes.astype(np.int8), scales, margins.astype(np.float32))

    def patches(self) -> Iterator[tuple[int, QuantisedVectors]]:
        """Yield (row offset, block) pairs, casting codes to floats that BLAS multiplies exactly."""
        fits_float32 = (
            _MAX_QUANTISED_CODE**2 * self.codes.shape[1] <= _MAX_EXACT_FLOAT32_INT
        )
        for start in range(0, len(self.codes), _MATMUL_BLOCK_SIZE):
            codes, *rest = (field[start : start + _MATMUL_BLOCK_SIZE] for field in self)
            yield start, QuantisedVectors(
                codes.astype(np.float32 if fits_float32 else np.float64), *rest
            )


def iter_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs whose cosine similarity may reach ``threshold``.

    If ``left`` and ``right`` are the same object, each pair of distinct rows is yielded once.
    """
    right_blocks = list(right.patches())
    for left_offset, left_block in left.patches():
        for right_offset, right_block in right_blocks:
            if left is right and right_offset < left_offset:
                continue
            upper_bounds = left_block.codes @ right_block.codes.T
            upper_bounds *= left_block.scales[:, None]
            upper_bounds *= right_block.scales
            upper_bounds += right_block.margins
            is_candidate = upper_bounds >= (threshold - left_block.margins)[:, None]
            if left is right and right_offset == left_offset:
                is_candidate = np.triu(is_candidate, 1)
            if is_candidate.any():
                left_indices, right_indices = is_candidate.nonzero()
                yield left_offset + left_indices, right_offset + right_indices
