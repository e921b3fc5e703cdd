"""Matrix-free solver for the leading eigenpairs of a symmetric matrix.

Implements the block Jacobi-Davidson method (Sleijpen and van der Vorst, 1996). Each matrix product
requires a table scan, so every step multiplies a whole block of vectors at once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from riskledger.errors import RiskLedgerError

LinearOperator = Callable[[np.ndarray], np.ndarray]

# Refine extra eigenpairs beyond those requested to speed up convergence on clustered eigenvalues.
_GUARD_PAIRS = 8
_INNER_STEPS = 4
_BLOCKS_BEFORE_RESTART = 20
_MAX_OUTER_STEPS = 500
# A direction is independent of a basis if its orthogonal component exceeds this relative norm.
_INDEPENDENCE_TOLERANCE = 1e-8


def precision(dim: int) -> float:
    """Return the residual tolerance attainable in float64, relative to the largest eigenvalue."""
    return 16 * np.finfo(np.float64).eps * max(dim, 16) ** 0.5


def leading_eigenpairs(
    matmul: LinearOperator, dim: int, k: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues, descending, and their unit eigenvectors as columns.

    ``matmul`` applies the positive semidefinite matrix to columns of length ``dim``. Each iteration
    computes the Rayleigh-Ritz pairs of the search subspace, locks the leading pairs whose residuals
    are within ``precision``, and expands the subspace with a correction for each active pair.
    """
    rng = np.random.default_rng(seed)
    block_size = min(dim, k + _GUARD_PAIRS)
    locked = basis = images = np.zeros((dim, 0))
    eigenvalues = np.zeros(0)
    directions = rng.standard_normal((dim, block_size))
    for _ in range(_MAX_OUTER_STEPS):
        new_basis = _orthonormalize_directions(
            directions, np.hstack([locked, basis]), rng
        )
        if new_basis.size:
            basis = np.hstack([basis, new_basis])
            images = np.hstack([images, matmul(new_basis)])
        values, rotation = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        values = values[::-1]
        basis = basis @ rotation[:, ::-1]
        images = images @ rotation[:, ::-1]
        residuals = _project_out(locked, images - basis * values)
        tolerance = precision(dim) * max([values[0], *eigenvalues])
        is_converged = np.logical_and.accumulate(
            np.linalg.norm(residuals, axis=0) <= tolerance
        )
        n_converged = int(is_converged.sum())
        locked = np.hstack([locked, basis[:, :n_converged]])
        eigenvalues = np.append(eigenvalues, values[:n_converged])
        # Count a locked eigenvalue only if no unconverged Ritz value exceeds it.
        if (
            eigenvalues >= values[n_converged:].max(initial=-np.inf) - tolerance
        ).sum() >= k:
            order = np.argsort(-eigenvalues, kind="stable")[:k]
            return eigenvalues[order], locked[:, order]
        active = slice(n_converged, n_converged + block_size)
        ritz_vectors = np.hstack([locked, basis[:, active]])
        directions = _solve_corrections(
            matmul, ritz_vectors, values[active], residuals[:, active]
        )
        needs_restart = len(values) >= _BLOCKS_BEFORE_RESTART * block_size
        retained = slice(n_converged, len(values) // 2 if needs_restart else None)
        basis = basis[:, retained]
        images = images[:, retained]
    raise RiskLedgerError(
        f"The eigenvectors did not converge in {_MAX_OUTER_STEPS} steps"
    )


def minres(matmul: LinearOperator, rhs: np.ndarray, n_steps: int) -> np.ndarray:
    """Run ``n_steps`` of MINRES (Paige and Saunders) on A x = b for each column b of ``rhs``.

    ``matmul`` may apply a different symmetric matrix A to each column.
    """
    residual = np.linalg.norm(rhs, axis=0)
    v = _divide_or_zero(rhs, residual)
    v_prev = np.zeros_like(rhs)
    solution = step = prev_step = np.zeros_like(rhs)
    beta = sine = prev_sine = np.zeros_like(residual)
    cosine = prev_cosine = np.ones_like(residual)
    for _ in range(n_steps):
        v_next = matmul(v) - beta * v_prev
        alpha = np.vecdot(v, v_next, axis=0)
        v_next -= alpha * v
        beta_next = np.linalg.norm(v_next, axis=0)
        # Apply the last two Givens rotations to the new column of the Lanczos matrix.
        pivot = cosine * alpha - prev_cosine * sine * beta
        superdiagonal = sine * alpha + prev_cosine * cosine * beta
        givens_norm = np.hypot(pivot, beta_next)
        direction = v - superdiagonal * step - prev_sine * beta * prev_step
        prev_step = step
        step = _divide_or_zero(direction, givens_norm)
        prev_cosine = cosine
        cosine = _divide_or_zero(pivot, givens_norm)
        prev_sine = sine
        sine = _divide_or_zero(beta_next, givens_norm)
        solution = solution + cosine * residual * step
        residual = -sine * residual
        v_prev = v
        v = _divide_or_zero(v_next, beta_next)
        beta = beta_next
    return solution


def _solve_corrections(
    matmul: LinearOperator,
    ritz_vectors: np.ndarray,
    ritz_values: np.ndarray,
    residuals: np.ndarray,
) -> np.ndarray:
    """Approximately solve P (A - shift) P t = -r, where P projects out ``ritz_vectors``.

    Each shift is the Ritz value plus its residual norm, biasing the search to larger eigenvalues.
    """
    if not len(ritz_values):
        return np.zeros((len(ritz_vectors), 1))
    shifts = ritz_values + np.linalg.norm(residuals, axis=0)

    def apply_projected_operator(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(ritz_vectors, vectors)
        return _project_out(ritz_vectors, matmul(vectors) - shifts * vectors)

    return minres(
        apply_projected_operator, _project_out(ritz_vectors, -residuals), _INNER_STEPS
    )


def _orthonormalize_directions(
    directions: np.ndarray, basis: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Orthonormalize directions against ``basis``, replacing dependent ones with random vectors."""
    extended = basis
    for direction in directions.T[: len(basis) - basis.shape[1]]:
        orthogonal = _project_out(extended, direction)
        while np.linalg.norm(orthogonal) <= _INDEPENDENCE_TOLERANCE * np.linalg.norm(
            direction
        ):
            direction = rng.standard_normal(len(basis))
            orthogonal = _project_out(extended, direction)
        orthogonal = _project_out(extended, orthogonal)
        extended = np.column_stack([extended, orthogonal / np.linalg.norm(orthogonal)])
    return extended[:, basis.shape[1] :]


def _project_out(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _divide_or_zero(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator != 0
    )
