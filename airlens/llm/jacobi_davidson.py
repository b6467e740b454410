"""Block Jacobi-Davidson solver with locking for the leading eigenpairs of a positive semi-definite operator.

Based on Sleijpen and van der Vorst (1996). The solver is matrix-free, and each matrix product may require a full table
scan. All vectors in a block are therefore updated together, including in the inner iterations. The block size exceeds
the number of requested eigenpairs, which reduces the number of scans when eigenvalues are clustered.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Applies the operator to each column of a matrix.
MatrixProduct = Callable[[np.ndarray], np.ndarray]

_EPSILON = np.finfo(float).eps
_EXTRA_VECTORS = 12
# Once the search space reaches this many blocks, restart with the leading half of its Ritz vectors.
_MAX_BLOCKS = 8
_MAX_INNER_STEPS = 12
# A vector is linearly independent of a subspace if the relative norm of its orthogonal component exceeds this.
_INDEPENDENCE_TOLERANCE = 1e-8


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, their unit eigenvectors as columns, and each pair's residual norm."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def compute_leading_eigenpairs(
    matmul: MatrixProduct, dimension: int, k: int, max_iterations: int = 500
) -> Eigenpairs:
    """Compute the ``k`` largest eigenpairs, or fewer if the remaining eigenvalues are numerically zero.

    A pair is locked once its residual is within the rounding error of the matrix products, and the search continues in
    its orthogonal complement. Each vector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary
    orthonormal basis of their eigenspace.
    """
    rng = np.random.default_rng(0)
    tolerance = 16 * _EPSILON * math.sqrt(dimension)
    k, block_size = min(k, dimension), k + _EXTRA_VECTORS
    locked, converged = np.empty((dimension, 0)), []
    basis = _extend_basis(rng.standard_normal((dimension, block_size)), locked, rng)

    for iteration in range(1, max_iterations + 1):
        if len(converged) == k:
            break
        values, basis, residuals = _rayleigh_ritz(basis, matmul(basis))
        deflated = _project_out(residuals, locked)
        max_value = max([values[0], *(value for value, _ in converged)])
        if values[0] <= tolerance**2 * max_value:
            break
        is_converged = np.linalg.norm(deflated, axis=0) <= tolerance * np.sqrt(
            max_value * values.clip(0)
        )
        num_to_lock = min(
            int(np.cumprod(is_converged & (values > tolerance**2 * max_value)).sum()),
            k - len(converged),
        )
        converged += zip(
            values[:num_to_lock], np.linalg.norm(residuals[:, :num_to_lock], axis=0)
        )
        locked, basis = (
            np.hstack([locked, basis[:, :num_to_lock]]),
            basis[:, num_to_lock:],
        )

        if len(converged) < k and len(converged) + basis.shape[1] < dimension:
            active = slice(num_to_lock, num_to_lock + block_size)
            subspace = np.hstack([locked, basis[:, :block_size]])
            corrections = _solve_correction_equations(
                matmul, subspace, values[active], deflated[:, active], iteration
            )
            if basis.shape[1] >= _MAX_BLOCKS * block_size:
                basis = basis[:, : _MAX_BLOCKS * block_size // 2]
            basis = np.hstack(
                [basis, _extend_basis(corrections, np.hstack([locked, basis]), rng)]
            )
    else:
        raise ArithmeticError(
            f"Only {len(converged)} of {k} eigenpairs converged in {max_iterations} iterations"
        )

    values, residuals = np.reshape(converged, (-1, 2)).T
    order = np.argsort(-values, kind="stable")
    signs = [np.sign(vector[np.abs(vector).argmax()]) for vector in locked.T]
    return Eigenpairs(values[order], (locked * signs)[:, order], residuals[order])


def minres(
    operator: MatrixProduct, rhs: np.ndarray, tolerance: float, max_steps: int
) -> np.ndarray:
    """Solve a symmetric, possibly indefinite system for each column of ``rhs`` (Paige and Saunders, 1975).

    ``operator`` may apply a different matrix to each column. Iteration stops after ``max_steps``, or once every
    residual norm is at most ``tolerance`` times the norm of its right-hand side.
    """
    threshold = tolerance * np.linalg.norm(rhs, axis=0)
    residual = np.linalg.norm(rhs, axis=0)
    v = _safe_divide(rhs, residual)
    solution = prev_v = direction = prev_direction = np.zeros_like(rhs)
    beta = sine = prev_sine = np.zeros_like(residual)
    cosine = prev_cosine = np.ones_like(residual)

    for _ in range(max_steps):
        if (np.abs(residual) <= threshold).all():
            break
        next_v = operator(v) - prev_v * beta
        alpha = (v * next_v).sum(axis=0)
        next_v -= v * alpha
        next_beta = np.linalg.norm(next_v, axis=0)

        # Apply the previous two Givens rotations to the new Lanczos column, then a new one to zero its subdiagonal.
        superdiag2 = prev_sine * beta
        superdiag1 = sine * alpha + prev_cosine * cosine * beta
        diag = cosine * alpha - prev_cosine * sine * beta
        pivot = np.hypot(diag, next_beta)
        prev_cosine, prev_sine = cosine, sine
        cosine = _safe_divide(diag, pivot)
        sine = _safe_divide(next_beta, pivot)

        prev_direction, direction = direction, _safe_divide(
            v - direction * superdiag1 - prev_direction * superdiag2, pivot
        )
        solution = solution + direction * cosine * residual
        residual = -sine * residual
        prev_v = v
        v = _safe_divide(next_v, next_beta)
        beta = next_beta
    return solution


def _rayleigh_ritz(
    basis: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values of an orthonormal basis in descending order, with their vectors and residuals."""
    projected = basis.T @ products
    values, rotation = (
        array[..., ::-1] for array in np.linalg.eigh((projected + projected.T) / 2)
    )
    vectors = basis @ rotation
    return values, vectors, products @ rotation - vectors * values


def _solve_correction_equations(
    matmul: MatrixProduct,
    subspace: np.ndarray,
    values: np.ndarray,
    residuals: np.ndarray,
    iteration: int,
) -> np.ndarray:
    """Solve ``P (A - value) P t = -residual`` for each Ritz pair, where P projects out ``subspace``.

    Early iterations use a loose tolerance, since an exact solve would converge to the eigenvalue nearest a poor guess.
    """

    def apply_operator(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(vectors, subspace)
        return _project_out(matmul(vectors) - vectors * values, subspace)

    return minres(
        apply_operator,
        -_project_out(residuals, subspace),
        0.5**iteration,
        min(iteration + 1, _MAX_INNER_STEPS),
    )


def _extend_basis(
    candidates: np.ndarray, basis: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Orthonormalize ``candidates`` against an orthonormal ``basis``, up to full rank, and return the new vectors.

    Linearly dependent candidates are replaced with random vectors.
    """
    dimension, rank = basis.shape
    for candidate in candidates.T[: dimension - rank]:
        orthogonal = _project_out(candidate, basis)
        if np.linalg.norm(orthogonal) <= _INDEPENDENCE_TOLERANCE * np.linalg.norm(
            candidate
        ):
            orthogonal = _project_out(rng.standard_normal(dimension), basis)
        orthogonal = _project_out(orthogonal, basis)
        basis = np.column_stack([basis, orthogonal / np.linalg.norm(orthogonal)])
    return basis[:, rank:]


def _project_out(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator != 0
    )
