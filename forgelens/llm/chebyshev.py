"""Matrix-free solver for the leading eigenvectors of a covariance matrix.

Uses Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky, 2006). Each matrix
product requires a full pass over the data, so the solver aims to minimize the number of products.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import acosh, ceil, log

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]

# Limit relative amplification so that weaker directions are not lost to rounding error.
_MAX_GAIN = 1e9
_FIRST_DEGREE, _MAX_DEGREE = 2, 24


@dataclass(frozen=True)
class Eigenpairs:
    """Eigenvalues in descending order, unit eigenvectors as columns, and convergence metrics."""

    values: np.ndarray
    vectors: np.ndarray
    residual: float
    products: int


class _LanczosProbe:
    """Matrix product wrapper that appends a Lanczos vector to estimate the smallest eigenvalue.

    Embeddings have similar variance in most directions, so starting the damping interval at the
    smallest eigenvalue instead of zero requires far fewer passes.
    """

    def __init__(self, matmul: MatrixProduct, start: np.ndarray) -> None:
        self.calls = 0
        self._product = matmul
        self._next: np.ndarray | None = start / np.linalg.norm(start)
        self._basis = self._images = np.empty((len(start), 0))

    def __call__(self, block: np.ndarray) -> np.ndarray:
        self.calls += 1
        if self._next is None:
            return self._product(block)
        images = self._product(np.column_stack([block, self._next]))
        self._basis = np.column_stack([self._basis, self._next])
        self._images = np.column_stack([self._images, images[:, -1]])
        residual = _project_out(self._basis, _project_out(self._basis, images[:, -1]))
        norm = np.linalg.norm(residual)
        self._next = (
            residual / norm if norm > 1e-8 * np.linalg.norm(images[:, -1]) else None
        )
        return images[:, :-1]

    def floor(self) -> float:
        """Estimate a lower bound on the smallest eigenvalue."""
        values, _, _, residuals = _rayleigh_ritz(self._basis, self._images)
        return max(0.0, values[-1] - residuals[-1])


def _project_out(basis: np.ndarray, block: np.ndarray) -> np.ndarray:
    return block - basis @ (basis.T @ block)


def _rayleigh_ritz(basis: np.ndarray, images: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the Ritz values and vectors for a basis, with images ``Av`` and residual norms."""
    projected = basis.T @ images
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    values = values[::-1]
    vectors = basis @ rotation[:, ::-1]
    images = images @ rotation[:, ::-1]
    return values, vectors, images, np.linalg.norm(images - vectors * values, axis=0)


def _apply_chebyshev_filter(
    matmul: MatrixProduct,
    block: np.ndarray,
    images: np.ndarray,
    locked: np.ndarray,
    center: float,
    radius: float,
    degree: int,
) -> np.ndarray:
    """Apply a Chebyshev polynomial bounded by 1 on ``center +/- radius``; it amplifies the rest."""
    previous = block
    current = _project_out(locked, (images - center * block) / radius)
    for _ in range(degree - 1):
        next_block = 2 * (matmul(current) - center * current) / radius - previous
        previous = current
        current = _project_out(locked, next_block)
    return current


def leading_eigenpairs(
    matmul: MatrixProduct,
    dimension: int,
    k: int,
    tolerance: float = 1e-13,
    max_products: int = 500,
) -> Eigenpairs:
    """Compute the ``min(k, dimension)`` largest eigenpairs of a positive semidefinite matrix.

    Converges when every residual ``|Av - ev|`` is at most ``tolerance`` times the largest
    eigenvalue. Raises ``ArithmeticError`` if not converged after ``max_products`` matrix products.
    """
    k = min(k, dimension)
    # Oversample the subspace to widen the spectral gap available to the filter.
    block_size = min(dimension, k + max(k, 24))
    start = np.random.default_rng(0).standard_normal((dimension, block_size + 1))
    probe = _LanczosProbe(matmul, start[:, -1])
    block = start[:, :-1]
    degree_limit = _FIRST_DEGREE
    while True:
        basis = np.linalg.qr(block)[0]
        values, vectors, images, residuals = _rayleigh_ritz(basis, probe(basis))
        errors = residuals[:k] / values[0] if values[0] > 0 else np.zeros(k)
        if errors.max() <= tolerance:
            return Eigenpairs(values[:k], vectors[:, :k], errors.max(), probe.calls)
        if probe.calls >= max_products:
            raise ArithmeticError(
                f"residual {errors.max():.1e} after {probe.calls} passes"
            )

        # Lock converged leading eigenpairs so they do not dominate the filtered block.
        n_locked = int(np.argmax(errors > tolerance))
        upper_bound = max(values[-1], values[0] * np.finfo(float).eps)
        lower_bound = probe.floor() if probe.floor() < upper_bound else 0.0
        center, radius = (upper_bound + lower_bound) / 2, (
            upper_bound - lower_bound
        ) / 2
        max_growth, min_growth = (
            acosh(max((values[idx] - center) / radius, 1 + 1e-9))
            for idx in (n_locked, k - 1)
        )
        required_degree = ceil(log(10 * errors.max() / tolerance) / min_growth)
        degree = max(
            1, min(degree_limit, required_degree, int(log(_MAX_GAIN) / max_growth))
        )
        locked = vectors[:, :n_locked]
        active = vectors[:, n_locked:]
        active = _apply_chebyshev_filter(
            probe, active, images[:, n_locked:], locked, center, radius, degree
        )
        # Early estimates of the damping interval are rough, so raise the degree limit gradually.
        block = np.column_stack([locked, active])
        degree_limit = min(2 * degree_limit, _MAX_DEGREE)
