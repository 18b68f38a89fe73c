"""Matrix-free computation of the leading eigenpairs of a covariance matrix, using only products with a few vectors.

Implements Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky, 2006). A block of vectors is
filtered with the three-term recurrence of a Chebyshev polynomial, which is bounded by one on the unwanted part of the
spectrum and grows rapidly above it. QR and a Rayleigh-Ritz step then give eigenpairs, their residuals, and tighter
bounds for the next filter. Matrix products dominate the cost, so each filter's degree is only as high as needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]

# Eigenvalues below this fraction of the largest are treated as rounding error.
NEGLIGIBLE_EIGENVALUE = 1e-11
# Maximum amplification of the first wanted vector over the last per filter. Beyond it, the last is lost to rounding.
_MAX_SPREAD = 1e12
_PASSES_BEFORE_WIDENING = 48
# Noise added to a warm start. Exact eigenvectors would pass the residual check even if no longer the leading ones.
_INITIAL_PERTURBATION = 1e-4


@dataclass(frozen=True)
class Eigenpairs:
    """Eigenvalues in descending order, unit eigenvectors as columns, and convergence diagnostics.

    Attributes:
        residual: The largest norm of ``V u - e u``, relative to the largest eigenvalue.
        passes: The number of matrix products performed.
    """

    values: np.ndarray
    vectors: np.ndarray
    residual: float
    passes: int


def leading_eigenpairs(
    matmul: MatrixProduct,
    num_dims: int,
    num_pairs: int,
    tolerance: float,
    spare: int,
    start: np.ndarray | None = None,
) -> Eigenpairs:
    """Compute up to ``num_pairs`` leading eigenpairs to a residual of ``tolerance``, dropping negligible eigenvalues.

    Args:
        matmul: Multiplies the positive semi-definite matrix by a block of column vectors.
        spare: Number of extra vectors to iterate. The block size doubles whenever convergence stalls, which happens
            when an eigenvalue cluster extends beyond the block.
        start: Eigenvectors of a nearby matrix, as columns, used as a warm start. Each result is sign-aligned with the
            corresponding column.

    Raises:
        ArithmeticError: If rounding error in the products keeps the residual above the tolerance.
    """
    rng = np.random.default_rng(0)
    operator = _LanczosOperator(matmul, rng.standard_normal(num_dims))
    block = rng.standard_normal((num_dims, min(num_pairs + spare, num_dims)))
    last_resize_pass = 0
    start = block[:, :0] if start is None else start[:, : min(num_pairs, num_dims)]
    block[:, : start.shape[1]] = (
        start + _INITIAL_PERTURBATION * block[:, : start.shape[1]]
    )
    while True:
        basis = np.linalg.qr(block).Q
        values, basis, products = _rayleigh_ritz(basis, operator.times(basis))
        num_wanted = int((values[:num_pairs] > NEGLIGIBLE_EIGENVALUE * values[0]).sum())
        residual = np.linalg.norm(
            (products - basis * values)[:, :num_pairs], axis=0
        ).max() / (values[0] or 1)
        if residual <= tolerance:
            return Eigenpairs(
                values[:num_wanted],
                _align_signs(basis[:, :num_wanted], start),
                float(residual),
                operator.passes,
            )
        if basis.shape[1] == num_dims:
            raise ArithmeticError(
                f"Rounding keeps the residual at {residual:.1e}, above {tolerance:.1e}."
            )

        lower_bound = min(operator.lowest_eigenvalue(), max(values[-1], 0))
        gap = values[num_wanted - 1] - lower_bound
        half_width = max(
            np.clip(values[-1] - lower_bound, 1e-6 * gap, 0.98 * gap) / 2,
            1e-15 * values[0],
        )
        growth_rates = np.arccosh(
            np.maximum(
                (values[[0, num_wanted - 1]] - lower_bound) / half_width - 1, 1.01
            )
        )
        required_degree = math.log(4 * residual / tolerance) / growth_rates[1]
        max_stable_degree = math.log(_MAX_SPREAD) / max(
            growth_rates[0] - growth_rates[1], 1e-3
        )
        # The spectral bounds are inaccurate in early iterations, so start with a low degree.
        degree = max(
            1,
            min(
                math.ceil(required_degree),
                math.floor(max_stable_degree),
                operator.passes + 2,
                _PASSES_BEFORE_WIDENING,
            ),
        )
        block = _apply_chebyshev_filter(
            operator.times,
            basis,
            products,
            lower_bound + half_width,
            half_width,
            degree,
        )
        if operator.passes - last_resize_pass >= _PASSES_BEFORE_WIDENING:
            block = np.hstack([block, rng.standard_normal(block.shape)])[:, :num_dims]
            last_resize_pass = operator.passes


def _rayleigh_ritz(
    basis: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values (descending), Ritz vectors and their matrix products for an orthonormal basis."""
    projected = basis.T @ products
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]


def _apply_chebyshev_filter(
    matmul: MatrixProduct,
    block: np.ndarray,
    products: np.ndarray,
    centre: float,
    half_width: float,
    degree: int,
) -> np.ndarray:
    """Apply a Chebyshev filter that damps eigenvalues within ``half_width`` of ``centre``, up to column scaling."""
    prev_block = block
    block = (products - centre * block) / half_width
    for _ in range(degree - 1):
        scale = np.maximum(np.linalg.norm(block, axis=0), 1)
        prev_block = prev_block / scale
        block = block / scale
        prev_block, block = (
            block,
            2 * (matmul(block) - centre * block) / half_width - prev_block,
        )
    return block


def _align_signs(vectors: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Make signs deterministic: align each column with its reference, or else make its largest entry positive."""
    vectors = vectors * np.sign(
        np.take_along_axis(
            vectors, np.abs(vectors).argmax(axis=0, keepdims=True), axis=0
        )
    )
    dot_products = np.diagonal(reference.T @ vectors)
    vectors[:, np.flatnonzero(dot_products < 0)] *= -1
    return vectors


class _LanczosOperator:
    """Linear operator that appends one Lanczos vector to every product to estimate the smallest eigenvalue.

    Zero would be a safe lower bound, but embeddings are often nearly isotropic, and a filter that does not have to
    damp the spectrum all the way down to zero is much steeper.
    """

    def __init__(self, matmul: MatrixProduct, start: np.ndarray):
        self._times, self.passes = matmul, 0
        self._vectors = [start / np.linalg.norm(start)]
        self._images = []

    def times(self, block: np.ndarray) -> np.ndarray:
        self.passes += 1
        products = self._times(
            np.column_stack([block, *self._vectors[len(self._images) :]])
        )
        for product in products[:, block.shape[1] :].T:
            self._images.append(product)
            basis = np.array(self._vectors)
            next_vector = product
            for _ in range(2):
                next_vector = next_vector - basis.T @ (basis @ next_vector)
            if np.linalg.norm(next_vector) > NEGLIGIBLE_EIGENVALUE * np.linalg.norm(
                product
            ):
                self._vectors.append(next_vector / np.linalg.norm(next_vector))
        return products[:, : block.shape[1]]

    def lowest_eigenvalue(self) -> float:
        """Return the smallest Ritz value minus its residual norm, clamped at zero."""
        basis = np.transpose(self._vectors[: len(self._images)])
        values, vectors, products = _rayleigh_ritz(basis, np.transpose(self._images))
        return max(
            0.0,
            values[-1] - np.linalg.norm(products[:, -1] - values[-1] * vectors[:, -1]),
        )
