"""Symmetric eigendecomposition by spectral divide-and-conquer using QDWH polar decompositions.

The polar factor of a shifted matrix has the same eigenvectors, with eigenvalue 1 above the shift
and -1 below. This gives a projector onto the upper part of the spectrum, whose range and null
space are invariant subspaces. Each is split recursively until the remaining blocks are diagonal
(Nakatsukasa and Higham, "Stable and Efficient Spectral Divide and Conquer Algorithms", 2013).
"""

from collections.abc import Iterator

import numpy as np

EPSILON = float(np.finfo(float).eps)

# The iteration is tuned for singular values down to this fraction of the norm, and converges in five steps.
_SMALLEST_SINGULAR_VALUE = 1e-9
_MAX_SHIFT_ATTEMPTS = 32


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute a square matrix's orthogonal polar factor by QR-based dynamically weighted Halley (QDWH) iteration."""
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    lower_bound = _SMALLEST_SINGULAR_VALUE
    while 1 - lower_bound > 4 * EPSILON:
        gamma = np.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
        root = np.sqrt(1 + gamma)
        a = root + np.sqrt(
            2 - gamma + 2 * (2 - lower_bound**2) / (lower_bound**2 * root)
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return factor


def _candidate_shifts(matrix: np.ndarray, rng: np.random.Generator) -> Iterator[float]:
    """Yield the diagonal's median, then random nearby shifts in case it is an eigenvalue or gives no split."""
    median = np.median(matrix.diagonal())
    spread = np.linalg.norm(matrix - median * np.eye(len(matrix))) / np.sqrt(
        len(matrix)
    )
    yield median
    yield from median + spread * rng.uniform(-0.5, 0.5, _MAX_SHIFT_ATTEMPTS)


def invariant_subspaces(
    matrix: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases for an upper and a lower part of the spectrum, coupled by at most ``tolerance``."""
    size, rng = len(matrix), np.random.default_rng(0)
    for shift in _candidate_shifts(matrix, rng):
        sign = polar_factor(matrix - shift * np.eye(size))
        projector = (sign + sign.T) / 4 + np.eye(size) / 2
        rank = round(projector.trace())
        if not 0 < rank < size:
            continue
        basis = rng.standard_normal((size, rank))
        for _ in range(2):
            basis, _ = np.linalg.qr(projector @ basis[:, :rank], mode="complete")
        upper, lower = basis[:, :rank], basis[:, rank:]
        if np.linalg.norm(lower.T @ matrix @ upper) <= tolerance:
            return upper, lower
    raise ArithmeticError("no shift divided the spectrum")


def eigenpairs(
    matrix: np.ndarray, top_k: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``top_k`` eigenvalues (all by default) in descending order, with unit eigenvectors as columns.

    Subspaces containing none of them are not split further. Repeated eigenvalues get an arbitrary
    orthonormal basis of their eigenspace. Each vector's largest-magnitude entry is positive.
    """
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0) or 1.0
    scaled = matrix / scale
    top_k = size if top_k is None else min(top_k, size)
    tolerance = (8 + 2 * np.sqrt(size)) * EPSILON * np.linalg.norm(scaled)
    vectors = np.empty((size, 0))
    pending_bases = [np.eye(size)]
    while vectors.shape[1] < top_k:
        basis = pending_bases.pop()
        block = basis.T @ scaled @ basis
        block = (block + block.T) / 2
        if np.linalg.norm(block - np.diag(block.diagonal())) <= tolerance:
            vectors = np.hstack([vectors, basis])
        else:
            upper, lower = invariant_subspaces(block, tolerance)
            pending_bases += [basis @ lower, basis @ upper]

    values = (vectors * (scaled @ vectors)).sum(axis=0) * scale
    order = np.argsort(-values, kind="stable")[:top_k]
    signs = np.where(
        vectors.max(axis=0, initial=0) >= -vectors.min(axis=0, initial=0), 1, -1
    )
    return values[order], (vectors * signs)[:, order]
