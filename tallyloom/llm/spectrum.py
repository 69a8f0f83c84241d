"""Leading eigenpairs of a covariance matrix via spectrum slicing (Parlett, The Symmetric Eigenvalue Problem).

By Sylvester's law of inertia, the LDL^T factorisation of a shifted matrix has one positive pivot for each eigenvalue
above the shift. Bisection on these counts isolates an eigenvalue, Rayleigh quotient iteration converges to it
cubically, and two final counts verify its index. The matrix is first reduced to tridiagonal form, where a
factorisation takes linear time and the pivot signs are reliable without pivoting.
"""

from typing import NamedTuple, Self

import numpy as np

EPSILON = float(np.finfo(float).eps)
MAX_ITERATIONS = 200


class TridiagonalMatrix(NamedTuple):
    """A symmetric matrix with eigenvalues in [-1, 1], stored as its ``diagonal`` and off-diagonal (``beside``)."""

    diagonal: np.ndarray
    beside: np.ndarray

    @classmethod
    def reduce(cls, matrix: np.ndarray) -> tuple[Self, np.ndarray]:
        """Return tridiagonal T and orthogonal Q such that ``matrix = Q T Q^T``, using Householder reflections."""
        work, basis = matrix.copy(), np.eye(len(matrix))
        for k in range(1, len(matrix) - 1):
            reflector = work[k:, k - 1].copy()
            if (norm := np.linalg.norm(reflector)) < EPSILON**2:
                continue
            work[k, k - 1] = -np.copysign(norm, reflector[0])
            reflector[0] -= work[k, k - 1]
            reflector /= np.linalg.norm(reflector)
            product = work[k:, k:] @ reflector
            update = 2 * np.outer(
                reflector, product - (reflector @ product) * reflector
            )
            work[k:, k:] -= update + update.T
            basis[:, k:] -= 2 * np.outer(basis[:, k:] @ reflector, reflector)
        return cls(work.diagonal(), work.diagonal(-1)), basis

    def count_above(self, shift: float) -> int:
        """Count the eigenvalues above ``shift`` by counting positive pivots in the LDL^T factorisation."""
        pivot, n_positive = 1.0, 0
        for diag, off_diag in zip(
            (self.diagonal - shift).tolist(), [0.0, *self.beside.tolist()]
        ):
            pivot = diag - off_diag * off_diag / pivot
            pivot = pivot if abs(pivot) > EPSILON**4 else -(EPSILON**4)
            n_positive += pivot > 0
        return n_positive

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return (
            self.diagonal * vector
            + np.r_[self.beside * vector[1:], 0]
            + np.r_[0, self.beside * vector[:-1]]
        )

    def solve(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve ``(T - shift * I) x = rhs`` with partial pivoting.

        Near-zero pivots are replaced with ``EPSILON``, since only the direction of the solution matters.
        """
        diag = (self.diagonal - shift).tolist()
        off_diag = [*self.beside.tolist(), 0.0]
        rhs = rhs.tolist()
        row = (diag[0], off_diag[0], 0.0, rhs[0])
        upper_rows = []
        for next_row in zip(off_diag, diag[1:], off_diag[1:], rhs[1:]):
            upper, lower = (
                (row, next_row) if abs(row[0]) >= abs(next_row[0]) else (next_row, row)
            )
            factor = lower[0] / upper[0] if upper[0] else 0.0
            upper_rows.append(upper)
            row = (
                lower[1] - factor * upper[1],
                lower[2] - factor * upper[2],
                0.0,
                lower[3] - factor * upper[3],
            )
        solution = [0.0, 0.0]
        for pivot, superdiag1, superdiag2, value in reversed([*upper_rows, row]):
            numerator = value - superdiag1 * solution[-1] - superdiag2 * solution[-2]
            solution.append(numerator / (pivot if abs(pivot) > EPSILON else EPSILON))
        return np.array(solution[:1:-1])


def leading_eigenpairs(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` leading eigenvalues in descending order, and their orthonormal eigenvectors as rows.

    Numerically zero eigenvalues are omitted. Repeated eigenvalues get an arbitrary orthonormal basis of their
    eigenspace. Signs are chosen so that each eigenvector's largest-magnitude entry is positive.
    """
    dim, scale = len(covariance), covariance.trace()
    if not scale > 0:
        return np.zeros(0), np.zeros((0, dim))
    matrix, basis = TridiagonalMatrix.reduce(covariance / scale)
    values, vectors = [], np.zeros((0, dim))
    for _ in range(min(k, matrix.count_above(64 * dim * EPSILON))):
        value, vector = _next_eigenpair(matrix, vectors)
        values = [*values, value]
        vectors = np.vstack([vectors, vector])
    vectors = vectors @ basis.T
    signs = np.sign(
        np.take_along_axis(
            vectors, np.abs(vectors).argmax(axis=1, keepdims=True), axis=1
        )
    )
    return scale * np.minimum.accumulate(values), signs * vectors


def _next_eigenpair(
    matrix: TridiagonalMatrix, prev_vectors: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the next largest eigenvalue and its eigenvector, given the eigenvectors already computed."""
    rank = len(prev_vectors) + 1
    dim = len(matrix.diagonal)

    def bisect(low: float, high: float) -> tuple[float, float]:
        mid = (low + high) / 2
        return (mid, high) if matrix.count_above(mid) >= rank else (low, mid)

    low, high = 0.0, 2.0
    while (
        matrix.count_above(low) - matrix.count_above(high) > 1 and high - low > EPSILON
    ):
        low, high = bisect(low, high)

    vector = np.random.default_rng(rank).normal(size=dim)
    shift = (low + high) / 2
    for iteration in range(1, MAX_ITERATIONS):
        vector = matrix.solve(shift, vector)
        for _ in range(2):
            vector -= prev_vectors.T @ (prev_vectors @ vector)
            vector /= np.linalg.norm(vector)
        product = matrix.times(vector)
        value = float(vector @ product)
        tolerance = iteration * np.sqrt(dim) * EPSILON
        rank_matches = (
            matrix.count_above(value + 4 * tolerance)
            < rank
            <= matrix.count_above(value - 4 * tolerance)
        )
        if rank_matches and np.linalg.norm(product - value * vector) <= tolerance:
            return value, vector
        # A Rayleigh quotient outside the bracket is converging to another eigenvalue, so fall back to the midpoint.
        low, high = bisect(low, high)
        shift = value if low < value < high else (low + high) / 2
    raise ArithmeticError(f"eigenvalue {rank} could not be certified")
