"""Singular values and right singular vectors of a square matrix of bounded size.

Householder reflections reduce the matrix to bidiagonal form. The differential qd algorithm with
shifts (dqds; Fernando and Parlett, 1994) computes its singular values to high relative accuracy, and
a twisted factorisation per value gives the matching vector (Dhillon and Parlett, 2004). The Gram
matrix is never formed, as that would lose half the significant digits of the small singular values.
"""

import math
from dataclasses import dataclass

import numpy as np

EPSILON = float(np.finfo(float).eps)

# Twisted factorisations do not give independent vectors for squared singular values whose relative
# gap is below CLUSTER_GAP. These clusters use CLUSTER_ITERATIONS steps of inverse iteration instead.
CLUSTER_GAP = 1e-10
CLUSTER_ITERATIONS = 4

# Multipliers for the Laguerre shift, tried in order in case rounding error made it too large.
SHIFT_BACKOFF_FACTORS = (1 - 1e-13, 1 - 1e-6, 0.5, 0.0)


@dataclass(frozen=True)
class Bidiagonal:
    """Upper bidiagonal form of a matrix divided by ``scale``, with its right Householder vectors."""

    diagonal: np.ndarray
    above: np.ndarray
    mirrors: list[np.ndarray]
    scale: float

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Bidiagonal":
        """Bidiagonalise a square matrix with alternating left and right Householder reflections."""
        scale = float(np.abs(matrix).max()) or 1.0
        work, right_reflectors = matrix / scale, []
        for step in range(len(work) - 1):
            submatrix = work[step:, step:]
            left_reflector = _householder_vector(submatrix[:, 0])
            submatrix -= np.outer(left_reflector, left_reflector @ submatrix)
            submatrix = work[step:, step + 1 :]
            right_reflectors.append(_householder_vector(submatrix[0]))
            submatrix -= np.outer(
                submatrix @ right_reflectors[-1], right_reflectors[-1]
            )
        return cls(
            np.diag(work).copy(), np.diag(work, 1).copy(), right_reflectors, scale
        )

    def singular_values(self) -> np.ndarray:
        """Return all singular values in descending order."""
        eigenvalues = _dqds(
            np.square(self.diagonal).tolist(), np.square(self.above).tolist()
        )
        return self.scale * np.sqrt(sorted(eigenvalues, reverse=True))

    def right_vectors(self, values: np.ndarray) -> np.ndarray:
        """Return orthonormal columns for the leading singular ``values``, which must be positive."""
        eigenvalues = np.square(values / self.scale)
        vectors = _TwistedFactorisation(self, eigenvalues).eigenvectors()
        boundaries = (
            np.flatnonzero(eigenvalues[1:] < eigenvalues[:-1] * (1 - CLUSTER_GAP)) + 1
        )
        for cluster in np.split(np.arange(len(eigenvalues)), boundaries):
            if len(cluster) > 1:
                vectors[:, cluster] = self._cluster_vectors(eigenvalues[cluster])
        vectors = np.linalg.qr(vectors).Q
        for reflector in reversed(self.mirrors):
            submatrix = vectors[-len(reflector) :]
            submatrix -= np.outer(reflector, reflector @ submatrix)
        return vectors

    def _cluster_vectors(self, eigenvalues: np.ndarray) -> np.ndarray:
        # Perturb the shifts: an exact eigenvalue would make its vector dominate the others.
        factors = _TwistedFactorisation(self, eigenvalues * (1 + 64 * EPSILON))
        vectors = np.random.default_rng(0).standard_normal(
            (len(self.diagonal), len(eigenvalues))
        )
        for _ in range(CLUSTER_ITERATIONS):
            vectors = np.linalg.qr(factors.solve(vectors * eigenvalues)).Q
        return vectors


def _householder_vector(column: np.ndarray) -> np.ndarray:
    """Return ``v`` such that ``I - v v'`` reflects the column onto the first coordinate axis."""
    if not column[1:].any():
        return np.zeros(len(column))
    reflector = column / np.abs(column).max()
    reflector[0] += math.copysign(np.linalg.norm(reflector), reflector[0])
    return reflector * (math.sqrt(2) / np.linalg.norm(reflector))


def _dqds(q: list[float], e: list[float]) -> list[float]:
    """Compute squared singular values from the squared diagonal ``q`` and superdiagonal ``e``.

    Each transform subtracts a shift from all values in a block and moves the smallest towards the
    end. Blocks are split wherever an entry of ``e`` becomes negligible, until all have size one.
    """
    eigenvalues, pending = [], [(q, e, 0.0)]
    while pending:
        q, e, total_shift = pending.pop()
        if not e:
            eigenvalues.append(q[0] + total_shift)
        elif (min_e := min(e)) <= EPSILON**2 * total_shift:
            split = e.index(min_e)
            pending += [
                (q[: split + 1], e[:split], total_shift),
                (q[split + 1 :], e[split + 1 :], total_shift),
            ]
        else:
            shift = _laguerre_shift(q, e)
            for factor in SHIFT_BACKOFF_FACTORS:
                if transformed := _dqds_transform(q, e, shift * factor):
                    pending.append((*transformed, total_shift + shift * factor))
                    break
    return eigenvalues


def _dqds_transform(
    q: list[float], e: list[float], shift: float
) -> tuple[list, list] | None:
    """Apply one dqds transform, or return None if the shift exceeds the smallest eigenvalue."""
    new_q, new_e, pivot = [], [], q[0] - shift
    for e_i, q_next in zip(e, q[1:]):
        if pivot < 0:
            return None
        new_q_i = pivot + e_i
        new_q.append(new_q_i)
        new_e.append(q_next * (e_i / new_q_i))
        pivot = q_next * (pivot / new_q_i) - shift
    return None if pivot < 0 else ([*new_q, pivot], new_e)


def _laguerre_shift(q: list[float], e: list[float]) -> float:
    """Return a tight lower bound on the smallest eigenvalue, using traces of inverse powers."""
    if not min(q):
        return 0.0
    inv_trace = inv_sq_trace = col_norm_sq = cross_terms = 0.0
    for q_i, e_prev in zip(q, [0.0, *e]):
        cross_terms = e_prev / q_i * (cross_terms + col_norm_sq * col_norm_sq)
        col_norm_sq = (1 + e_prev * col_norm_sq) / q_i
        inv_trace += col_norm_sq
        inv_sq_trace += col_norm_sq * col_norm_sq + 2 * cross_terms
    if not math.isfinite(discriminant := len(q) * inv_sq_trace - inv_trace * inv_trace):
        return 0.0
    return len(q) / (inv_trace + math.sqrt((len(q) - 1) * max(discriminant, 0.0)))


class _TwistedFactorisation:
    """Factorises ``B'B - shift`` as ``N D N'`` for each shift. Arrays have one column per shift.

    The stationary qd transform eliminates from the top and the progressive one from the bottom.
    They meet at the *twist index*, the row with the smallest pivot, where the eigenvector is large.
    """

    def __init__(self, bidiagonal: Bidiagonal, shifts: np.ndarray):
        q = np.square(bidiagonal.diagonal)
        e = np.square(bidiagonal.above)
        forward_aux, forward_pivots = _eliminate(-shifts, q[:-1], e, shifts)
        backward_pass = _eliminate(q[-1] - shifts, e[::-1], q[-2::-1], shifts)
        backward_aux, backward_pivots = (rows[::-1] for rows in backward_pass)
        twist_pivots = forward_aux + backward_aux + shifts
        twist_offset = np.arange(len(q))[:, None] - np.abs(twist_pivots).argmin(axis=0)
        off_diagonal = (bidiagonal.diagonal[:-1] * bidiagonal.above)[:, None]

        self._twist = twist_offset == 0
        self._lower = np.where(
            twist_offset[:-1] < 0, off_diagonal / forward_pivots[:-1], 0
        )
        self._upper = np.where(
            twist_offset[1:] > 0, off_diagonal / backward_pivots[1:], 0
        )
        twist_pivots = np.where(
            np.abs(twist_pivots) < EPSILON * shifts, -EPSILON * shifts, twist_pivots
        )
        self._pivots = np.select(
            [twist_offset < 0, twist_offset > 0],
            [forward_pivots, backward_pivots],
            twist_pivots,
        )

    def eigenvectors(self) -> np.ndarray:
        """Return vectors that are 1 at the twist index and satisfy all other equations exactly."""
        return self._outwards(self._twist.astype(float))

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve each shift's system for the matching column of ``rhs``, which is overwritten."""
        for row in range(len(rhs) - 1):
            rhs[row + 1] -= self._lower[row] * rhs[row]
        for row in reversed(range(len(rhs) - 1)):
            rhs[row] -= self._upper[row] * rhs[row + 1]
        return self._outwards(rhs / self._pivots)

    def _outwards(self, rhs: np.ndarray) -> np.ndarray:
        for row in reversed(range(len(rhs) - 1)):
            rhs[row] -= self._lower[row] * rhs[row + 1]
        for row in range(len(rhs) - 1):
            rhs[row + 1] -= self._upper[row] * rhs[row]
        return rhs


def _eliminate(
    initial: np.ndarray,
    addends: np.ndarray,
    multipliers: np.ndarray,
    shifts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's auxiliary value and pivot for one direction of a twisted factorisation.

    Near-zero pivots are replaced with ``-EPSILON * shift``, a rounding-level perturbation.
    """
    aux = [initial]
    pivots = []
    min_pivot = EPSILON * shifts
    for addend, multiplier in zip(addends, multipliers):
        is_near_zero = np.abs(addend + aux[-1]) < min_pivot
        pivots.append(np.where(is_near_zero, -min_pivot, addend + aux[-1]))
        adjusted_aux = np.where(is_near_zero, -min_pivot - addend, aux[-1])
        aux.append(multiplier * (adjusted_aux / pivots[-1]) - shifts)
    return np.array(aux), np.array([*pivots, np.ones(len(shifts))])
