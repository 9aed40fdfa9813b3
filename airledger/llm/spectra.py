"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

Each update solves the secular equation after deflation (Bunch, Nielsen and Sorensen, 1978). Eigenvectors
are built from weights recomputed from the roots (Gu and Eisenstat, 1994), which keeps them orthogonal
even when the roots are tightly clustered.
"""

from dataclasses import dataclass

import numpy as np

_TOLERANCE = 8 * np.finfo(np.float64).eps
# Interpolation converges in about six iterations. This limit lets bisection alone reach the smallest possible root.
_MAX_ITERATIONS = 200


def _solve_secular_equation(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return ``poles[j] - root[i]`` for the roots of ``1 + sum(weights / (poles - root))``.

    ``poles`` must be strictly increasing. Root ``i`` lies above pole ``i``. All roots are solved together,
    each as an offset from its nearest pole, so that even the smallest gaps have full relative precision.
    """
    indices = np.arange(len(poles))
    widths = np.append(np.diff(poles), 2 * weights.sum())
    closer_to_upper = (
        1 + (weights / (poles - poles[:, None] - widths[:, None] / 2)).sum(axis=1) < 0
    )
    closer_to_upper[-1] = False
    shifted_poles = poles - poles[indices + closer_to_upper, None]
    signed_widths = np.where(closer_to_upper, -widths, widths)
    is_near_side = (indices <= indices[:, None]) != closer_to_upper[:, None]
    # ``fraction`` is each root's relative position in its interval, measured from the nearest pole.
    low = np.zeros(len(poles))
    fraction = np.full(len(poles), 0.5)
    high = np.ones(len(poles))
    for _ in range(_MAX_ITERATIONS):
        offset = fraction * signed_widths
        gaps = shifted_poles - offset[:, None]
        terms = weights / gaps
        residual = 1 + terms.sum(axis=1)
        converged = (
            np.abs(residual) <= _TOLERANCE * (1 + np.abs(terms).sum(axis=1))
        ) | (high - low <= _TOLERANCE * fraction)
        if converged.all():
            break
        low = np.where(residual * signed_widths < 0, fraction, low)
        high = np.where(residual * signed_widths > 0, fraction, high)
        # Rational interpolation: approximate each side by its closest pole, matching the current value and slope.
        slopes = terms / gaps
        near_weight = slopes.sum(axis=1, where=is_near_side) * offset**2
        far_weight = (
            slopes.sum(axis=1, where=~is_near_side) * (signed_widths - offset) ** 2
        )
        quadratic_coef = (
            residual + near_weight / offset - far_weight / (signed_widths - offset)
        ) * signed_widths
        linear_coef = quadratic_coef + near_weight + far_weight
        sqrt_discriminant = np.sqrt(
            np.maximum(linear_coef**2 - 4 * quadratic_coef * near_weight, 0)
        )
        estimate = np.where(
            linear_coef > 0, 2 * near_weight, linear_coef - sqrt_discriminant
        ) / np.where(
            linear_coef > 0, linear_coef + sqrt_discriminant, 2 * quadratic_coef
        )
        fraction = np.where(
            converged,
            fraction,
            np.where((low < estimate) & (estimate < high), estimate, (low + high) / 2),
        )
    return gaps


def _deflate(
    poles: np.ndarray, eigenvectors: np.ndarray, projections: np.ndarray
) -> np.ndarray:
    """Return the indices of the eigenpairs an update changes. Modifies ``eigenvectors`` and ``projections`` in place.

    ``projections`` is the update vector in the eigenbasis. Eigenpairs with a negligible projection are deflated.
    For repeated eigenvalues, a Householder reflection concentrates the whole projection on one eigenvector.
    """
    nonzero = np.flatnonzero(
        np.abs(projections) * np.linalg.norm(projections) > _TOLERANCE
    )
    cluster_bounds = np.flatnonzero(
        np.diff(poles[nonzero], prepend=-np.inf, append=np.inf) > _TOLERANCE
    )
    for i in np.flatnonzero(np.diff(cluster_bounds) > 1):
        cluster = nonzero[cluster_bounds[i] : cluster_bounds[i + 1]]
        reflector = projections[cluster]
        signed_norm = np.copysign(
            np.linalg.norm(projections[cluster]), projections[cluster[-1]]
        )
        reflector[-1] += signed_norm
        eigenvectors[:, cluster] -= np.outer(
            eigenvectors[:, cluster] @ reflector,
            reflector * (2 / (reflector @ reflector)),
        )
        projections[cluster[-1]] = -signed_norm
    return nonzero[cluster_bounds[1:] - 1]


def rank_one_update(
    eigenvalues: np.ndarray, eigenvectors: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues (ascending) and eigenvectors (as columns) after adding ``outer(update, update)``."""
    if not (squared_norm := update @ update):
        return eigenvalues, eigenvectors
    scale = max(eigenvalues[-1], squared_norm)
    eigenvalues = eigenvalues.copy()
    eigenvectors = eigenvectors.copy()
    projections = update @ eigenvectors / np.sqrt(scale)
    if len(active := _deflate(eigenvalues / scale, eigenvectors, projections)):
        poles = eigenvalues[active] / scale
        projections = projections[active]
        gaps = _solve_secular_equation(poles, projections**2)
        recomputed_projections = np.sqrt(
            np.prod(gaps / (poles - poles[:, None] - np.eye(len(poles))), axis=0)
        )
        rotation = np.copysign(recomputed_projections, projections) / gaps
        eigenvalues[active] -= gaps.diagonal() * scale
        eigenvectors[:, active] = eigenvectors[:, active] @ (
            rotation.T / np.linalg.norm(rotation, axis=1)
        )
    order = np.argsort(eigenvalues, kind="stable")
    return eigenvalues[order], eigenvectors[:, order]


@dataclass(frozen=True)
class Spectrum:
    """Summary of ``count`` rows: their ``mean`` and the eigenpairs of their centred scatter matrix."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, n_features: int) -> "Spectrum":
        """Return the spectrum of an empty dataset."""
        return cls(0, np.zeros(n_features), np.zeros(n_features), np.eye(n_features))

    def with_rows(self, rows: np.ndarray) -> "Spectrum":
        """Return a spectrum that includes ``rows``, applying each centred row as a rank-one update.

        With more rows than columns, the QR factor R is used instead: it has the same scatter matrix in fewer rows.
        """
        mean = rows.mean(axis=0)
        centred = rows - mean
        return self._absorb(
            len(rows),
            mean,
            np.linalg.qr(centred, "r") if len(rows) > len(mean) else centred,
        )

    def merged(self, other: "Spectrum") -> "Spectrum":
        """Return this spectrum merged with ``other``, applying each of its eigenpairs as a rank-one update."""
        if not self.count or not other.count:
            return other if other.count else self
        return self._absorb(
            other.count, other.mean, (other.vectors * np.sqrt(other.values)).T
        )

    def to_bytes(self) -> bytes:
        """Serialize the mean, eigenvalues and eigenvectors as little-endian doubles."""
        return np.vstack([self.mean, self.values, self.vectors]).astype("<f8").tobytes()

    @classmethod
    def from_bytes(cls, count: int, n_features: int, data: bytes) -> "Spectrum":
        """Deserialize the output of ``to_bytes``."""
        rows = np.frombuffer(data, "<f8").reshape(n_features + 2, n_features)
        return cls(count, rows[0], rows[1], rows[2:])

    def _absorb(self, count: int, mean: np.ndarray, updates: np.ndarray) -> "Spectrum":
        total_count = self.count + count
        mean_delta = mean - self.mean
        eigenpairs = (self.values, self.vectors)
        # The last update adds the between-group scatter of the two means about the combined mean.
        for update in (
            *updates,
            mean_delta * np.sqrt(self.count * count / total_count),
        ):
            eigenpairs = rank_one_update(*eigenpairs, update)
        return Spectrum(
            total_count, self.mean + mean_delta * (count / total_count), *eigenpairs
        )
