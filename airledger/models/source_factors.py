"""Estimate source-like factors by non-negative matrix factorisation (NMF), in two passes over the samples.

A sample's fit depends only on its pollutant composition and its magnitude. Spark therefore aggregates
samples by composition on a fixed-size grid, and the small weight matrix is fitted to those aggregates.
Each sample's factor strengths are then solved exactly by non-negative least squares (NNLS), as column expressions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of bins for each pollutant's share. Four pollutants give fewer than 20,000 cells.
_GRID_SIZE = 40
_ALS_ITERATIONS = 60


def _subset_solvers(basis: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the least-squares solver matrix (pseudoinverse) for each non-empty subset of the rows of ``basis``."""
    for subset in product((0, 1), repeat=len(basis)):
        if any(subset):
            mask = np.array(subset)
            yield np.linalg.pinv(basis * mask[:, None], rcond=1e-9) * mask


def _solve_nnls(targets: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return the non-negative coefficients of the rows of ``basis`` that best approximate each row of ``targets``."""
    best_coefs = np.zeros((len(targets), len(basis)))
    max_explained = np.zeros(len(targets))
    dot_products = targets @ basis.T
    for solver in _subset_solvers(basis):
        coefs = targets @ solver
        explained = np.einsum("ij,ij->i", coefs, dot_products)
        is_better = (explained > max_explained) & (coefs >= 0).all(axis=1)
        best_coefs[is_better], max_explained[is_better] = (
            coefs[is_better],
            explained[is_better],
        )
    return best_coefs


def _starts(points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield candidate initial weights for ALS.

    These are combinations of the edges where the unconstrained best-fit hyperplane meets the boundary
    of the non-negative orthant, followed by combinations of the coordinate axes.
    """
    axes = np.eye(points.shape[1])
    normal = np.linalg.eigh(points.T @ points)[1][:, 0]
    axis_pairs = product(np.flatnonzero(normal > 0), np.flatnonzero(normal <= 0))
    edges = [
        normal[pos] * axes[neg] - normal[neg] * axes[pos] for pos, neg in axis_pairs
    ]
    for directions in (edges, axes):
        yield from map(np.array, combinations(directions, len(axes) - 1))


def _run_als(points: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Run alternating least squares (ALS) from ``weights`` and return the squared error and fitted weights."""
    error = np.inf
    for _ in range(_ALS_ITERATIONS):
        strengths = _solve_nnls(points, weights)
        prev_error = error
        error = np.square(points - strengths @ weights).sum()
        if error >= prev_error * (1 - 1e-4):
            break
        q, r = np.linalg.qr(strengths)
        weights = _solve_nnls(points.T @ q, r.T).T
        weights /= np.maximum(weights.sum(axis=1, keepdims=True), 1e-300)
    return error, weights


def _dot_product_sql(columns: Sequence[str], coefficients: np.ndarray) -> str:
    return " + ".join(
        f"`{name}` * {value:.17e}"
        for name, value in zip(columns, coefficients, strict=True)
    )


@dataclass(frozen=True)
class SourceFactors:
    """A fitted NMF model: one row of ``weights`` per factor, in multiples of the parameter means in ``scales``."""

    parameters: Sequence[str]
    scales: np.ndarray
    weights: np.ndarray

    def _strengths(self) -> Column:
        """Build the NNLS expression, which picks the best-fitting factor subset with no negative strength."""
        dot_products = [
            _dot_product_sql(self.parameters, row / self.scales) for row in self.weights
        ]
        candidates = []
        for solver in _subset_solvers(self.weights):
            coefs = [
                _dot_product_sql(self.parameters, column / self.scales)
                for column in solver.T
            ]
            explained = " + ".join(
                f"({coef}) * ({dot})"
                for coef, dot in zip(coefs, dot_products, strict=True)
            )
            fields = ", ".join(f"{coef} AS s{i}" for i, coef in enumerate(coefs))
            candidates.append(
                f"if(least(0, {', '.join(coefs)}) = 0, struct({explained} AS explained, {fields}), null)"
            )
        return F.expr(f"array_max(array({', '.join(candidates)}))")

    def split(self, samples_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per sample and ``parameter``, with the ``observed`` value and factor contributions ``part_N``."""
        # The generator stops the optimizer from inlining the NNLS expression into every contribution column.
        solved_df = samples_df.withColumn(
            "_best", F.explode(F.array(self._strengths()))
        )
        structs = []
        for name, weights in zip(
            self.parameters, (self.weights * self.scales).T.tolist(), strict=True
        ):
            contributions = [
                F.abs(F.zeroifnull(f"_best.s{i}") * w).alias(f"part_{i + 1}")
                for i, w in enumerate(weights)
            ]
            structs.append(
                F.struct(
                    F.lit(name).alias("parameter"),
                    F.col(name).alias("observed"),
                    *contributions,
                )
            )
        return solved_df.select(*keys, F.inline(F.array(*structs)))


def fit(samples_df: DataFrame, parameters: Sequence[str]) -> SourceFactors:
    """Fit ``len(parameters) - 1`` factors. The ``parameters`` columns must be non-null and non-negative."""
    scales = np.array(
        [mean or 1.0 for mean in samples_df.agg(*map(F.avg, parameters)).first()]
    )
    scaled_cols = [
        F.col(name) / scale
        for name, scale in zip(parameters, scales.tolist(), strict=True)
    ]
    magnitude = sum(scaled_cols)
    grouped = samples_df.filter(magnitude > 0).groupBy(
        *[F.floor(_GRID_SIZE * value / magnitude) for value in scaled_cols[1:]]
    )
    # Reduce each cell to one point with its samples' weighted mean composition and total squared magnitude.
    cells_df = grouped.agg(
        *[
            F.try_divide(F.sum(magnitude * value), F.sqrt(F.sum(magnitude * magnitude)))
            for value in scaled_cols
        ]
    )
    points = np.nan_to_num(
        np.array(sorted(cells_df.collect()), float).reshape(
            -1, 2 * len(scaled_cols) - 1
        )
    )
    points = np.vstack(
        [points[:, -len(scaled_cols) :], np.zeros((len(scaled_cols), len(scaled_cols)))]
    )
    _, weights = min(
        (_run_als(points, initial_weights) for initial_weights in _starts(points)),
        key=lambda result: result[0],
    )
    return SourceFactors(parameters, scales, weights)
