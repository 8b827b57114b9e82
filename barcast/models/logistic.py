"""Logistic regression using Newton's method, which needs only a few passes and no shuffle."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from barcast.models.examples import Examples, map_batches, get_solver_params

# Stop after a step whose predicted decrease is below this fraction of the objective.
# The remaining relative error is roughly the square of this value.
_CONVERGENCE_TOLERANCE = 1e-8
# Partitions that do not fit in memory are recomputed rather than spilled to disk.
_IN_MEMORY = StorageLevel(
    useDisk=False, useMemory=True, useOffHeap=False, deserialized=True
)


@dataclass(frozen=True)
class Subset:
    """Settings for a fit on the rows with ``bit`` set, using the standardized inputs at ``slots``."""

    estimator: LogisticRegression
    bit: int
    n_rows: int
    label_weights: tuple[float, float]
    slots: Sequence[int]
    means: Sequence[float]
    scales: Sequence[float]


class _SolverState:
    """Newton solver state for one fit.

    ``derivatives`` maps coefficients and a batch to the loss, gradient and Hessian for ``advance``.
    """

    def __init__(
        self,
        estimator: LogisticRegression,
        n_rows: int,
        width: int,
        derivatives: Callable,
    ):
        self.passes_left, reg_param, standardization = get_solver_params(
            estimator, "maxIter", "regParam", "standardization"
        )
        if standardization:
            raise ValueError(
                "this solver penalizes the inputs as they are; fit with solver=None"
            )
        self.derivatives = derivatives
        self.ridge = np.diag([0.0, *[reg_param * n_rows] * width])
        self.terms = np.zeros(width + 1)
        self.step = np.zeros(width + 1)
        self.best = math.inf

    @property
    def tried(self) -> np.ndarray:
        return self.terms + self.step

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        self.passes_left -= 1
        candidate, ridge = self.tried, self.ridge
        objective = loss + candidate @ ridge @ candidate / 2
        gradient = gradient + ridge @ candidate
        if objective > self.best:
            self.step /= 2
            return
        self.terms, self.best = candidate, objective
        self.step = -np.linalg.solve(hessian + ridge, gradient)
        if -gradient @ self.step <= _CONVERGENCE_TOLERANCE * objective:
            self.terms, self.passes_left = self.tried, 0


def fit_logistic(
    estimator: LogisticRegression, examples: Examples
) -> tuple[float, list[float]]:
    """Return the intercept and weights that minimize the L2-regularized weighted log loss."""
    derivatives = partial(_derivatives, examples.label_weights)
    solver = _SolverState(estimator, examples.n_rows, examples.width, derivatives)
    return _minimize(examples.rows.drop("lot"), [solver])[0]


def fit_subsets(
    df: DataFrame, subsets: Sequence[Subset]
) -> list[tuple[float, list[float]]]:
    """Fit each subset like ``fit_logistic``, sharing passes over (label, bitmask, inputs) rows."""
    solvers = []
    for subset in subsets:
        view = (subset.bit, subset.slots, subset.means, subset.scales)
        derivatives = partial(_subset_derivatives, view, subset.label_weights)
        solvers.append(
            _SolverState(
                subset.estimator, subset.n_rows, len(subset.slots), derivatives
            )
        )
    return _minimize(df, solvers)


def _minimize(
    df: DataFrame, solvers: Sequence[_SolverState]
) -> list[tuple[float, list[float]]]:
    batches = map_batches(df, lambda *columns: columns).persist(_IN_MEMORY)
    try:
        while active_solvers := [solver for solver in solvers if solver.passes_left]:
            derivative_fns = [
                partial(solver.derivatives, solver.tried) for solver in active_solvers
            ]
            batch_sums = batches.map(
                lambda batch, fns=derivative_fns: [fn(batch) for fn in fns]
            )
            sums = batch_sums.reduce(
                lambda a, b: [tuple(map(np.add, *pair)) for pair in zip(a, b)]
            )
            for solver, solver_sums in zip(active_solvers, sums):
                solver.advance(*solver_sums)
    finally:
        batches.unpersist()
    return [(float(solver.terms[0]), solver.terms[1:].tolist()) for solver in solvers]


def _subset_derivatives(
    view: tuple, label_weights: tuple[float, float], terms: np.ndarray, batch: tuple
) -> tuple[float, np.ndarray, np.ndarray]:
    (bit, slots, means, scales), (labels, bitmasks, inputs) = view, batch
    row_indices = (bitmasks >> bit & 1).nonzero()[0]
    values = inputs.take(row_indices, axis=0)[:, slots]
    values -= means
    values /= scales
    # Impute missing inputs with the mean, consistent with a single fit.
    values[np.isnan(values)] = 0
    return _derivatives(label_weights, terms, (labels.take(row_indices), values))


def _derivatives(
    label_weights: tuple[float, float],
    terms: np.ndarray,
    batch: tuple[np.ndarray, np.ndarray],
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute a batch's weighted log loss, gradient and Hessian."""
    labels, values = batch
    inputs = np.vstack([np.ones(len(labels)), values.T])
    weights = np.take(label_weights, labels)
    margins = terms @ inputs
    probabilities = 0.5 + 0.5 * np.tanh(margins / 2)
    loss = weights @ np.logaddexp(0, (1 - 2 * labels) * margins)
    hessian = (inputs * (weights * probabilities * (1 - probabilities))) @ inputs.T
    return loss, inputs @ (weights * (probabilities - labels)), hessian
