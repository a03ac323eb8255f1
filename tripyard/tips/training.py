"""Fit a linear model from the moments of its training data.

The loss is ``mse / 2 + l1 * sum(|w|) + l2 / 2 * sum(w^2)``. Numeric features are standardized
and indicators are left unscaled. The intercept is not penalized.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tripyard.operators.frames import create_literal_df
from tripyard.tips.features import INTERCEPT, TIP_MODEL_SPEC, ModelSpec
from tripyard.tips.model import TERMS_SCHEMA, LinearModel
from tripyard.tips.moments import Moments, Term, gathered_moments

# Convergence tolerances, relative to the label's standard deviation: one for the change between
# in-memory steps, and one for the change between Spark jobs over the covariance tail.
_STEP_TOLERANCE = 1e-11
_JOB_TOLERANCE = 1e-7
_MAX_ITERATIONS = 1_000_000


class ConvergenceError(ArithmeticError):
    """Raised when the solver fails to converge."""


@dataclass(frozen=True)
class FitResult:
    """The fitted intercept and one weight for each term in ``moments``."""

    moments: Moments
    weights: np.ndarray
    intercept: float

    @property
    def mse(self) -> float | None:
        """The mean squared error on the training data, or None if it is empty."""
        return self.moments.mse(self.weights, self.intercept)

    def loss(self, l1: float, l2: float) -> float:
        """Return the regularized loss."""
        penalty = l1 * np.abs(self.weights).sum() + l2 / 2 * self.weights @ self.weights
        return float((self.mse or 0.0) / 2 + penalty)

    def weight_by_term(self) -> dict[Term, float]:
        """Return the weights keyed by term, starting with the intercept."""
        term_weights = zip(self.moments.terms, self.weights.tolist(), strict=True)
        return {Term(INTERCEPT, ""): self.intercept, **dict(term_weights)}

    def to_model(self, spark: SparkSession) -> LinearModel:
        """Build a model for raw features by converting the weights back to the original scale."""
        moments, intercept, rows = self.moments, self.intercept, []
        for term, weight, mean in zip(
            moments.terms, self.weights, moments.means, strict=True
        ):
            if scale := moments.scales.get(term.feature):
                raw_weight = weight / scale.stddev if scale.stddev else 0.0
                intercept -= raw_weight * scale.mean
                spread_stats = scale.stddev, scale.least, scale.greatest
                rows.append(
                    (*term, raw_weight, scale.mean, scale.value_count, *spread_stats)
                )
            else:
                rows.append(
                    (*term, weight, mean, round(mean * moments.row_count), *[None] * 3)
                )
        if not moments.row_count:
            # Even with no training rows, the terms must list the categorical features.
            rows += [
                (name, None, 0.0, 0.0, 0, *[None] * 3)
                for name in moments.design.categories
            ]
        rows.append((INTERCEPT, "", intercept, 1.0, moments.row_count, *[None] * 3))
        rows_with_label = [(*row, moments.design.label) for row in rows]
        return LinearModel(
            create_literal_df(spark, rows_with_label, TERMS_SCHEMA), moments.design
        )


def train(
    rows: DataFrame,
    l1: float = 0.0,
    l2: float = 0.0,
    design: ModelSpec = TIP_MODEL_SPEC,
) -> LinearModel:
    """Train a linear model on labelled rows. Preprocessing is fitted on these rows only."""
    with gathered_moments(rows, design) as moments:
        return fit_elastic_net(moments, [(l1, l2)])[0].to_model(rows.sparkSession)


def fit_elastic_net(
    moments: Moments, penalties: Sequence[tuple[float, float]]
) -> list[FitResult]:
    """Minimize the loss for each ``(l1, l2)`` pair. Weights eliminated by L1 are exactly 0.

    Uses majorization-minimization. The covariance tail (the part not collected to the driver) is
    bounded above by the diagonal matrix of its row sums. Substituting that matrix gives an upper
    bound that equals the loss at the current weights and can be minimized in memory. This repeats
    until convergence, with one tail multiplication per iteration shared by all penalty pairs.
    Without a tail, the bound is exact from the first iteration.
    """
    if any(penalty < 0 for pair in penalties for penalty in pair):
        raise ValueError(f"penalties cannot be negative: {penalties}")
    tail_row_sums = moments.tail_times(np.ones((1, len(moments.terms))))[0]
    states = [
        _FistaState(np.zeros(len(tail_row_sums)), tail_row_sums) for _ in penalties
    ]
    for _ in _bounded_iterations():
        tail_products = moments.tail_times(np.array([state.ahead for state in states]))
        squared_changes = []
        for state, tail_product, (l1, l2) in zip(
            states, tail_products, penalties, strict=True
        ):
            target = (
                moments.label_covariances + tail_row_sums * state.ahead - tail_product
            )
            minimizer = _minimize_upper_bound(
                moments, tail_row_sums + l2, target, l1, state.ahead
            )
            squared_changes.append(state.move(minimizer))
        if _has_converged(max(squared_changes), _JOB_TOLERANCE, moments):
            return [
                FitResult(moments, s.weights, moments.best_intercept(s.weights))
                for s in states
            ]


def run_gradient_descent(
    moments: Moments, steps: int, rate: float
) -> Iterator[FitResult]:
    """Run full-batch gradient descent, yielding the initial all-zero fit, then one per step."""
    weights = np.zeros(len(moments.terms))
    intercept = 0.0
    for _ in range(steps + 1):
        yield FitResult(moments, weights, intercept)
        mean_error = intercept - moments.best_intercept(weights)
        centered_gradient = (
            moments.covariances_times(weights) - moments.label_covariances
        )
        weights = weights - rate * (centered_gradient + mean_error * moments.means)
        intercept -= rate * mean_error


class _FistaState:
    """The current weights and the extrapolated point, ``ahead``, where the next step starts.

    Implements FISTA (Beck and Teboulle, 2009) with adaptive restart: momentum is reset whenever
    it points in an ascent direction.
    """

    def __init__(self, weights: np.ndarray, curvature: np.ndarray) -> None:
        self.weights = self.ahead = weights
        self._curvature, self._run = curvature, 0

    def move(self, new_weights: np.ndarray) -> float:
        """Update the weights and momentum, and return the curvature-weighted squared step norm."""
        step = new_weights - self.ahead
        delta = new_weights - self.weights
        self._run = 0 if step * self._curvature @ delta < 0 else self._run + 1
        self.weights, self.ahead = (
            new_weights,
            new_weights + self._run / (self._run + 3) * delta,
        )
        return step**2 @ self._curvature


def _bounded_iterations() -> Iterator[int]:
    yield from range(_MAX_ITERATIONS)
    raise ConvergenceError(f"the fit did not converge in {_MAX_ITERATIONS} iterations")


def _has_converged(squared_change: float, tolerance: float, moments: Moments) -> bool:
    if not np.isfinite(squared_change + moments.label_variance):
        raise ConvergenceError("some values are too large to be squared")
    return squared_change <= tolerance**2 * moments.label_variance


def _minimize_upper_bound(
    moments: Moments,
    diagonal: np.ndarray,
    target: np.ndarray,
    l1: float,
    start: np.ndarray,
) -> np.ndarray:
    """Minimize ``w @ A @ w / 2 - target @ w`` plus the L1 penalty.

    ``A`` is the collected part of the covariance matrix plus ``diag(diagonal)``.
    """

    def matvec(weights: np.ndarray) -> np.ndarray:
        return moments.collected_times(weights) + diagonal * weights

    # Preconditioning by each term's curvature lets rare zones converge as fast as common ones.
    term_curvature = np.where(moments.mean_squares > 0, moments.mean_squares, 1.0)
    if not l1:
        return _conjugate_gradient(
            moments, matvec, target, term_curvature + diagonal, start
        )
    # A row has one active term per feature, which bounds the curvature and avoids a line search.
    curvature = len(moments.design.features) * term_curvature + diagonal
    state = _FistaState(start, curvature)
    for _ in _bounded_iterations():
        candidate = state.ahead - (matvec(state.ahead) - target) / curvature
        squared_change = state.move(
            candidate - np.clip(candidate, -l1 / curvature, l1 / curvature)
        )
        if _has_converged(squared_change, _STEP_TOLERANCE, moments):
            return state.weights


def _conjugate_gradient(
    moments: Moments,
    matvec: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    preconditioner: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Solve the normal equations by preconditioned conjugate gradient (Hestenes and Stiefel, 1952).

    Without regularization the system is singular, because each feature's indicators sum to 1.
    This finds the solution whose weights average 0 over the rows, so an unseen category gets the
    average effect.
    """
    residual = target - matvec(weights)
    direction = residual / preconditioner
    residual_sq = residual @ direction
    for _ in _bounded_iterations():
        if _has_converged(residual_sq, _STEP_TOLERANCE, moments):
            return weights
        product = matvec(direction)
        if direction @ product <= np.finfo(float).eps * (direction**2 @ preconditioner):
            # Only rounding error remains, in a null-space direction that changes no prediction.
            return weights
        step_size = residual_sq / (direction @ product)
        weights = weights + step_size * direction
        residual = residual - step_size * product
        residual_sq, prev_residual_sq = (
            residual @ (residual / preconditioner),
            residual_sq,
        )
        direction = (
            residual / preconditioner + residual_sq / prev_residual_sq * direction
        )
