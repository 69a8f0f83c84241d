"""Batched training of soft-margin classifiers in a few shared passes over a table.

Each model minimises half its squared weight norm plus a cost times the total hinge loss; the first weight is an
unpenalised intercept. The hinge is smoothed to ``smoothing * log(1 + exp(violation / smoothing))`` so that the solvers
can use curvature. Unlike ``LinearSVC``, this shares passes between models and tracks each model's optimality gap.
"""

import logging
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np

from tallyloom.parallel.passes import CachedBlocks

log = logging.getLogger(__name__)

TOLERANCE = 0.002
MAX_NEWTON_STEPS = 200
HESSIAN_ENTRIES_PER_PASS = 1 << 22
BACKTRACK_FACTOR = 0.3
SMOOTHING_DECAY = 0.5

INITIAL_SMOOTHING = 0.25
LBFGS_TOLERANCE = 1e-4
MIN_STABLE_PASSES = 3
MAX_LBFGS_PASSES = 2_000
LBFGS_HISTORY_SIZE = 12

Problems = Callable[..., Iterable[tuple[np.ndarray, np.ndarray]]]
"""Maps a block to (design matrix, targets) pairs. The design matrix's first column is all ones. The targets have one
row per model, with +1, -1, or 0 for a sample excluded from that model. Models are indexed consecutively across pairs."""


class FitResult(NamedTuple):
    """One row of weights and a convergence flag per model."""

    weights: np.ndarray
    converged: np.ndarray

    def reported(self) -> Self:
        """Log a warning unless all models converged."""
        if not self.converged.all():
            log.warning(
                "%d of %d classifiers did not converge",
                (~self.converged).sum(),
                len(self.converged),
            )
        return self


class _NewtonSums(NamedTuple):
    """One model's aggregates from a Newton pass. ``drift`` is the gradient's sensitivity to the smoothing parameter."""

    soft_loss: float
    loss: float
    duality_gap: float
    gradient: np.ndarray
    drift: np.ndarray
    curvature: np.ndarray


@dataclass
class _NewtonState:
    """Newton solver state for one model. The next pass evaluates ``weights + step``."""

    weights: np.ndarray
    step: np.ndarray | float = 0.0
    softness: float = 1.0
    value: float = np.inf
    done: bool = False

    def advance(self, sums: _NewtonSums) -> None:
        """Accept the trial step and compute the next one, or backtrack. ``sums`` must already be scaled by the cost."""
        trial = self.weights + self.step
        penalised = np.arange(len(trial)) > 0
        penalty = np.square(trial[1:]).sum() / 2
        if not penalty + sums.soft_loss <= self.value:
            self.step = BACKTRACK_FACTOR * self.step
            return
        self.weights, self.value = trial, penalty + sums.soft_loss
        gradient = sums.gradient + penalised * trial
        hessian = sums.curvature + np.diag(penalised + 1e-9)
        self.step, tangent = np.linalg.solve(
            hessian, np.stack([-gradient, sums.drift], axis=1)
        ).T

        # The duality gap measures the smoothing error; this estimates the suboptimality of the smoothed problem.
        expected_decrease = -gradient @ self.step / 2
        self.done = sums.duality_gap + expected_decrease <= TOLERANCE * (
            penalty + sums.loss
        )
        if expected_decrease < sums.duality_gap and not self.done:
            self.step = self.step + tangent * (1 - SMOOTHING_DECAY)
            self.softness *= SMOOTHING_DECAY


def fit_newton(
    blocks: CachedBlocks, problems: Problems, costs: np.ndarray, n_weights: int
) -> FitResult:
    """Fit a few models, each to a relative error of about ``TOLERANCE`` in its unsmoothed objective.

    Newton steps track the optimum as the smoothing is repeatedly halved. Each pass aggregates a square Hessian of size
    ``n_weights`` per model. Convergence takes about ten passes, or a few dozen with a high cost parameter.
    Warm-starting from a sample's optimum increases the number of passes.
    """
    models = [_NewtonState(np.zeros(n_weights)) for _ in costs]
    batch_size = max(1, HESSIAN_ENTRIES_PER_PASS // n_weights**2)
    for _ in range(MAX_NEWTON_STEPS * (len(models) // batch_size + 1)):
        active = [
            (index, model) for index, model in enumerate(models) if not model.done
        ][:batch_size]
        if not active:
            break
        trials = [
            (index, model.weights + model.step, model.softness)
            for index, model in active
        ]
        for (index, model), sums in zip(
            active, blocks.fold(partial(_newton_sums, problems, trials))
        ):
            model.advance(_NewtonSums(*(costs[index] * total for total in sums)))
    weights = np.array([model.weights for model in models]).reshape(
        len(models), n_weights
    )
    return FitResult(
        weights, np.array([model.done for model in models], bool)
    ).reported()


class LbfgsOptimizer:
    """Batched L-BFGS solver for hundreds of models.

    Each pass aggregates just one vector per model, and only for models that are still ``running``. As in
    ``fit_newton``, a model's smoothing is halved until its relative duality gap is within ``max_gaps``. The model has
    converged once both the relative change in its objective and the next step's expected relative decrease stay within
    ``tolerance`` for ``MIN_STABLE_PASSES`` further consecutive steps. ``spreads`` holds the mean squares of the design
    matrix's uncorrelated columns.
    """

    def __init__(
        self,
        costs: np.ndarray,
        spreads: np.ndarray,
        max_gaps: np.ndarray,
        tolerance: float = LBFGS_TOLERANCE,
    ):
        self._costs = costs
        self._spreads = spreads
        self._max_gaps = max_gaps
        self._tolerance = tolerance
        self._weights, self._gradient, self._step = np.zeros(
            (3, len(costs), len(spreads))
        )
        self._value = np.full(len(costs), np.inf)
        self._calm = np.zeros(len(costs), int)
        self._softness = np.full(len(costs), INITIAL_SMOOTHING)
        self._history = deque(maxlen=LBFGS_HISTORY_SIZE)

    @property
    def running(self) -> np.ndarray:
        """The indices of the models that have not converged."""
        return np.flatnonzero(self._calm < MIN_STABLE_PASSES)

    @property
    def trial(self) -> np.ndarray:
        """The weights to evaluate in the next pass for each running model."""
        return (self._weights + self._step)[self.running]

    @property
    def softness(self) -> np.ndarray:
        """The smoothing parameter to use in the next pass for each running model."""
        return self._softness[self.running]

    def advance(
        self,
        loss: np.ndarray,
        loss_gradient: np.ndarray,
        curvature: np.ndarray,
        gap: np.ndarray,
    ) -> None:
        """Accept each step or backtrack, given the trial's total loss, gradient, second derivative and duality gap."""
        active = self.running
        trial = self.trial
        penalised = np.arange(len(self._spreads)) > 0
        trial_objective = (
            np.square(trial[:, 1:]).sum(axis=1) / 2 + self._costs[active] * loss
        )
        gradient = penalised * trial + self._costs[active, None] * loss_gradient
        decrease = self._value[active] - trial_objective
        improved = decrease >= 0

        accepted, (step, grad_diff) = active[improved], np.zeros(
            (2, *self._weights.shape)
        )
        step[accepted], grad_diff[accepted] = (
            self._step[accepted],
            gradient[improved] - self._gradient[accepted],
        )
        self._history.append((step, grad_diff))
        self._weights[accepted], self._gradient[accepted] = (
            trial[improved],
            gradient[improved],
        )
        self._value[accepted] = trial_objective[improved]

        hessian_diag = (
            penalised
            + 1e-6
            + np.outer(self._costs[accepted] * curvature[improved], self._spreads)
        )
        history = [
            (step[accepted], grad_diff[accepted]) for step, grad_diff in self._history
        ]
        self._step[active] *= BACKTRACK_FACTOR
        self._step[accepted] = _lbfgs_two_loop(
            gradient[improved], hessian_diag, history
        )
        # At the optimum, rounding error alone can reject every step, so rejected steps can also count as stable.
        expected_decrease = -np.einsum(
            "ij,ij->i", self._gradient[active], self._step[active]
        )
        objective = (self._value + self._costs)[active]
        is_stable = (
            np.maximum(np.abs(decrease), expected_decrease)
            <= self._tolerance * objective
        )
        self._calm[active] = (self._calm[active] + 1) * is_stable

        oversmoothed = active[
            improved
            & is_stable
            & (self._costs[active] * gap > self._max_gaps[active] * objective)
        ]
        self._softness[oversmoothed] *= SMOOTHING_DECAY
        (
            self._value[oversmoothed],
            self._step[oversmoothed],
            self._calm[oversmoothed],
        ) = (np.inf, 0, 0)

    def result(self) -> FitResult:
        """Return the best weights found so far."""
        return FitResult(self._weights, self._calm >= MIN_STABLE_PASSES).reported()


def smoothed_hinge(
    margins: np.ndarray, targets: np.ndarray, smoothing: float
) -> tuple[np.ndarray, ...]:
    """Return each row's margin violation and its smoothed hinge loss with first and second derivatives."""
    mask = np.abs(targets)
    violation = 1 - targets * margins
    exp_term = np.exp(-np.minimum(np.abs(violation) / smoothing, 40))
    sigmoid = exp_term / (1 + exp_term)
    loss = np.maximum(violation, 0) + smoothing * np.log(1 + exp_term)
    slope = np.abs((violation > 0) - sigmoid)
    return (
        violation,
        mask * loss,
        mask * slope,
        mask * sigmoid * (1 - sigmoid) / smoothing,
    )


def _newton_sums(
    problems: Problems, trials: Sequence[tuple], *block: np.ndarray
) -> list[tuple]:
    """Compute the ``_NewtonSums`` fields over one block for each (model index, weights, smoothing) trial."""
    by_model = [
        (design, targets)
        for design, target_matrix in problems(*block)
        for targets in target_matrix
    ]
    sums = []
    for index, weights, smoothing in trials:
        design, targets = by_model[index]
        violation, smoothed_loss, slope, curvature = smoothed_hinge(
            design @ weights, targets, smoothing
        )
        loss = np.abs(targets) @ np.maximum(violation, 0)
        gradient, sensitivity = (
            np.stack([-targets * slope, targets * curvature * violation]) @ design
        )
        # Skip rows far from the margin: they barely contribute to the Hessian, which is by far the most expensive sum.
        near_margin = curvature > 1e-9 * curvature.max()
        scaled = design[near_margin] * np.sqrt(curvature[near_margin, None])
        sums.append(
            (
                smoothed_loss.sum(),
                loss,
                loss - slope @ violation,
                gradient,
                sensitivity,
                scaled.T @ scaled,
            )
        )
    return sums


def _lbfgs_two_loop(
    gradient: np.ndarray, hessian_diag: np.ndarray, history: Sequence[tuple]
) -> np.ndarray:
    """Compute search directions with the L-BFGS two-loop recursion (Nocedal 1980), one model per row."""

    def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", a, b)[:, None]

    def safe_divide(
        numerator: np.ndarray, denominator: np.ndarray, fallback: float = 0
    ) -> np.ndarray:
        return np.divide(
            numerator,
            denominator,
            out=np.full_like(numerator, fallback),
            where=denominator > 0,
        )

    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(safe_divide(dot(step, direction), dot(step, grad_diff)))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    curvature = dot(step, grad_diff)
    direction *= (
        safe_divide(
            curvature,
            np.sign(curvature) * dot(grad_diff, grad_diff / hessian_diag),
            BACKTRACK_FACTOR,
        )
        / hessian_diag
    )
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - safe_divide(dot(grad_diff, direction), dot(step, grad_diff))
        ) * step
    return direction
