"""Box-constrained greedy coordinate descent, run by each task on its block of a kernel classifier's dual problem."""

import math

import numpy as np

from tallyloom.operators.neighbors.kernel_sums import BandedKernel

JOINT_STEPS = 3
BISECTION_STEPS = 16
WORKING_SET = 384
MIN_SWEEPS = 4
ROUNDS_PER_SWEEP = 10
STEPS_PER_ROUND = 64
# A model has converged once its best coordinate gain falls below this fraction of the initial best gain.
GAIN_TOLERANCE = 0.005


def solve_box_qp(
    kernel: BandedKernel,
    gradient: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    coupling: np.ndarray,
) -> np.ndarray:
    """Minimise ``gradient @ z + z @ kernel @ z / 2 + coupling * sum(z)**2 / 2`` within the bounds, one model per row.

    The kernel has a unit diagonal, and ``coupling`` is a column vector. A few conservative steps first update all
    coordinates jointly, which suffices for models with tight bounds or isolated samples. Each sweep then optimises a
    working set of the worst KKT violators, padded with the closest non-violators. Converged models are skipped.
    """
    step, active, row_sums = (
        np.zeros_like(gradient),
        np.arange(len(gradient)),
        kernel.times(np.ones_like(gradient[:1])),
    )

    def compute_residual() -> np.ndarray:
        z = step[active]
        return -(
            gradient[active]
            + kernel.times(z)
            + coupling[active] * z.sum(axis=1, keepdims=True)
        )

    step_tol = 1e-5 * np.minimum(high - low, 1)
    n_rows = gradient.shape[1]
    size = min(WORKING_SET, n_rows)
    gain_tol = GAIN_TOLERANCE * _best_gain(-gradient / (1 + coupling), low, high)
    for iteration in range(JOINT_STEPS):
        step += _joint_step(
            compute_residual() if iteration else -gradient,
            row_sums,
            low - step,
            high - step,
            coupling,
        )

    # Over-relaxation helps more as kernel overlap grows (Young's SOR factor, with overlap measured by the mean row sum).
    relaxation = 2 / (1 + math.sqrt(1 - (1 - 1 / float(row_sums.mean())) ** 2))
    for _ in range(max(MIN_SWEEPS, math.ceil(n_rows / size))):
        proposal = (
            compute_residual() / (1 + coupling[active]),
            low[active] - step[active],
            high[active] - step[active],
        )
        is_active = _best_gain(*proposal) > gain_tol[active]
        if not is_active.any():
            break
        active, newton_step, lower, upper = (
            arr[is_active] for arr in (active, *proposal)
        )
        priority = np.where(
            np.abs(newton_step.clip(lower, upper)) > step_tol[active],
            np.abs(newton_step),
            -np.abs(newton_step),
        )
        working_set = np.sort(
            np.where(lower < upper, -priority, np.inf).argpartition(size - 1, axis=1)[
                :, :size
            ],
            axis=1,
        )
        state = np.stack(
            [
                np.take_along_axis(arr, working_set, axis=1)
                for arr in (newton_step, lower, upper, step[active])
            ]
        )
        for _ in range(ROUNDS_PER_SWEEP):
            pending = np.flatnonzero(_best_gain(*state[:3]) > gain_tol[active])
            if not len(pending):
                break
            pending_state = state.take(pending, axis=1)
            state[:, pending] = _greedy_coordinate_descent(
                kernel.matrix,
                working_set[pending],
                coupling[active[pending]],
                relaxation,
                pending_state,
            )
        step[active[:, None], working_set] = state[3]
    return np.where(np.abs(step) > step_tol, step.clip(low, high), 0)


def _best_gain(
    newton_step: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Estimate the maximum gain from a single coordinate update for each model."""
    return (newton_step.clip(lower, upper) * newton_step).max(axis=1)


def _joint_step(
    residual: np.ndarray,
    row_sums: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    coupling: np.ndarray,
) -> np.ndarray:
    """Return the optimal step with the kernel replaced by a diagonal of its row sums, which overestimates curvature.

    The coordinates are then coupled only through a Lagrange multiplier on their sum, which is found by bisection.
    """
    hi = np.abs(residual).max(axis=1, keepdims=True)
    lo, unconstrained = -hi, residual / row_sums
    for _ in range(BISECTION_STEPS):
        multiplier = (lo + hi) / 2
        step = np.minimum(
            np.maximum(unconstrained - multiplier / row_sums, lower), upper
        )
        is_too_low = multiplier < coupling * step.sum(axis=1, keepdims=True)
        lo = np.where(is_too_low, multiplier, lo)
        hi = np.where(is_too_low, hi, multiplier)
    return step


def _greedy_coordinate_descent(
    kernel: np.ndarray,
    working_set: np.ndarray,
    coupling: np.ndarray,
    relaxation: float,
    state: np.ndarray,
) -> np.ndarray:
    """Repeatedly update the coordinate with the highest gain for each model."""
    newton_step, lower, upper, _ = state
    flat_newton_step, flat_lower, flat_upper, flat_step = state.reshape(4, -1)
    offsets = np.arange(0, newton_step.size, newton_step.shape[1])
    kernel_offsets = working_set.ravel() * len(kernel)
    for _ in range(STEPS_PER_ROUND):
        gains = np.minimum(np.maximum(newton_step, lower), upper)
        gains *= newton_step
        best = offsets + gains.argmax(axis=1)
        delta = np.minimum(
            np.maximum(relaxation * flat_newton_step[best], flat_lower[best]),
            flat_upper[best],
        )
        flat_lower[best] -= delta
        flat_upper[best] -= delta
        flat_step[best] += delta
        correction = kernel.take(working_set + kernel_offsets[best, None], mode="wrap")
        correction += coupling
        correction *= delta[:, None] / (1 + coupling)
        newton_step -= correction
    return state
