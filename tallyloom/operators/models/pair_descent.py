"""Task-local SMO solver for a working set. Dual weights are updated in pairs to preserve their sum.

A row's ``residual`` is its signed label minus its kernel row times all weights. Its ``slack`` is how far its weight can
increase and decrease within the box constraints.
"""

import math

import numpy as np

from tallyloom.functions.arrays import (
    group_indices_by_key,
    random_rotation,
    uniform_hash,
)
from tallyloom.operators.neighbors.exact import EXACT
from tallyloom.operators.neighbors.kernel_sums import (
    COMPACT_EXPONENT,
    iter_kernel_chunks,
)

BLOCK_ROWS = 1_024
BLOCKS_PER_SWEEP = 4
SWEEPS = 10
STEPS_PER_BURST = 128
OVERSHOOT = 1.5
# Stop optimising a working set or block once its duality gap falls to these fractions of the initial gap.
RESTING_GAP = 0.03
RESTING_BLOCK_GAP = 0.01
SLIGHT_VIOLATION = 0.01


def compute_slack(weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a (2, n) array of how far each weight can increase and decrease between 0 and its signed bound."""
    return np.array(
        [np.maximum(bounds, 0) - weights, weights - np.minimum(bounds, 0)], float
    )


def duality_gap(errors: np.ndarray, slack: np.ndarray) -> float:
    """Return these rows' contribution to the duality gap, assuming all weights sum to 0.

    ``errors`` is the residual minus the intercept.
    """
    return slack[0] @ np.maximum(errors, 0) + slack[1] @ np.maximum(-errors, 0)


def compute_priority(
    errors: np.ndarray, slack: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each weight should decrease rather than increase, and its log selection priority.

    Free weights (strictly within their bounds) rank first, since they respond to every other update. Bounded weights
    that satisfy the KKT conditions rank last.
    """
    can_increase, can_decrease = slack > 0
    decreases = can_decrease & (~can_increase | (errors < 0))
    violation = np.where(decreases, -errors, errors)
    return decreases, np.arcsinh(violation / SLIGHT_VIOLATION) + 2 * (
        violation > 0
    ) + 4 * (can_increase & can_decrease)


def solve_smo(
    points: np.ndarray,
    residual: np.ndarray,
    slack: np.ndarray,
    gamma: float,
    enough: float,
    seed: int,
) -> tuple[np.ndarray, float]:
    """Return a zero-sum weight update that lowers the dual objective, and the optimal intercept after applying it.

    ``enough`` is the absolute duality gap tolerance for stopping early. Each sweep first optimises high-priority rows
    from the whole working set, which transfers weight between regions. It then optimises blocks of neighbours in turn,
    since nearby rows need the largest opposing updates.
    """
    residual, new_slack = residual.astype(float), slack.copy()
    intercept, gap = _best_intercept(residual, new_slack)
    target_gap = max(RESTING_GAP * gap, enough)

    def sample_by_priority(
        size: int, greediness: float, sample_seed: int
    ) -> np.ndarray:
        decreases, priority = compute_priority(
            residual - _best_intercept(residual, new_slack)[0], new_slack
        )
        order = np.argsort(
            np.log(uniform_hash(np.arange(len(points)), sample_seed))
            - greediness * priority
        )
        return np.concatenate(
            [
                order[decreases[order] == direction][: size // 2]
                for direction in (False, True)
            ]
        )

    def optimize_block(block: np.ndarray) -> None:
        kernel = np.vstack(
            [
                chunk
                for _, chunk in iter_kernel_chunks(
                    points[block], points[block], gamma, np.float32
                )
            ]
        )
        block_slack = _update_pairs(
            kernel, np.float32(residual[block]), new_slack[:, block]
        )
        step, new_slack[:, block] = (
            np.float32(block_slack[1] - new_slack[1, block]),
            block_slack,
        )
        updated = points[block[step != 0]]
        step = step[step != 0]
        # Process outliers separately so that the rest of the block can still use single precision.
        is_outlier = (
            gamma * np.square(updated - np.median(points[block], axis=0)).sum(axis=1)
            > COMPACT_EXPONENT / 2
        )
        for group in group_indices_by_key(is_outlier):
            for chunk_rows, chunk in iter_kernel_chunks(
                points, updated[group], gamma, np.float32
            ):
                residual[chunk_rows] -= chunk @ step[group]

    for sweep_seed in range(2 * SWEEPS * seed, 2 * SWEEPS * (seed + 1), 2):
        optimize_block(sample_by_priority(BLOCK_ROWS, 0.5, sweep_seed))
        active = sample_by_priority(BLOCKS_PER_SWEEP * BLOCK_ROWS, 1, sweep_seed + 1)
        rotated = points[active] @ random_rotation(points.shape[1], sweep_seed)
        for idx in group_indices_by_key(
            EXACT.partition(rotated, math.ceil(len(active) / BLOCK_ROWS)).locate(
                rotated
            )
        ):
            optimize_block(active[idx])
        intercept, gap = _best_intercept(residual, new_slack)
        if gap <= target_gap:
            break
    return new_slack[1] - slack[1], intercept


def _best_intercept(residual: np.ndarray, slack: np.ndarray) -> tuple[float, float]:
    """Return the intercept that minimises the duality gap (a weighted quantile of the residuals) and that gap."""
    order = np.argsort(residual)
    quantile_idx = (
        slack.sum(axis=0)[order]
        .cumsum()
        .searchsorted(slack[0].sum() * np.array([1 - 1e-9, 1 + 1e-9]))
    )
    intercept = float(residual[order.take(quantile_idx, mode="clip")].mean())
    return intercept, duality_gap(residual - intercept, slack)


def _update_pairs(
    kernel: np.ndarray, residual: np.ndarray, slack: np.ndarray
) -> np.ndarray:
    """Run at most as many pair updates as there are rows and return the remaining slack.

    Each pair is chosen by second-order working set selection (Fan, Chen and Lin 2005).
    """
    target_gap, (slack_up, slack_down) = (
        RESTING_BLOCK_GAP * _best_intercept(residual, slack)[1],
        slack.tolist(),
    )
    distances = np.sqrt(np.float32(1 + 1e-6) - kernel)
    gains = np.empty_like(residual)
    upper_penalty, lower_penalty = np.where(slack > 0, 0, np.inf).astype(np.float32)
    for iteration in range(1, len(residual) + 1):
        i = np.subtract(residual, upper_penalty, gains).argmax()
        max_residual = gains.item(i)
        np.add(residual, lower_penalty, gains)
        gains -= max_residual
        gains /= distances[i]
        if gains.item(j := gains.argmin()) >= 0:
            break
        optimal_step = (max_residual - residual.item(j)) / (
            2 * distances.item(i, j) ** 2
        )
        step = min(OVERSHOOT * optimal_step, slack_up[i], slack_down[j])
        slack_up[i], slack_down[i] = slack_up[i] - step, slack_down[i] + step
        slack_up[j], slack_down[j] = slack_up[j] + step, slack_down[j] - step
        upper_penalty[i], upper_penalty[j] = 0 if slack_up[i] else math.inf, 0
        lower_penalty[j], lower_penalty[i] = 0 if slack_down[j] else math.inf, 0
        np.subtract(kernel[i], kernel[j], gains)
        gains *= step
        residual -= gains
        if (
            iteration % STEPS_PER_BURST == 0
            and _best_intercept(residual, np.array([slack_up, slack_down]))[1]
            <= target_gap
        ):
            break
    return np.array([slack_up, slack_down])
