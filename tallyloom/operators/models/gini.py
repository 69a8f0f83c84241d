"""Gini split selection for tree nodes. Each split is described by the class weights in its ``left`` child."""

from fractions import Fraction

import numpy as np

# Gains that differ by less than this fraction of a node's weight may be true ties or misordered by rounding error.
ROUNDING_TOLERANCE = 1e-13


def gini_gains(left: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the Gini gain of each split, or -1 if either child is empty. The last input axis indexes classes.

    The gain is the node's weighted impurity minus the weighted impurities of its two children.
    """
    right = total - left
    n_left = left.sum(axis=-1)
    n_right = right.sum(axis=-1)
    purity = sum(
        np.square(child).sum(axis=-1) / np.maximum(n, 1)
        for child, n in ((left, n_left), (right, n_right))
    )
    return np.where(
        (n_left > 0) & (n_right > 0),
        np.maximum(purity - total @ total / total.sum(), 0),
        -1,
    )


def find_best_split(left: np.ndarray, total: np.ndarray) -> tuple[int, float]:
    """Return the index and gain of the first best split (gain -1 if none is valid). Near-ties use exact fractions."""
    gains = gini_gains(left, total)
    if (max_gain := gains.max(initial=-1)) < 0:
        return 0, -1.0

    def exact_purity(index: int) -> Fraction:
        children = (
            child.astype(np.int64).tolist()
            for child in (left[index], total - left[index])
        )
        return sum(
            Fraction(sum(n * n for n in child), sum(child)) for child in children
        )

    candidates = np.flatnonzero(
        gains >= max(max_gain - ROUNDING_TOLERANCE * total.sum(), 0)
    )
    best_index = (
        max(candidates, key=exact_purity) if len(candidates) > 1 else candidates[0]
    )
    return int(best_index), float(gains[best_index])


def gain_upper_bounds(
    left: np.ndarray, in_bin: np.ndarray, total: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the gain of any split inside a bin, for any ordering of the class weights ``in_bin``.

    The gain is the sum of squared deviations of the left child's class weights from their expected values, times
    n / (n_left * n_right). Each factor is bounded separately.
    """
    n_rows = total.sum()
    n_left = left.sum(axis=-1)
    n_in_bin = in_bin.sum(axis=-1)
    proportions = total / n_rows
    deviation = left - n_left[..., None] * proportions
    extremes = (
        deviation + in_bin * (1 - proportions),
        deviation - (n_in_bin[..., None] - in_bin) * proportions,
    )
    denominator = np.minimum(
        *(n * (n_rows - n) for n in (n_left + 1, n_left + n_in_bin - 1))
    )
    return (
        np.square(extremes).max(axis=0).sum(axis=-1)
        * n_rows
        / np.maximum(denominator, 1)
        + ROUNDING_TOLERANCE * n_rows
    )


def threshold_between(lower: float, upper: float) -> float:
    """Return the midpoint, which generalises best, or ``lower`` if rounding puts it outside ``[lower, upper)``."""
    midpoint = lower / 2 + upper / 2
    return float(midpoint if lower <= midpoint < upper else lower)
