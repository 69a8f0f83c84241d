"""Histogram-based split selection for tree nodes, with an exact search in bins that may contain a better split."""

import math
from collections.abc import Iterable, Iterator
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tallyloom.functions.arrays import (
    group_indices_by_key,
    matrix_to_list_array,
    to_numpy,
)
from tallyloom.operators.models.gini import (
    find_best_split,
    gain_upper_bounds,
    threshold_between,
)

NODE_SCHEMA = (
    "path string, counts array<bigint>, feature int, threshold double, gain double"
)
BOX_TYPE = "struct<low: array<double>, high: array<double>>"
CANDIDATE_BINS_TYPE = (
    "array<struct<feature: int, low: double, high: double, below: array<bigint>>>"
)
LEVEL_SCHEMA = f"{NODE_SCHEMA}, is_branch boolean, boxes array<{BOX_TYPE}>, below array<bigint>, rivals {CANDIDATE_BINS_TYPE}"
SPLIT_SCHEMA = (
    "path string, feature int, left_high double, right_low double, below array<bigint>"
)


class Histogram(NamedTuple):
    """A node's distinct row count, plus class ``counts`` and value ranges per feature and bin."""

    n_rows: int
    counts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(
        cls,
        shape: tuple,
        n_rows: int,
        indices: tuple,
        weight: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> Self:
        """Build a histogram from weighted entries with (feature, bin, class) ``indices``."""
        flat_idx = np.ravel_multi_index(indices, shape)
        counts = np.bincount(
            flat_idx.ravel(),
            np.broadcast_to(weight, flat_idx.shape).ravel(),
            math.prod(shape),
        )
        lows = np.full(shape[:2], np.inf)
        highs = np.full(shape[:2], -np.inf)
        bins = flat_idx.ravel() // shape[2]
        np.minimum.at(lows.ravel(), bins, low.ravel())
        np.maximum.at(highs.ravel(), bins, high.ravel())
        return cls(n_rows, counts.reshape(shape), lows, highs)

    def merge(self, other: Self) -> Self:
        """Return this histogram combined with ``other``."""
        lows = np.minimum(self.lows, other.lows)
        highs = np.maximum(self.highs, other.highs)
        return Histogram(
            self.n_rows + other.n_rows, self.counts + other.counts, lows, highs
        )


def assign_bins(
    quantiles: np.ndarray, values: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return each value's bin within a bounding box. ``low`` and ``high`` are per row, or one row to broadcast."""
    n_bins = quantiles.shape[1] - 1
    ranks, start, end = (
        np.column_stack(
            [
                np.interp(col, edges, np.arange(n_bins + 1))
                for col, edges in zip(matrix.T, quantiles)
            ]
        )
        for matrix in (values, low, high)
    )
    fractions = np.divide(
        ranks - start, end - start, out=np.zeros_like(ranks), where=end > start
    )
    # Reserve the last bin for the maximum, so a tight bounding box always has at least two non-empty bins.
    return np.where(
        values < high, (fractions * n_bins).clip(0, n_bins - 1), n_bins
    ).astype(np.int32)


def judge_node(
    path: str, histogram: Histogram, max_depth: float, branch_rows: int, exact: bool
) -> dict:
    """Return the node as a ``LEVEL_SCHEMA`` row, using the best bin boundary if the node is split."""
    n_rows, counts, lows, highs = histogram
    class_counts = counts[0].sum(axis=0)
    low = lows.min(axis=1)
    high = highs.max(axis=1)

    node = {"path": path, "counts": class_counts.astype(np.int64), "is_branch": False}
    if (
        np.count_nonzero(class_counts) < 2
        or (low == high).all()
        or len(path) >= max_depth
    ):
        return node
    if n_rows <= branch_rows:
        return node | {"is_branch": True}
    cum_counts = counts.cumsum(axis=1)
    best, gain = find_best_split(
        cum_counts.reshape(-1, len(class_counts)), class_counts
    )
    node["boxes"] = [{"low": low, "high": high}]
    if gain < 0:
        return node
    if exact:
        counts_below = cum_counts - counts
        is_candidate = (lows < highs) & (
            gain_upper_bounds(counts_below, counts, class_counts) >= gain
        )
        candidate_bins = zip(*np.nonzero(is_candidate))
        node["rivals"] = [
            (idx[0], lows[idx], highs[idx], counts_below[idx].astype(np.int64))
            for idx in candidate_bins
        ]
    feature, split_bin = np.unravel_index(best, lows.shape)
    bounds = {
        "left_high": highs[feature, : split_bin + 1].max(),
        "right_low": lows[feature, split_bin + 1 :].min(),
    }
    return _split(
        node, gain, feature, cum_counts[feature, split_bin].astype(np.int64), **bounds
    )


def _split(
    node: dict,
    gain: float,
    feature: int,
    below: list[int],
    left_high: float,
    right_low: float,
) -> dict:
    """Return a copy of the node with the given split, replacing any existing one."""
    low = np.array(node["boxes"][0]["low"])
    high = np.array(node["boxes"][-1]["high"])
    feature_mask = np.arange(len(low)) == feature
    left_max = np.where(feature_mask, left_high, high)
    right_min = np.where(feature_mask, right_low, low)
    boxes = [{"low": low, "high": left_max}, {"low": right_min, "high": high}]
    threshold = threshold_between(left_high, right_low)
    return node | {
        "feature": feature,
        "threshold": threshold,
        "gain": gain,
        "boxes": boxes,
        "below": below,
    }


def cuts_through_bins(
    classes: list[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the best split for each bin within each batch. Rows must be sorted by bin and value."""
    current_bin = cum_counts = last_value = None
    for batch in batches:
        for indices in sorted(group_indices_by_key(to_numpy(batch["bin"])), key=min):
            rows = batch.slice(indices[0], len(indices))
            first_row = rows[:1].to_pylist()[0]
            values = to_numpy(rows["value"])
            if first_row["bin"] != current_bin:
                current_bin = first_row["bin"]
                cum_counts = np.array(first_row["below"], float)
                last_value = values[0]
            weights = (to_numpy(rows["label"])[:, None] == classes) * to_numpy(
                rows["weight"]
            )[:, None]
            below = cum_counts + weights.cumsum(axis=0) - weights
            previous = np.r_[last_value, values[:-1]]
            cum_counts = below[-1] + weights[-1]
            last_value = values[-1]
            boundaries = np.flatnonzero(previous < values)
            best, gain = find_best_split(
                below[boundaries], np.array(first_row["counts"], float)
            )
            if gain >= 0:
                idx = boundaries[[best]]
                split = {
                    "left_high": previous[idx],
                    "right_low": values[idx],
                    "below": matrix_to_list_array(np.int64(below[idx])),
                }
                yield pa.record_batch(
                    {"path": rows["path"][:1], "feature": rows["feature"][:1], **split}
                )


def select_best_split(splits: Iterable[dict], class_counts: list[int]) -> dict:
    """Return a node's best split with its ``gain``. Ties are broken by lowest feature index, then lowest value."""
    splits = sorted(splits, key=itemgetter("feature", "left_high"))
    best, gain = find_best_split(
        np.array([split["below"] for split in splits], float),
        np.array(class_counts, float),
    )
    return splits[best] | {"gain": gain}


def with_best_split(node: dict, candidates: list[dict]) -> dict:
    """Return the node with the best split among its current one and ``candidates``."""
    if not candidates:
        return node
    (left, right), feature = node["boxes"], node["feature"]
    current_split = node | {
        "left_high": left["high"][feature],
        "right_low": right["low"][feature],
    }
    best = select_best_split([*candidates, current_split], node["counts"])
    return _split(
        node, *itemgetter("gain", "feature", "below", "left_high", "right_low")(best)
    )
