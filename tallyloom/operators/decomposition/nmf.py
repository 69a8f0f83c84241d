"""Non-negative matrix factorisation (NMF): approximate rows X by weights W times components H under squared loss.

W has one row per input row, so it is never materialised. Each pass solves for it batch by batch from the current
components and keeps only the small products W'W and W'X, which are used to update the components.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, posexplode_outer

from tallyloom.functions.arrays import chunk_rows
from tallyloom.functions.vectors import map_matrix
from tallyloom.operators.decomposition.reconstruction import reconstruct
from tallyloom.operators.features import get_num_features, with_features
from tallyloom.parallel.passes import CachedBlocks
from tallyloom.parallel.small import local_table

log = logging.getLogger(__name__)

FITTING_STEPS = 25
ENCODING_STEPS = 60
MOMENTUM = 0.5
OVER_RELAXATION = 1.7


@dataclass(frozen=True)
class NmfModel:
    """NMF model: one component per row of ``patterns``, the number of ``passes`` run, and whether it ``converged``."""

    patterns: np.ndarray
    passes: int = 0
    converged: bool = False

    def encode(self, points: np.ndarray, steps: int = ENCODING_STEPS) -> np.ndarray:
        """Return the non-negative weights that minimise each point's reconstruction error."""
        return nonnegative_least_squares(
            self.patterns @ self.patterns.T, points @ self.patterns.T, steps
        )

    def restore(self, points: np.ndarray) -> np.ndarray:
        """Reconstruct each point as the closest non-negative combination of the components."""
        return self.encode(points) @ self.patterns

    def transform(self, rows: DataFrame) -> DataFrame:
        """Replace the features with their component weights."""
        return with_features(
            rows, map_matrix("features", self.encode), len(self.patterns)
        )

    def pattern_table(self, spark: SparkSession) -> DataFrame:
        """Return ``component, pos, value`` for every entry of the component matrix."""
        entries = ((*index, value) for index, value in np.ndenumerate(self.patterns))
        return local_table(spark, entries, "component int, pos bigint, value double")

    def factors(self, rows: DataFrame) -> DataFrame:
        """Return both factors in long format. ``item`` is the row id for 'W' and the feature position for 'H'."""
        weights = self.transform(rows).select(
            "id", posexplode_outer("features").alias("component", "value")
        )
        components = self.pattern_table(rows.sparkSession).selectExpr(
            "'H' factor", "pos item", "component", "value"
        )
        return weights.selectExpr(
            "'W' factor", "id item", "component", "value"
        ).unionByName(components)


def filter_nonnegative_rows(rows: DataFrame) -> DataFrame:
    """Keep only rows whose features are all non-negative, as NMF requires."""
    return rows.filter(array_min("features") >= 0)


def fit_nmf(
    rows: DataFrame,
    ranks: Sequence[int],
    seed: int = 0,
    tolerance: float = 1e-3,
    max_passes: int = 1_000,
) -> dict[int, NmfModel]:
    """Fit one model per component count in ``ranks``, sharing each pass over the data between them.

    A model has converged, and is excluded from later passes, once the relative change in its squared error is within
    ``tolerance``. Each pass extrapolates the components beyond the previous solution to speed up convergence (Ang and
    Gillis 2019).
    """
    candidates = {
        rank: _init_components(rank, get_num_features(rows), seed) for rank in ranks
    }
    models = {rank: NmfModel(initial) for rank, initial in candidates.items()}
    errors = dict.fromkeys(ranks, np.inf)
    with CachedBlocks(rows.select("features")) as blocks:
        for passes in range(1, max_passes + 1):
            if not (candidates and blocks.rows):
                break
            for rank, (gram, cross, sum_sq) in zip(
                list(candidates),
                blocks.fold(partial(_sufficient_stats, [*candidates.values()])),
            ):
                components = nonnegative_least_squares(
                    gram, cross.T, 4 * FITTING_STEPS
                ).T
                error = sum_sq + np.vdot(components, gram @ components - 2 * cross)
                improvement, errors[rank] = errors[rank] - error, error
                norms = np.linalg.norm(components, axis=1, keepdims=True)
                # Keep unused components, since rows may give them weight in a later pass.
                components = np.divide(
                    components, norms, out=candidates[rank].copy(), where=norms > 0
                )
                momentum = MOMENTUM if passes > 1 and improvement > 0 else 0
                candidates[rank] = np.maximum(
                    components + momentum * (components - models[rank].patterns), 0
                )
                models[rank] = NmfModel(
                    components,
                    passes,
                    bool(abs(improvement) <= tolerance * error + 1e-12 * sum_sq),
                )
                if models[rank].converged:
                    del candidates[rank]
    if candidates and blocks.rows:
        log.warning(
            "the factors of rank %s had not converged after %d passes",
            list(candidates),
            max_passes,
        )
    return models


def nmf_reconstruct(rows: DataFrame, models: dict[int, NmfModel]) -> DataFrame:
    """Reconstruct every row with each model."""
    return reconstruct(rows, {rank: model.restore for rank, model in models.items()})


def nonnegative_least_squares(
    gram: np.ndarray, targets: np.ndarray, steps: int
) -> np.ndarray:
    """For each row t of ``targets``, solve for the w >= 0 that minimises w'Gw / 2 - t'w.

    Uses ADMM (Huang, Sidiropoulos and Liavas 2016), which needs one matrix product per step for all rows.
    """
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    gram = gram / scale / scale[:, None]
    penalty = np.exp(np.log(np.maximum(np.linalg.eigvalsh(gram), 1e-4)).mean())
    inverse = np.linalg.inv(gram + penalty * np.eye(len(gram)))
    # Since max(s, 0) = (s + |s|) / 2, each step is linear in the state and its absolute value and can run in place.
    damping = OVER_RELAXATION * (penalty * inverse - np.eye(len(gram)) / 2)
    solutions = []
    for chunk in chunk_rows(targets / scale, 16 * len(gram)):
        state = chunk @ inverse
        offset = OVER_RELAXATION * state
        abs_state = np.empty_like(state)
        update = np.empty_like(state)
        for _ in range(steps):
            np.matmul(np.abs(state, out=abs_state), damping, out=update)
            state *= 1 - OVER_RELAXATION / 2
            state += update
            state += offset
        solutions.append(np.maximum(state, 0) / scale)
    return np.concatenate(solutions)


def _init_components(rank: int, n_features: int, seed: int) -> np.ndarray:
    """Return random initial components. The high exponent makes them sparse and therefore dissimilar."""
    return np.random.default_rng(seed).random((rank, n_features)) ** 8


def _sufficient_stats(
    candidates: Sequence[np.ndarray], points: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Compute W'W, W'X and the sum of squares of X for each candidate component matrix."""
    weight_matrices = (
        NmfModel(components).encode(points, FITTING_STEPS) for components in candidates
    )
    return [
        (weights.T @ weights, weights.T @ points, np.vdot(points, points))
        for weights in weight_matrices
    ]
