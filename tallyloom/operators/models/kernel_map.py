"""Feature maps whose dot products approximate a Gaussian kernel, with the error measured on all rows.

An exact kernel solver needs the kernel between all pairs of rows. Here each row is instead represented by its kernel
values at a set of landmarks (the Nystroem method, Williams and Seeger 2001). Each pass adds landmarks where the
residual is high (randomly pivoted Cholesky, Chen et al. 2022), until the target accuracy is reached.
"""

import logging
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from tallyloom.functions.arrays import chunk_rows, make_squared_distance_fn
from tallyloom.operators.neighbors.kernel_sums import gaussian_kernel
from tallyloom.operators.sampling import WeightedReservoir
from tallyloom.parallel.passes import CachedBlocks

log = logging.getLogger(__name__)

INITIAL_LANDMARKS = 64
# The first sample is uniform. Further draws are needed to find outliers, which barely affect the mean error.
MIN_DRAWS = 3
COVERAGE_TOLERANCE = 1e-8
# Larger projection entries would amplify single-precision rounding error beyond what a fit can tolerate.
MAX_SINGLE_PROJECTION = 100


@dataclass(frozen=True)
class KernelAccuracy:
    """Accuracy target for a kernel map. ``max_error`` bounds the mean residual on the kernel matrix's diagonal.

    A very narrow kernel needs about as many landmarks as there are rows. If ``max_landmarks`` is not enough,
    classifiers fall back to the exact kernel, so that limit determines their solver rather than their accuracy.
    """

    max_error: float = 0.005
    max_landmarks: int = 1_024

    def is_in_reach(self, error: float, n_landmarks: int, n_rows: int) -> bool:
        """Return whether ``max_error`` may still be achievable within ``max_landmarks``.

        Unless every row can be a landmark, doubling the number of landmarks at best squares the error.
        """
        return (
            n_rows <= self.max_landmarks
            or max(error, 0) ** (self.max_landmarks / n_landmarks) <= self.max_error
        )


@dataclass(frozen=True)
class KernelMap:
    """Maps points to a constant 1 followed by features whose dot products approximate the Gaussian kernel.

    The kernel is ``exp(-gamma * squared distance)``. On the training rows the features are uncorrelated,
    ``spreads`` holds their mean squares, and ``error`` is the mean residual.
    """

    gamma: float
    landmarks: np.ndarray
    projection: np.ndarray
    offset: np.ndarray
    spreads: np.ndarray
    error: float

    @property
    def width(self) -> int:
        return len(self.offset)

    @property
    def least_precision(self) -> type:
        """The narrowest float type that is safe for per-landmark sums. Highly correlated landmarks need float64."""
        return (
            np.float32
            if np.abs(self.projection).max() <= MAX_SINGLE_PROJECTION
            else np.float64
        )

    def kernels(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of each chunk of points and their kernel values at the landmarks."""
        squared_distances = make_squared_distance_fn(self.landmarks)
        dtype = self.projection.dtype
        chunks = chunk_rows(np.arange(len(points)), len(self.landmarks))
        return (
            (
                chunk,
                gaussian_kernel(squared_distances(points[chunk]), self.gamma, dtype),
            )
            for chunk in chunks
        )

    def design(self, points: np.ndarray) -> np.ndarray:
        """Return the design matrix for the points, with the constant 1 in the first column."""
        return np.concatenate(
            [
                kernel @ self.projection + self.offset
                for _, kernel in self.kernels(points)
            ]
        )

    def on_landmarks(self, weights: np.ndarray, dtype: type = np.float64) -> Self:
        """Return a map whose design is ``self.design(points) @ weights.T``, avoiding the square projection per row."""
        return replace(
            self,
            projection=(self.projection @ weights.T).astype(dtype),
            offset=weights @ self.offset,
        )


def fit_kernel_maps(
    blocks: CachedBlocks, gammas: Sequence[float], accuracy: KernelAccuracy
) -> dict[float, KernelMap]:
    """Fit a map for each gamma, omitting kernels that are too narrow to reach the target accuracy.

    All maps share the same passes. ``blocks`` must be non-empty and start with the ``id`` and ``features`` columns.
    """
    maps, active_maps, n_draws = {}, dict.fromkeys(gammas), 0

    def add_landmarks(
        gamma: float, kernel_map: KernelMap | None, candidates: np.ndarray
    ) -> KernelMap | None:
        if kernel_map is None:
            return _build_kernel_map(gamma, candidates)
        if not len(candidates) or (
            n_draws > MIN_DRAWS and kernel_map.error <= accuracy.max_error
        ):
            return None
        extended_map = _build_kernel_map(
            gamma, np.vstack([kernel_map.landmarks, candidates])
        )
        return extended_map if extended_map.width > kernel_map.width else None

    with ThreadPoolExecutor() as pool:
        while active_maps:
            results, n_draws = (
                _evaluate_and_sample(blocks, active_maps, accuracy, seed=n_draws),
                n_draws + 1,
            )
            for gamma, (kmap, _) in list(results.items()):
                maps[gamma] = kmap
                if kmap and not accuracy.is_in_reach(
                    kmap.error, kmap.width, blocks.rows
                ):
                    del maps[gamma], results[gamma]
            extended = {
                kmap.gamma: kmap
                for kmap in pool.map(add_landmarks, results, *zip(*results.values()))
                if kmap
            }
            maps |= extended
            active_maps = {
                gamma: kmap
                for gamma, kmap in extended.items()
                if kmap.width < accuracy.max_landmarks
            }
    fitted = _rotate_to_principal_axes(blocks, list(maps.values())) if maps else []
    return {kmap.gamma: kmap for kmap in fitted if kmap.error <= accuracy.max_error}


def _evaluate_and_sample(
    blocks: CachedBlocks, maps: dict, accuracy: KernelAccuracy, seed: int
) -> dict:
    """In one pass, measure each map's error and sample residual-weighted candidates to double its landmarks."""

    def evaluate_block(
        ids: np.ndarray, points: np.ndarray, *_: np.ndarray
    ) -> list[tuple[float, WeightedReservoir]]:
        results = []
        for kernel_map in maps.values():
            n_landmarks, residuals = 0, np.ones(len(ids))
            if kernel_map is not None:
                n_landmarks = len(kernel_map.landmarks)
                residuals = 1 - np.square(kernel_map.design(points)).sum(axis=1)
            n_candidates = min(
                max(n_landmarks, INITIAL_LANDMARKS),
                accuracy.max_landmarks - n_landmarks,
            )
            results.append(
                (
                    residuals.sum(),
                    WeightedReservoir.enter(
                        ids,
                        points,
                        residuals * (residuals > COVERAGE_TOLERANCE),
                        n_candidates,
                        seed,
                    ),
                )
            )
        return results

    def merge(left: list, right: list) -> list:
        return [
            (a + b, reservoir.merge(other))
            for (a, reservoir), (b, other) in zip(left, right)
        ]

    return {
        gamma: (
            kernel_map and replace(kernel_map, error=float(residual_sum) / blocks.rows),
            reservoir.points,
        )
        for (gamma, kernel_map), (residual_sum, reservoir) in zip(
            maps.items(), blocks.fold(evaluate_block, merge)
        )
    }


def _build_kernel_map(gamma: float, candidates: np.ndarray) -> KernelMap:
    """Build a map without the constant column, using pivoted Cholesky to skip redundant landmark candidates."""
    residuals = np.ones(len(candidates))
    factor = np.zeros((len(candidates),) * 2)
    pivots = []
    while residuals[pivot := residuals.argmax()] > COVERAGE_TOLERANCE:
        kernel = gaussian_kernel(
            np.square(candidates - candidates[pivot]).sum(axis=1), gamma
        )
        prev_rows = factor[: len(pivots)]
        factor[len(pivots)] = new_row = (
            kernel - prev_rows[:, pivot] @ prev_rows
        ) / np.sqrt(residuals[pivot])
        residuals -= new_row**2
        pivots.append(pivot)
    projection = np.linalg.inv(np.triu(factor[: len(pivots), pivots]))
    return KernelMap(
        gamma,
        candidates[pivots],
        projection,
        np.zeros(len(pivots)),
        np.ones(len(pivots)),
        1.0,
    )


def _rotate_to_principal_axes(
    blocks: CachedBlocks, maps: Sequence[KernelMap]
) -> list[KernelMap]:
    """Centre and decorrelate the features and add the constant, which speeds up fitting without changing the model.

    The same pass computes each map's final error, which is 1 minus the sum of its features' mean squares.
    """

    def compute_moments(
        ids: np.ndarray, points: np.ndarray, *_: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        designs = (kernel_map.design(points) for kernel_map in maps)
        return [(design.sum(axis=0), design.T @ design) for design in designs]

    def rotate_map(
        kernel_map: KernelMap, sums: tuple[np.ndarray, np.ndarray]
    ) -> KernelMap:
        mean, second_moment = (total / blocks.rows for total in sums)
        variances, axes = np.linalg.eigh(second_moment - np.outer(mean, mean))
        projection = np.insert(kernel_map.projection @ axes, 0, 0, axis=1)
        offset = np.insert(-mean @ axes, 0, 1)
        error = float(1 - second_moment.trace())
        return replace(
            kernel_map,
            projection=projection,
            offset=offset,
            spreads=np.r_[1, variances.clip(0)],
            error=error,
        )

    with ThreadPoolExecutor() as pool:
        return list(pool.map(rotate_map, maps, blocks.fold(compute_moments)))
