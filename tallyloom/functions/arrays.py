"""NumPy and Arrow helpers for processing batches on executors."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VALUES_PER_CHUNK = 1 << 17
MIN_CHUNK_ROWS = 32


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return (
        pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)
    )


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a list column to a matrix, or any other column to a 1-D array."""
    return (
        to_matrix(column)
        if pa.types.is_list(column.type)
        else column.to_numpy(zero_copy_only=False)
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return build_list_array(
        pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1])
    )


def build_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def indices_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return zero-based indices within consecutive runs, e.g. lengths [2, 3] give [0, 1, 0, 1, 2]."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def group_indices_by_key(*keys: np.ndarray) -> list[np.ndarray]:
    """Return the row indices for each distinct composite key, in ascending key order."""
    order = np.lexsort(keys[::-1])
    is_boundary = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
    return np.split(order, np.flatnonzero(is_boundary) + 1) if len(order) else []


def sum_by_group(rows: np.ndarray, group_ids: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum rows by zero-based group id."""
    return np.stack(
        [np.bincount(group_ids, column, n_groups) for column in rows.T], axis=1
    )


def uniform_hash(ids: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash each id and the seed to a deterministic value in the open interval (0, 1) using SplitMix64."""
    hashes = ids.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return (((hashes ^ (hashes >> 31)) >> 12) + 0.5) / 2**52


def random_rotation(n_dims: int, seed: int) -> np.ndarray:
    """Return a random orthogonal matrix, used to keep cell boundaries from aligning across spatial partitionings."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(n_dims, n_dims))).Q


def make_squared_distance_fn(points: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes pairwise squared Euclidean distances from its input rows to ``points``.

    Uses a single matrix multiplication at the cost of rounding error: a zero distance may be slightly negative.
    """
    origin = np.median(points[:: len(points) // 16 + 1], axis=0)
    points = points - origin
    augmented_points = np.vstack(
        [-2 * points.T, np.ones(len(points)), np.square(points).sum(axis=1)]
    )

    def compute_squared_distances(rows: np.ndarray) -> np.ndarray:
        rows = rows - origin
        return (
            np.column_stack(
                [rows, np.einsum("ij,ij->i", rows, rows), np.ones(len(rows))]
            )
            @ augmented_points
        )

    return compute_squared_distances


def find_nearest_centres(
    rows: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's nearest centre and the squared distance to it."""
    distance_fn = make_squared_distance_fn(centres)
    nearest_indices = np.concatenate(
        [distance_fn(chunk).argmin(axis=1) for chunk in chunk_rows(rows, len(centres))]
    )
    return nearest_indices, np.square(rows - centres[nearest_indices]).sum(axis=1)


def chunk_rows(rows: np.ndarray, n_columns: int) -> list[np.ndarray]:
    """Split rows into chunks small enough that a result with ``n_columns`` values per row fits in the CPU cache."""
    chunk_size = max(MIN_CHUNK_ROWS, VALUES_PER_CHUNK // max(1, n_columns))
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]
