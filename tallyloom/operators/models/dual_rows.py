"""Types shared by the narrow-kernel SVM solvers: problem definitions and cells of rows with dual weights."""

import pickle
from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyloom.functions.arrays import matrix_to_list_array

NO_FOLD = -1


class SvmProblem(NamedTuple):
    """An SVM to fit with cost ``c`` and RBF kernel ``exp(-gamma * squared distance)``, excluding the held-out fold."""

    c: float
    gamma: float
    held_out: int = NO_FOLD


class SvmSolution(NamedTuple):
    """A fitted SVM with one intercept per class pair. ``n_correct`` counts correct predictions on the held-out fold."""

    intercepts: np.ndarray
    converged: bool
    n_correct: int
    cells: DataFrame | None
    place: int

    def support(self) -> DataFrame:
        """Return ``id, features, weights`` for the distinct rows with a nonzero signed weight in any class pair."""
        problem_index = self.place

        def extract_support(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in (
                DualRows(*unpacked(cell)) for batch in batches for cell in batch["rows"]
            ):
                vectors = rows.take(rows.weights[:, problem_index].any(axis=1))
                weights = matrix_to_list_array(
                    vectors.weights[:, problem_index].astype(float)
                )
                yield pa.record_batch(
                    {
                        "id": vectors.ids,
                        "features": matrix_to_list_array(vectors.points),
                        "weights": weights,
                    }
                )

        return self.cells.select("rows").mapInArrow(
            extract_support, "id bigint, features array<double>, weights array<double>"
        )


class DualRows(NamedTuple):
    """Deduplicated rows and their solver state. The last four fields are indexed by row, problem and class pair.
    ``sums`` is the kernel matrix times ``weights``; ``step_sums`` is the kernel matrix times the proposed ``step``.
    """

    ids: np.ndarray
    points: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    copies: np.ndarray
    weights: np.ndarray | None = None
    sums: np.ndarray | None = None
    step: np.ndarray | None = None
    step_sums: np.ndarray | None = None

    def take(self, indices: np.ndarray) -> Self:
        """Return the selected rows, dropping ``step_sums``."""
        return DualRows(*(field[indices] for field in self[:-1] if field is not None))


def pack_sparse(arrays: Iterable) -> bytes:
    """Serialise arrays in a sparse format, since most weights and steps are zero."""
    masked = ((array, array.ravel() != 0) for array in arrays if array is not None)
    return pickle.dumps(
        [
            (array.shape, np.packbits(mask), array.compress(mask))
            for array, mask in masked
        ]
    )


def unpacked(content: pa.BinaryScalar) -> list[np.ndarray]:
    arrays = []
    for shape, bitmask, values in pickle.loads(content.as_buffer()):
        arrays.append(np.zeros(shape, values.dtype))
        arrays[-1].ravel()[
            np.unpackbits(bitmask, count=arrays[-1].size).view(bool).nonzero()
        ] = values
    return arrays
