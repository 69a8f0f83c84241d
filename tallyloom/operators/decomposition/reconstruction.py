"""Reconstruct rows from a decomposition and measure the reconstruction error."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyloom.functions.arrays import matrix_to_list_array, to_matrix


def reconstruct(
    rows: DataFrame, reconstructors: Mapping[int, Callable[[np.ndarray], np.ndarray]]
) -> DataFrame:
    """Return ``n_components, id, reconstruction, squared_error`` for every row and reconstructor, in a single scan."""

    def reconstruct_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["features"])
            for n_components, reconstructor in reconstructors.items():
                reconstructed = reconstructor(points)
                yield pa.record_batch(
                    {
                        "n_components": np.full(len(points), n_components, np.int32),
                        "id": batch["id"],
                        "reconstruction": matrix_to_list_array(reconstructed),
                        "squared_error": np.square(reconstructed - points).sum(axis=1),
                    }
                )

    schema = "n_components int, id bigint, reconstruction array<double>, squared_error double"
    return rows.select("id", "features").mapInArrow(reconstruct_batches, schema)
