"""One-vs-one multiclass classification."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyloom.functions.arrays import to_matrix
from tallyloom.operators.features import get_classes
from tallyloom.parallel.generators import with_column_computed_once

MAX_CLASSES = 64


@dataclass(frozen=True)
class Duels:
    """Voting over one binary classifier per class pair. The higher class is positive; ties go to the lowest class."""

    classes: Sequence[int]

    @classmethod
    def among(cls, rows: DataFrame) -> Self:
        """Create a one-vs-one scheme from the distinct labels in a DataFrame."""
        return cls(get_classes(rows, MAX_CLASSES) or [0])

    @property
    def signs(self) -> np.ndarray:
        """The coding matrix: one row per class pair, with -1 for the lower class and +1 for the higher."""
        identity = np.eye(len(self.classes))
        pair_signs = [
            identity[high] - identity[low]
            for low, high in combinations(range(len(identity)), 2)
        ]
        return np.array(pair_signs).reshape(len(pair_signs), len(identity))

    def sides(self, labels: np.ndarray) -> np.ndarray:
        """Encode labels as one row of targets per class pair: -1, +1, or 0 for a label outside the pair."""
        return self.signs[:, np.searchsorted(self.classes, labels)]

    def winners(self, margins: np.ndarray) -> np.ndarray:
        """Return the index of the class with the most votes. The last axis of ``margins`` indexes class pairs."""
        return (np.where(margins > 0, 1.0, -1.0) @ self.signs).argmax(axis=-1)

    def decide(
        self,
        rows: DataFrame,
        input_col: str,
        margin_fn: Callable[[np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Add the ``predicted`` label and a ``decision`` value: the mean margin of that label over the others."""

        @arrow_udf("struct<predicted: int, decision: double>")
        def predict(values: pa.Array) -> pa.Array:
            margins = margin_fn(to_matrix(values))
            class_indices = self.winners(margins)
            classes = np.array(self.classes, np.int32)
            decision = (margins * self.signs.T[class_indices]).sum(axis=1) / max(
                1, len(classes) - 1
            )
            return pa.StructArray.from_arrays(
                [classes[class_indices], decision], ["predicted", "decision"]
            )

        return with_column_computed_once(rows, "verdict", predict(input_col)).select(
            *rows.columns, "verdict.*"
        )
