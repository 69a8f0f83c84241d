"""Sparse binary matrices with one row per set, and their products."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np

from tallyloom.llm.batches import sorted_distinct

PANEL_COLUMNS = 4_096


class IncidenceMatrix(NamedTuple):
    """A block of rows that stores only its non-empty columns, as sorted column ids and a row bitmap per column."""

    n_rows: int
    columns: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, sets: Sequence[np.ndarray]) -> Self:
        """Build a matrix with one row per array of distinct integers. Requires at least one array."""
        columns = sorted_distinct(np.concatenate(sets))
        bits = np.zeros((len(columns), (len(sets) + 7) // 8), np.uint8)
        for row, members in enumerate(sets):
            bits[np.searchsorted(columns, members), row // 8] |= 0x80 >> row % 8
        return cls(len(sets), columns, bits)

    def sets(self) -> Iterator[np.ndarray]:
        """Yield the non-zero column ids of each row."""
        return (
            self.columns[self.bits[:, row // 8] & 0x80 >> row % 8 > 0]
            for row in range(self.n_rows)
        )

    def overlaps(self, other: Self) -> np.ndarray:
        """Return the intersection size of each pair of rows by multiplying with the transpose of ``other``.

        Only columns present in both blocks contribute. They are multiplied one dense panel at a time, and each panel
        is small enough for float32 to be exact.
        """
        _, left_idx, right_idx = np.intersect1d(
            self.columns, other.columns, assume_unique=True, return_indices=True
        )
        counts = np.zeros((self.n_rows, other.n_rows), np.int64)
        for start in range(0, len(left_idx), PANEL_COLUMNS):
            panel = slice(start, start + PANEL_COLUMNS)
            counts += (
                self.transposed(left_idx[panel]).T @ other.transposed(right_idx[panel])
            ).astype(np.int64)
        return counts

    def transposed(self, places: np.ndarray | slice) -> np.ndarray:
        """Return the stored columns indexed by ``places`` as the rows of a dense matrix."""
        return np.unpackbits(self.bits[places], axis=1, count=self.n_rows).astype(
            np.float32
        )

    def weigh_columns(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the sum of each stored column, weighted by ``row_weights``."""
        starts = range(0, len(self.columns), PANEL_COLUMNS)
        return np.concatenate(
            [
                self.transposed(slice(start, start + PANEL_COLUMNS)) @ row_weights
                for start in starts
            ]
        )
