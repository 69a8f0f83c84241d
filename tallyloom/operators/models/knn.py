"""K-nearest-neighbour classification and regression.

One search at the largest ``k`` is reused for every smaller one. Votes are counted within each row to avoid a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, inline, lit, size

from tallyloom.operators.neighbors.index import NeighborIndex


@dataclass(frozen=True)
class _NeighborModel:
    index: NeighborIndex
    ks: tuple[int, ...]

    @classmethod
    def fit(cls, rows: DataFrame, ks: Sequence[int], by: str | None = None) -> Self:
        """Index labelled rows for prediction at each ``k`` in ``ks``, optionally grouped by the ``by`` column."""
        return cls(NeighborIndex.build(rows, max(ks), ["label"], by), tuple(ks))

    def _nearest_labels(self, rows: DataFrame) -> DataFrame:
        neighbors_df = (
            self.index.search(rows)
            .withColumn("nearest", col("neighbors.label"))
            .drop("neighbors")
        )
        per_k_df = neighbors_df.withColumn("k", explode(lit(list(self.ks))))
        return per_k_df.withColumn("nearest", expr("slice(nearest, 1, k)"))


class KnnClassifier(_NeighborModel):
    """Predicts the most frequent label among the nearest training rows. Ties go to the lowest label."""

    def transform(self, rows: DataFrame) -> DataFrame:
        """Return each row once per ``k``, with its ``predicted`` label and that label's ``votes``."""
        sort_key_sql = (
            "label -> struct(size(array_remove(nearest, label)) AS against, label)"
        )
        top_label = expr(
            f"array(array_min(transform(array_distinct(nearest), {sort_key_sql})))"
        )
        votes_df = self._nearest_labels(rows).select(
            "*", inline(top_label).alias("against", "predicted")
        )
        return votes_df.withColumn("votes", size("nearest") - col("against")).drop(
            "nearest", "against"
        )


class KnnRegressor(_NeighborModel):
    """Predicts the unweighted mean label of the nearest training rows. For 0/1 labels this is the positive fraction."""

    def transform(self, rows: DataFrame) -> DataFrame:
        """Return each row once per ``k``, with its ``predicted`` value."""
        mean = expr(
            "aggregate(nearest, 0D, (total, label) -> total + label) / size(nearest)"
        )
        return self._nearest_labels(rows).withColumn("predicted", mean).drop("nearest")
