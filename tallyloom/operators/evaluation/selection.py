"""Cross-validation and grid search for any model with a ``transform`` method.

Each parameter combination and fold runs a separate distributed fit. This package's specialised searches for k-NN, ridge
and kernel models share data passes across combinations instead, and are much faster where they apply.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count

from tallyloom.parallel.threads import run_concurrently


class Model(Protocol):
    """A fitted model that transforms a feature table or adds predictions to it."""

    def transform(self, rows: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class Chain:
    """Models applied in sequence, such as a scaler followed by a classifier."""

    steps: Sequence[Model]

    def transform(self, rows: DataFrame) -> DataFrame:
        for step in self.steps:
            rows = step.transform(rows)
        return rows


class SearchResult(NamedTuple):
    """The ``scores`` per parameter combination and ``fold``, the best ``setting`` and its ``model`` refit on all folds."""

    scores: DataFrame
    setting: dict[str, Any]
    model: Model


def fit_chain(rows: DataFrame, *fits: Callable[[DataFrame], Model]) -> Chain:
    """Fit each step on the previous step's output. In a search, this stops held-out rows from leaking into a scaler."""
    steps = []
    for fit in fits:
        rows = steps[-1].transform(rows) if steps else rows
        steps.append(fit(rows))
    return Chain(steps)


def grid_search(
    folds_df: DataFrame,
    n_folds: int,
    fit: Callable[..., Model],
    param_grid: Mapping[str, Sequence],
    metric: Column,
    parallelism: int = 5,
) -> SearchResult:
    """Cross-validate ``fit(df, **params)`` for every combination in ``param_grid``, ``parallelism`` fits at a time.

    ``metric`` is an aggregate such as ``metrics.accuracy()``. Each score row has the parameters plus ``fold, n_rows,
    score, mean_score, is_best``. The highest mean score is selected, with ties going to the earlier combination. Folds
    without a score are excluded from the mean.
    """
    splits = [
        (folds_df.where(col("fold") != fold), folds_df.where(col("fold") == fold))
        for fold in range(n_folds)
    ]

    def fit_and_score(
        params: dict[str, Any], train_df: DataFrame, validation_df: DataFrame
    ) -> Row:
        return (
            fit(train_df, **params)
            .transform(validation_df)
            .agg(count("*"), metric)
            .first()
        )

    trials = (
        partial(fit_and_score, params, *split)
        for params, split in product(_expand_grid(param_grid), splits)
    )
    results = np.array(
        run_concurrently(folds_df.sparkSession, trials, parallelism), float
    )
    scores, best_params = rank_settings(folds_df.sparkSession, param_grid, *results.T)
    return SearchResult(scores, best_params, fit(folds_df, **best_params))


def rank_settings(
    spark: SparkSession,
    param_grid: Mapping[str, Sequence],
    n_rows: np.ndarray,
    scores: np.ndarray,
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the score table and best parameters, given fold sizes and scores ordered by combination, then fold."""
    param_maps = _expand_grid(param_grid)
    means = (
        np.ma.masked_invalid(scores.reshape(len(param_maps), -1)).mean(axis=1).round(14)
    )
    param_indices, folds = np.divmod(
        np.arange(len(scores), dtype=np.int32), len(scores) // len(param_maps)
    )
    columns = {
        name: [param_maps[index][name] for index in param_indices]
        for name in param_grid
    } | {
        "fold": folds,
        "n_rows": n_rows.astype(np.int64),
        "score": pa.array(scores, from_pandas=True),
        "mean_score": pa.array(means.filled(np.nan)[param_indices], from_pandas=True),
        "is_best": param_indices == means.argmax(),
    }
    return spark.createDataFrame(pa.table(columns)), param_maps[means.argmax()]


def _expand_grid(param_grid: Mapping[str, Sequence]) -> list[dict[str, Any]]:
    return [dict(zip(param_grid, values)) for values in product(*param_grid.values())]
