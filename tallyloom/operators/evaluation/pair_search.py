"""Cross-validation of every scaler and classifier combination.

A trial is one scaler fitted with one fold held out. The scaled rows of all trials are unioned, so each
``ClassifierCandidate`` type is fitted and scored once across all trials. Other classifiers are fitted once per trial.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, lit, monotonically_increasing_id

from tallyloom.operators.evaluation.families import ClassifierCandidate
from tallyloom.operators.evaluation.selection import (
    Chain,
    Model,
    SearchResult,
    rank_settings,
)
from tallyloom.operators.features import get_num_features
from tallyloom.parallel.threads import run_concurrently
from tallyloom.parallel.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)

Candidates = Mapping[str, Callable[[DataFrame], Model]]
"""Functions that fit a model on a feature table, keyed by name."""


def search_pairs(
    folds_df: DataFrame, n_folds: int, scalers: Candidates, classifiers: Candidates
) -> SearchResult:
    """Run the equivalent of ``grid_search`` on accuracy over ``scaler`` and ``model``, each sorted alphabetically."""
    spark = folds_df.sparkSession
    fold_filters = [col("fold") == fold for fold in range(n_folds)]
    folds_df, metrics = checkpoint_with_metrics(
        folds_df, sizes=array(*map(count_if, fold_filters))
    )
    trials = list(product(sorted(scalers), fold_filters))
    fitted_scalers = run_concurrently(
        spark,
        (
            partial(scalers[name], folds_df.filter(~held_out))
            for name, held_out in trials
        ),
    )
    dfs_by_width = defaultdict(dict)
    for trial, (scaler, (_, held_out)) in enumerate(zip(fitted_scalers, trials)):
        scaled_df = scaler.transform(folds_df).select(
            "id", "features", "label", held_out.alias("held_out")
        )
        dfs_by_width[get_num_features(scaled_df)][trial] = scaled_df

    param_grid = {"scaler": sorted(scalers), "model": sorted(classifiers)}
    n_correct = np.zeros((len(classifiers), len(trials)))
    for trial_dfs in dfs_by_width.values():
        counts = _count_correct(list(trial_dfs.values()), classifiers)
        n_correct[:, list(trial_dfs)] = [counts[name] for name in param_grid["model"]]
    n_correct = (
        n_correct.reshape(len(classifiers), len(scalers), n_folds)
        .swapaxes(0, 1)
        .ravel()
    )
    n_rows = np.resize(metrics["sizes"], len(n_correct))
    scores, best_params = rank_settings(
        spark, param_grid, n_rows, n_correct / np.where(n_rows > 0, n_rows, np.nan)
    )
    scaler = scalers[best_params["scaler"]](folds_df)
    return SearchResult(
        scores,
        best_params,
        Chain([scaler, classifiers[best_params["model"]](scaler.transform(folds_df))]),
    )


def _count_correct(
    trial_dfs: Sequence[DataFrame], classifiers: Candidates
) -> dict[str, Sequence[int]]:
    """Count correct predictions on ``held_out`` rows per classifier and trial, after fitting on the remaining rows."""
    spark = trial_dfs[0].sparkSession
    by_type = defaultdict(dict)
    counts = {}

    def fit_and_score(fit: Callable[[DataFrame], Model], df: DataFrame) -> int:
        return (
            fit(df.filter("NOT held_out"))
            .transform(df.filter("held_out"))
            .filter("predicted = label")
            .count()
        )

    for name, fit in classifiers.items():
        if isinstance(fit, ClassifierCandidate):
            by_type[type(fit)][name] = fit
        else:
            counts[name] = run_concurrently(
                spark, (partial(fit_and_score, fit, df) for df in trial_dfs)
            )
    if by_type:
        union_df = reduce(
            DataFrame.union,
            (df.withColumn("trial", lit(trial)) for trial, df in enumerate(trial_dfs)),
        )
        union_df = union_df.coalesce(get_shuffle_partitions(spark))
        union_df = checkpoint(
            union_df.withColumn("probe", monotonically_increasing_id())
        )
        # Training rows keep their ids for tie-breaking. Held-out rows repeat per scaler, so they need new unique ids.
        split = union_df.filter("NOT held_out"), union_df.filter("held_out").withColumn(
            "id", col("probe")
        )
        tasks = (
            partial(cls.count_correct, candidates, *split, len(trial_dfs))
            for cls, candidates in by_type.items()
        )
        for type_counts in run_concurrently(spark, tasks):
            counts |= type_counts
    return counts
