"""Validation of nearest-neighbour classifiers, sharing one neighbour search across all ``k`` values or folds."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, explode, expr, lit, when

from tallyloom.functions.vectors import array_from_exprs, literal
from tallyloom.operators.features import get_num_features, with_features
from tallyloom.operators.models.knn import KnnClassifier
from tallyloom.operators.profile import feature_stats_by

TEST_FOLD = -1


def validation_curve(split_df: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Compute train and test accuracy for each ``k``, split by ``role``. A training row counts as its own neighbour."""
    predictions = KnnClassifier.fit(split_df.filter("role = 'train'"), ks).transform(
        split_df
    )
    is_correct = (col("predicted") == col("label")).cast("int")
    role_filters = {role: col("role") == role for role in ("train", "test")}
    return predictions.groupBy("k").agg(
        *(
            avg(when(condition, is_correct)).alias(f"{role}_accuracy")
            for role, condition in role_filters.items()
        ),
        *(
            count_if(condition).alias(f"n_{role}")
            for role, condition in role_filters.items()
        ),
    )


def scaled_cross_validation(
    folds_df: DataFrame, test_df: DataFrame, n_folds: int, k: int
) -> DataFrame:
    """Cross-validate a pipeline of standard scaling and k-NN classification, then score the test set.

    Each ``fold`` is scored with a scaler and neighbours from the other folds only, to prevent data leakage.
    The test set is scored using all folds and reported as ``TEST_FOLD``.
    """
    n_features = get_num_features(folds_df)
    fit_ids = list(range(TEST_FOLD, n_folds))
    train_df = folds_df.withColumn("fit", explode(lit(fit_ids))).filter("fit != fold")
    eval_df = folds_df.unionByName(
        test_df.withColumn("fold", lit(TEST_FOLD))
    ).withColumnRenamed("fold", "fit")

    def lookup_by_fit(values: np.ndarray) -> str:
        return f"array({', '.join(map(literal, values))})[fit - {TEST_FOLD}]"

    stats_by_fit = feature_stats_by(train_df, "fit", fit_ids)
    means = np.transpose([stats.mean for stats in stats_by_fit])
    stds = np.transpose(
        [np.where(stats.std == 0, 1, stats.std) for stats in stats_by_fit]
    )
    scaled = array_from_exprs(
        f"(features[{i}] - {lookup_by_fit(means[i])}) / {lookup_by_fit(stds[i])}"
        for i in range(n_features)
    )

    model = KnnClassifier.fit(
        with_features(train_df, scaled, n_features), [k], by="fit"
    )
    by_fold = model.transform(with_features(eval_df, scaled, n_features)).groupBy(
        col("fit").alias("fold")
    )
    counts = by_fold.agg(
        count("*").alias("n_rows"),
        expr("count_if(predicted = label)").alias("n_correct"),
    )
    return counts.withColumn("accuracy", col("n_correct") / col("n_rows"))
