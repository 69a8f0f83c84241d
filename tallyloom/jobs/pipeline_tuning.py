"""Tune the hyperparameters of any ``pyspark.ml`` classifier using the library's reproducible stratified folds."""

from collections.abc import Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.param import Param
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame

from tallyloom.jobs.held_out import TuningOutcome
from tallyloom.operators.splits import (
    stratified_kfold,
    get_train_and_test,
    train_test_split,
)
from tallyloom.parallel.threads import MAX_CONCURRENT_CALLS
from tallyloom.parallel.workspace import checkpoint


def tune_pipeline(
    df: DataFrame,
    pipeline: Estimator,
    param_grid: Sequence[dict[Param, Any]],
    model_path: str,
    n_folds: int = 3,
    seed: int = 0,
) -> TuningOutcome:
    """Cross-validate the grid on the training set, save the refitted best model, then reload and test it.

    The scores have one row per param map, with its parameters, ``mean_accuracy``, ``accuracy_std`` and ``is_best``.
    """
    train, test = get_train_and_test(checkpoint(train_test_split(df, seed)))
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    cv = CrossValidator(
        estimator=pipeline, estimatorParamMaps=list(param_grid), evaluator=evaluator
    )
    cv.setParams(numFolds=n_folds, foldCol="fold", parallelism=MAX_CONCURRENT_CALLS)
    cv_model = cv.fit(checkpoint(stratified_kfold(train, n_folds, seed)))
    cv_model.bestModel.save(model_path)
    best_model = type(cv_model.bestModel).load(model_path)

    cv_results = {
        param.name: [param_map[param] for param_map in param_grid]
        for param in param_grid[0]
    } | {
        "mean_accuracy": cv_model.avgMetrics,
        "accuracy_std": cv_model.stdMetrics,
        "is_best": np.arange(len(param_grid)) == np.argmax(cv_model.avgMetrics),
    }
    scores = df.sparkSession.createDataFrame(pa.table(cv_results))
    return TuningOutcome(
        best_model, scores, evaluator.evaluate(best_model.transform(test))
    )
