"""Tests of the library's models as ``pyspark.ml`` pipeline stages."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql.functions import expr

from tallyloom.ml import estimators
from tallyloom.operators.evaluation.families import KnnCandidate
from tallyloom.operators.evaluation.pair_search import search_pairs
from tallyloom.operators.scaling import fit_standard
from tallyloom.parallel.workspace import OBSERVE_KEY
from tests.support import features, to_sorted_pandas, collect_sorted_rows, table


def test_cross_validator_matches_search_pairs_and_can_be_saved(spark, tmp_path):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(200, 2)) * [1, 1_000]
    labels = (points[:, 0] + rng.normal(0, 0.5, 200) > 0).astype(int)
    folds_df = features(spark, points, labels).withColumn("fold", expr("int(id % 2)"))
    knn = estimators.NeighborClassifier()
    cv_model = CrossValidator(
        estimator=Pipeline(stages=[estimators.FeatureScaler(), knn]),
        estimatorParamMaps=ParamGridBuilder().addGrid(knn.k, [1, 7]).build(),
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        numFolds=2,
        foldCol="fold",
    ).fit(folds_df)
    expected = search_pairs(
        folds_df,
        2,
        {"standard": fit_standard},
        {str(k): KnnCandidate(k) for k in (1, 7)},
    )
    assert_allclose(
        cv_model.avgMetrics,
        to_sorted_pandas(expected.scores.where("fold = 0"), "model").mean_score,
    )

    cv_model.save(f"{tmp_path}/tuned")
    predictions_df = CrossValidatorModel.load(f"{tmp_path}/tuned").transform(folds_df)
    assert collect_sorted_rows(
        predictions_df, "id", "prediction"
    ) == collect_sorted_rows(expected.model.transform(folds_df), "id", "predicted")


@pytest.mark.parametrize(
    "kind, settings",
    [
        (estimators.NeighborClassifier, {"k": 1}),
        (estimators.NeighborRegressor, {"k": 2}),
        (estimators.RidgeRegressor, {"alpha": 0}),
        (estimators.LogisticClassifier, {"c": 10}),
        (estimators.SupportVectorClassifier, {"gamma": 0.05}),
        (estimators.TreeClassifier, {}),
        (estimators.KMeansClusterer, {"k": 2}),
    ],
)
def test_reloaded_stage_preserves_all_rows_and_columns(spark, tmp_path, kind, settings):
    rows = [
        (key, [10.0 * (key > 3), key % 2 / 10], float(key > 3), "kept")
        for key in range(8)
    ]
    rows += [
        (8, None, 1.0, "kept"),
        (9, [1.0], 0.0, "kept"),
        (10, [np.nan, 1.0], 0.0, "kept"),
    ]
    dataset = table(
        spark,
        [*rows, (11, [10.0, 0.0], None, "kept")],
        "key int, x array<double>, y double, id string",
    )
    kind(
        idCol="key", featuresCol="x", labelCol="y", outputCol="answer", **settings
    ).save(f"{tmp_path}/estimator")
    Pipeline(stages=[kind.load(f"{tmp_path}/estimator")]).fit(dataset).save(
        f"{tmp_path}/model"
    )
    actual = to_sorted_pandas(
        PipelineModel.load(f"{tmp_path}/model").transform(dataset), "key"
    )
    assert list(actual) == [*dataset.columns, "answer"] and set(actual.id) == {"kept"}
    # Cluster IDs are arbitrary, so compare them relative to the first row's cluster.
    predictions = (
        (actual.answer - actual.answer[0]).abs()
        if kind is estimators.KMeansClusterer
        else actual.answer
    )
    assert_allclose(predictions, [0] * 4 + [1] * 4 + [np.nan] * 3 + [1], atol=1e-9)


def test_vector_columns_interoperate_with_builtin_spark_stages(spark):
    session = spark.newSession()
    session.conf.set(OBSERVE_KEY, "false")
    dataset = session.range(40).selectExpr(
        "id", "id * 100D AS a", "id % 3 AS b", "double(id >= 20) AS label"
    )
    feature_stages = [
        VectorAssembler(inputCols=["a", "b"], outputCol="features"),
        estimators.PrincipalComponents(k=1, exact=False),
        estimators.FeatureScaler(method="minmax"),
    ]
    stages = [
        *feature_stages,
        estimators.NeighborClassifier(k=1, outputCol="vote"),
        LogisticRegression(maxIter=5),
    ]
    predictions_df = Pipeline(stages=stages).fit(dataset).transform(dataset)
    assert predictions_df.where("prediction = label AND vote = label").count() == 40
    with pytest.raises(ValueError, match="one of standard"):
        estimators.FeatureScaler(method="other").fit(predictions_df)
