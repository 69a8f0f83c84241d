"""Adapters between feature tables and the column-based ``pyspark.ml`` API."""

from abc import abstractmethod
from typing import Any, ClassVar

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, lit, mode, struct, when

from tallyloom.functions.vectors import is_valid_vector
from tallyloom.model_store import load_model, save_model
from tallyloom.operators.evaluation import selection
from tallyloom.operators.features import feature_table

TYPE_CONVERTERS = {
    bool: TypeConverters.toBoolean,
    int: TypeConverters.toInt,
    float: TypeConverters.toFloat,
    str: TypeConverters.toString,
}


def make_param(name: str, value_type: type, doc: str) -> Param:
    """Create a typed ``Param`` for use as a class attribute."""
    return Param(Params._dummy(), name, doc, TYPE_CONVERTERS[value_type])


class _ColumnParams(HasFeaturesCol, HasLabelCol, HasOutputCol):
    idCol = make_param(
        "idCol", str, "the column of unique whole-number ids, which break ties"
    )


class FeatureEstimator(
    Estimator, _ColumnParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Base estimator that fits a tallyloom model on an array or vector column. Accepts all params as keywords.

    Training uses only rows with the most common feature count, finite feature values and, if supervised, a label.
    """

    defaults: ClassVar[dict[str, Any]] = {}
    is_supervised: ClassVar[bool] = True
    result: ClassVar[str] = "predicted"

    def __init__(self, **kwargs: Any):
        super().__init__()
        self._setDefault(
            idCol="id",
            outputCol="features" if self.result == "features" else "prediction",
        )
        self._setDefault(**self.defaults)._set(**kwargs)

    @abstractmethod
    def fit_rows(self, rows: DataFrame, **params: Any) -> selection.Model:
        """Fit a model on a feature table, using the current value of each parameter in ``defaults``."""

    def _fit(self, dataset: DataFrame) -> "FittedStage":
        label_col = self.getLabelCol() if self.is_supervised else None
        features_df = _with_array_features(self, dataset).withColumn(
            "label", col("source")[label_col] if label_col else lit(0)
        )
        width = dataset.schema[self.getFeaturesCol()].metadata.get("width")
        width = (
            width
            or features_df.agg(
                mode(array_size("features"), deterministic=True)
            ).first()[0]
        )
        if not width:
            raise ValueError(f"there are no {self.getFeaturesCol()} to fit on")
        train_df = feature_table(
            features_df, "id", "features", width, label_col and "label"
        )
        stage = FittedStage(
            self.fit_rows(
                train_df, **{name: self.getOrDefault(name) for name in self.defaults}
            )
        )
        return self._copyValues(stage)._set(width=width, result=self.result)


class FittedStage(Model, _ColumnParams, MLReadable, MLWritable):
    """Pipeline stage that writes the wrapped ``model``'s output to ``outputCol``, or null for invalid features.

    Predictions are doubles, as Spark's evaluators expect. Output features are vectors if the input features were.
    """

    width = make_param(
        "width", int, "the number of features that the model was fitted on"
    )
    result = make_param(
        "result", str, "the column of the library model that becomes the output"
    )

    def __init__(self, model: selection.Model | None = None):
        super().__init__()
        self.model = model

    def write(self) -> DefaultParamsWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StageReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features_df, (width, result_col) = _with_array_features(self, dataset), map(
            self.getOrDefault, ("width", "result")
        )
        transformed_df = self.model.transform(
            feature_table(features_df, "id", "features", width, keep=["source"])
        )
        output = col(result_col)
        metadata = transformed_df.schema[result_col].metadata
        if result_col != "features":
            output = output.cast("double")
        elif _has_vectors(self, dataset):
            output = array_to_vector(output)
        invalid_df = features_df.filter(
            ~is_valid_vector("features", width).eqNullSafe(True)
        ).select("source")
        combined_df = transformed_df.select(
            "source", output.alias("output")
        ).unionByName(invalid_df, allowMissingColumns=True)
        passthrough_fields = (
            field for field in dataset.schema if field.name != self.getOutputCol()
        )
        columns = (
            col("source")[field.name].alias(field.name, metadata=field.metadata)
            for field in passthrough_fields
        )
        return combined_df.select(
            *columns, col("output").alias(self.getOutputCol(), metadata=metadata)
        )


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        save_model(self.sparkSession, self.instance.model, f"{path}/model.json")
        super().saveImpl(path)


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> FittedStage:
        stage = super().load(path)
        stage.model = load_model(self.sparkSession, f"{path}/model.json")
        return stage


def _has_vectors(stage: _ColumnParams, dataset: DataFrame) -> bool:
    return isinstance(dataset.schema[stage.getFeaturesCol()].dataType, VectorUDT)


def _with_array_features(stage: _ColumnParams, dataset: DataFrame) -> DataFrame:
    """Return ``id, features`` plus the input row, nested in ``source`` to avoid name collisions with model columns."""
    features = col(stage.getFeaturesCol())
    if _has_vectors(stage, dataset):
        features = when(features.isNotNull(), vector_to_array(features))
    row_id = col(stage.getOrDefault("idCol")).alias("id")
    return dataset.select(
        row_id,
        features.cast("array<double>").alias("features"),
        struct("*").alias("source"),
    )
