"""Save and load fitted models for use in other batch or streaming jobs.

A model is stored as a JSON file. State that scales with the data, such as full-tree nodes, neighbour index rows or
support vectors, is written by the executors to sidecar Parquet tables and stays there when the model is loaded.
"""

import json
from dataclasses import fields
from itertools import count
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.functions.arrays import build_list_array
from tallyloom.operators.clustering.density_model import KernelDensity
from tallyloom.operators.clustering.kmeans import KMeansModel
from tallyloom.operators.decomposition.nmf import NmfModel
from tallyloom.operators.decomposition.pca import PcaModel
from tallyloom.operators.evaluation.selection import Chain
from tallyloom.operators.models.duels import Duels
from tallyloom.operators.models.full_trees import FullTree
from tallyloom.operators.models.kernel_map import KernelMap
from tallyloom.operators.models.knn import KnnClassifier, KnnRegressor
from tallyloom.operators.models.linear import LinearModel, Terms
from tallyloom.operators.models.logistic import Hyperplane, LogisticModel
from tallyloom.operators.models.sparse_ridge import SparseRidge
from tallyloom.operators.models.svm import KernelSvm, NarrowKernelSvm
from tallyloom.operators.models.trees import DecisionTree, Node
from tallyloom.operators.neighbors.approximate import (
    Approximate,
    NestedCells,
    VoronoiCells,
)
from tallyloom.operators.neighbors.cells import SpaceCells
from tallyloom.operators.neighbors.exact import Exact
from tallyloom.operators.neighbors.index import NeighborIndex
from tallyloom.operators.neighbors.kdtree import KdTree
from tallyloom.operators.scaling import Scaler
from tallyloom.sources.files import escape_glob, read_text, write_text

TRANSFORMERS = (KernelDensity, KMeansModel, NeighborIndex, NmfModel, PcaModel, Scaler)
CLASSIFIERS = (
    DecisionTree,
    FullTree,
    Hyperplane,
    KernelSvm,
    KnnClassifier,
    LogisticModel,
    NarrowKernelSvm,
)
REGRESSORS = (KnnRegressor, LinearModel, SparseRidge)
MODEL_COMPONENTS = (
    Approximate,
    Chain,
    Duels,
    Exact,
    KdTree,
    KernelMap,
    NestedCells,
    Node,
    SpaceCells,
    Terms,
    VoronoiCells,
)

# Deserialization is restricted to this allowlist, so a model file cannot execute arbitrary code.
MODEL_REGISTRY = {
    cls.__name__: cls
    for cls in TRANSFORMERS + CLASSIFIERS + REGRESSORS + MODEL_COMPONENTS
}

# Larger arrays are written to a table, with up to this many values per row.
MAX_INLINE_VALUES = 1 << 17


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    """Save a model of a ``MODEL_REGISTRY`` class to a new file, created only after its sidecar tables are written."""
    table_ids = count()

    def write_table(
        df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> dict[str, Any]:
        name = f"table-{next(table_ids)}"
        partitioned_df = df.repartition(*partition_by) if partition_by else df
        partitioned_df.write.partitionBy(*partition_by).parquet(f"{path}.{name}")
        return {"type": "table", "name": name, "schema": df.schema.json()}

    def encode(value: Any, partition_by: tuple[str, ...] = ()) -> Any:
        match value:
            case np.generic():
                return value.item()
            case None | bool() | int() | float() | str():
                return value
            case list() | tuple():
                return [encode(item) for item in value]
            case dict():
                return {"type": "mapping", "items": encode(list(value.items()))}
            case DataFrame():
                return write_table(value, partition_by)
            case np.ndarray():
                flat = value.ravel()
                values = (
                    flat.tolist()
                    if flat.size <= MAX_INLINE_VALUES
                    else write_table(_array_to_dataframe(spark, flat))
                )
                return {"type": "array", "shape": value.shape, "values": values}
            case NeighborIndex():
                value = value.packed_by_cell()
        if type(value).__name__ not in MODEL_REGISTRY:
            raise TypeError(f"cannot save a {type(value).__name__}")
        encoded_fields = {
            field.name: encode(getattr(value, field.name), **field.metadata)
            for field in fields(value)
        }
        return {"type": type(value).__name__, **encoded_fields}

    write_text(spark, path, json.dumps(encode(model)))


def load_model(spark: SparkSession, path: str) -> Any:
    """Load a model written by ``save_model``, without refitting it or scanning tables that scale with the data."""

    def decode(record: dict[str, Any]) -> Any:
        match type_name := record.pop("type"):
            case "mapping":
                return dict(record["items"])
            case "table":
                schema = StructType.fromJson(json.loads(record["schema"]))
                return (
                    spark.read.schema(schema)
                    .parquet(escape_glob(f"{path}.{record['name']}"))
                    .select(schema.names)
                )
            case "array":
                values = record["values"]
                return np.reshape(
                    values if isinstance(values, list) else _dataframe_to_array(values),
                    record["shape"],
                )
        return MODEL_REGISTRY[type_name](**record)

    return json.loads(read_text(spark, path), object_hook=decode)


def _array_to_dataframe(spark: SparkSession, values: np.ndarray) -> DataFrame:
    offsets = np.arange(0, len(values), MAX_INLINE_VALUES)
    chunks = build_list_array(pa.array(values), np.diff(offsets, append=len(values)))
    return spark.createDataFrame(pa.table({"start": offsets, "values": chunks}))


def _dataframe_to_array(chunks_df: DataFrame) -> np.ndarray:
    return (
        chunks_df.toArrow()
        .sort_by("start")["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )
