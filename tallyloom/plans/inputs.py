"""Input feature tables for the machine-learning queries."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from tallyloom.model_store import save_model
from tallyloom.operators.features import feature_table, select_features
from tallyloom.parallel.workspace import new_scratch_path
from tallyloom.sources.tables import read_table

SPECIMEN_FEATURES = 4
DWELLING_FEATURES = 13
IMAGE_PIXELS = 120

Model = TypeVar("Model")


def read_specimens(
    spark: SparkSession,
    folder: str,
    label_col: str | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Read specimens with four finite features and, if ``label_col`` is given, a label."""
    df = read_table(spark, folder, "specimens")
    return feature_table(
        df, "specimen_id", "features", SPECIMEN_FEATURES, label_col, keep
    )


def read_flagged_specimens(spark: SparkSession, folder: str) -> DataFrame:
    """Read specimens with ``flagged`` as the label, keeping only rows where it is 0 or 1."""
    return read_specimens(spark, folder, "flagged").filter(col("label").isin(0, 1))


def read_dwellings(
    spark: SparkSession,
    folder: str,
    label_col: str | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Read dwellings with 13 finite features. The first two are location coordinates."""
    df = read_table(spark, folder, "dwellings")
    return feature_table(
        df, "dwelling_id", "features", DWELLING_FEATURES, label_col, keep
    )


def read_images(
    spark: SparkSession, folder: str, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Read greyscale images with their 120 pixels as features."""
    return feature_table(
        read_table(spark, folder, "images"),
        "image_id",
        "pixels",
        IMAGE_PIXELS,
        keep=keep,
    )


def points(spark: SparkSession, folder: str) -> DataFrame:
    """Read 2D points with their coordinates as features."""
    df = read_table(spark, folder, "points").withColumn("place", array("x", "y"))
    return feature_table(df, "point_id", "place", 2)


def select_first_two_features(df: DataFrame) -> DataFrame:
    """Select the first two features, which are the axes of every 2D plot."""
    return select_features(df, [0, 1])


def kept(spark: SparkSession, name: str, model: Model) -> Model:
    """Save a fitted model to a new scratch path for later use and return the model."""
    save_model(spark, model, f"{new_scratch_path(spark, name)}/model.json")
    return model
