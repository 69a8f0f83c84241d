"""Train and save classifiers, then load them for batch inference in later runs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from tallyloom.model_store import load_model, save_model
from tallyloom.operators.evaluation.selection import fit_chain
from tallyloom.operators.models.full_trees import fit_full_tree
from tallyloom.operators.models.knn import KnnClassifier
from tallyloom.operators.scaling import fit_standard
from tallyloom.parallel.threads import run_concurrently

NEIGHBOR_MODEL_FILE = "neighbors.json"
TREE_MODEL_FILE = "tree.json"


def train_and_save_classifiers(train: DataFrame, model_dir: str) -> None:
    """Train and save a 1-NN classifier on standardised features and a fully grown decision tree on raw features."""
    spark = train.sparkSession

    def train_and_save_knn() -> None:
        pipeline = fit_chain(train, fit_standard, partial(KnnClassifier.fit, ks=[1]))
        save_model(spark, pipeline, f"{model_dir}/{NEIGHBOR_MODEL_FILE}")

    def train_and_save_tree() -> None:
        save_model(spark, fit_full_tree(train), f"{model_dir}/{TREE_MODEL_FILE}")

    run_concurrently(spark, [train_and_save_knn, train_and_save_tree])


def predict_with_saved_classifiers(df: DataFrame, model_dir: str) -> DataFrame:
    """Return ``id, neighbor_id, neighbor_label, distance, leaf_path, tree_label`` using only the saved models.

    Each prediction is independent of the other rows in the batch. Models trained on empty data return no rows.
    """
    scaler, classifier = load_model(
        df.sparkSession, f"{model_dir}/{NEIGHBOR_MODEL_FILE}"
    ).steps
    tree_predictions = load_model(
        df.sparkSession, f"{model_dir}/{TREE_MODEL_FILE}"
    ).transform(df.select("id", "features"))
    neighbors = classifier.index.search(scaler.transform(tree_predictions)).withColumn(
        "nearest", get("neighbors", 0)
    )
    return neighbors.selectExpr(
        "id",
        "nearest.id neighbor_id",
        "nearest.label neighbor_label",
        "sqrt(nearest.squared_distance) distance",
        "leaf_path",
        "predicted tree_label",
    )
