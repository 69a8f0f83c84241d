"""An ``Estimator`` for each model type.

Feature transformers overwrite the ``features`` column, and the other models add a ``prediction`` column. Set
``outputCol`` to use a different name.
"""

from pyspark.sql import DataFrame

from tallyloom.ml.stages import FeatureEstimator, make_param
from tallyloom.operators import scaling
from tallyloom.operators.clustering.kmeans import fit_kmeans
from tallyloom.operators.decomposition.pca import fit_pca
from tallyloom.operators.decomposition.wide_pca import fit_leading_pca
from tallyloom.operators.evaluation.selection import Model
from tallyloom.operators.models.full_trees import fit_full_tree
from tallyloom.operators.models.knn import KnnClassifier, KnnRegressor
from tallyloom.operators.models.linear import fit_linear
from tallyloom.operators.models.logistic import fit_logistic
from tallyloom.operators.models.svm import fit_kernel_svm
from tallyloom.operators.models.trees import fit_tree

SCALINGS = {
    "standard": scaling.fit_standard,
    "minmax": scaling.fit_minmax,
    "robust": scaling.fit_robust,
}


class FeatureScaler(FeatureEstimator):
    """Scales each feature."""

    method = make_param("method", str, f"one of {', '.join(SCALINGS)}")
    defaults, is_supervised, result = {"method": "standard"}, False, "features"

    def fit_rows(self, rows: DataFrame, method: str) -> Model:
        if method not in SCALINGS:
            raise ValueError(f"the method must be {self.method.doc}, not {method!r}")
        return SCALINGS[method](rows)


class PrincipalComponents(FeatureEstimator):
    """Centres the features and projects them onto the top ``k`` principal components."""

    k = make_param("k", int, "the number of components")
    exact = make_param(
        "exact",
        bool,
        "whether to form the whole covariance matrix; turn it off for very wide rows",
    )
    defaults, is_supervised, result = {"k": 2, "exact": True}, False, "features"

    def fit_rows(self, rows: DataFrame, k: int, exact: bool) -> Model:
        return fit_pca(rows).leading(k) if exact else fit_leading_pca(rows, k)


class KMeansClusterer(FeatureEstimator):
    """Predicts the index of the nearest of ``k`` cluster centroids."""

    k = make_param("k", int, "the number of clusters")
    defaults, is_supervised, result = {"k": 3}, False, "cluster"

    def fit_rows(self, rows: DataFrame, k: int) -> Model:
        return fit_kmeans(rows, k).after


class NeighborClassifier(FeatureEstimator):
    """Predicts the most common label among the exact ``k`` nearest neighbours."""

    k = make_param("k", int, "the number of neighbours")
    defaults = {"k": 5}

    def fit_rows(self, rows: DataFrame, k: int) -> Model:
        return KnnClassifier.fit(_with_integer_labels(rows), [k])


class NeighborRegressor(FeatureEstimator):
    """Predicts the mean label of the exact ``k`` nearest neighbours."""

    k = make_param("k", int, "the number of neighbours")
    defaults = {"k": 5}

    def fit_rows(self, rows: DataFrame, k: int) -> Model:
        return KnnRegressor.fit(rows, [k])


class RidgeRegressor(FeatureEstimator):
    """Fits least-squares linear regression with L2 regularisation."""

    alpha = make_param("alpha", float, "the penalty; 0 gives plain least squares")
    defaults = {"alpha": 1.0}

    def fit_rows(self, rows: DataFrame, alpha: float) -> Model:
        return fit_linear(rows, alpha)


class LogisticClassifier(FeatureEstimator):
    """Predicts a binary label (0 or 1) using logistic regression."""

    c = make_param("c", float, "the cost of the loss against the squared weights")
    defaults = {"c": 1.0}

    def fit_rows(self, rows: DataFrame, c: float) -> Model:
        return fit_logistic(rows, c)


class SupportVectorClassifier(FeatureEstimator):
    """Predicts the label using RBF-kernel SVMs with one-vs-one voting."""

    c = make_param("c", float, "the cost of a row inside the margin")
    gamma = make_param("gamma", float, "the kernel is exp(-gamma * squared distance)")
    defaults = {"c": 1.0, "gamma": 0.1}

    def fit_rows(self, rows: DataFrame, c: float, gamma: float) -> Model:
        return fit_kernel_svm(_with_integer_labels(rows), c, gamma)


class TreeClassifier(FeatureEstimator):
    """Fits a decision tree using Gini impurity and predicts the most common label in each leaf."""

    depth = make_param(
        "depth", int, "the most levels of splits; 0 grows the tree in full"
    )
    defaults = {"depth": 0}

    def fit_rows(self, rows: DataFrame, depth: int) -> Model:
        return (
            fit_tree(_with_integer_labels(rows), depth)
            if depth
            else fit_full_tree(_with_integer_labels(rows))
        )


def _with_integer_labels(rows: DataFrame) -> DataFrame:
    """Cast ``label`` to an integer, since ``pyspark.ml`` stores class labels as doubles."""
    return rows.withColumn("label", rows["label"].cast("int"))
