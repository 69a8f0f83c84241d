"""Queries that fit and evaluate linear models, SVMs and decision trees."""

from fractions import Fraction

from pyspark.ml import Pipeline
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log10, when

from tallyloom.jobs import held_out, stored_classifiers
from tallyloom.jobs.pipeline_tuning import tune_pipeline
from tallyloom.ml.estimators import FeatureScaler, NeighborClassifier
from tallyloom.operators.evaluation import metrics, ridge_search
from tallyloom.operators.evaluation.families import LogisticCandidate, KnnCandidate
from tallyloom.operators.evaluation.grids import Grid, points_between, region_borders
from tallyloom.operators.evaluation.learning_curve import learning_curve
from tallyloom.operators.evaluation.selection import fit_chain
from tallyloom.operators.features import named_features
from tallyloom.operators.models import linear, svm
from tallyloom.operators.models.full_trees import fit_full_tree
from tallyloom.operators.models.logistic import fit_logistic
from tallyloom.operators.models.trees import fit_tree
from tallyloom.operators.profile import feature_stats
from tallyloom.operators.scaling import fit_minmax, fit_standard
from tallyloom.operators.splits import kfold, get_train_and_test, train_test_split
from tallyloom.parallel.small import local_table
from tallyloom.parallel.workspace import new_scratch_path
from tallyloom.plans.inputs import (
    SPECIMEN_FEATURES,
    read_dwellings,
    read_flagged_specimens,
    select_first_two_features,
    kept,
    read_specimens,
)

# Log-spaced values for hyperparameter searches.
SEARCHED_VALUES = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)


def linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a least-squares price model and return its coefficients (intercept as term -1) with train and test R^2."""
    model, *r2_scores = held_out.regress_linearly(
        read_dwellings(spark, folder, "price"), seed=42
    )
    kept(spark, "least-squares", model)
    rows = (
        (term, weight, *r2_scores)
        for term, weight in enumerate([model.intercept, *model.weights], start=-1)
    )
    return local_table(
        spark, rows, "term int, weight double, train_r2 double, test_r2 double"
    )


def ridge_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each dwelling's price with ridge regression on degree-2 polynomial features."""
    predictions_df = _fit_ridge_model(spark, folder).transform(
        read_dwellings(spark, folder, keep=("price",))
    )
    return predictions_df.selectExpr("id dwelling_id", "price", "predicted")


def extreme_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 25 lowest and 25 highest coefficients of the ridge price model."""
    return linear.extreme_coefficients(
        _fit_ridge_model(spark, folder).coefficients(spark)
    )


def score_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return cross-validation scores for a ridge price model by alpha and polynomial degree."""
    scores_df = ridge_search.ridge_scores(
        kfold(read_dwellings(spark, folder, "price"), 5), 5, SEARCHED_VALUES
    )
    return ridge_search.score_matrix(
        scores_df.withColumn("log_alpha", _log10_column("alpha")),
        "log_alpha",
        "degree",
        [1, 2],
    )


def regression_learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 20-fold learning curves for degree-2 ridge and least squares, with training sizes from 10% to 100%."""
    df = read_dwellings(spark, folder, "price")
    train_fractions = [
        Fraction(1, 10) + Fraction(9, 10) * step / 19 for step in range(20)
    ]
    terms = linear.Terms(fit_minmax(df), degree=2)
    return learning_curve(
        kfold(df, 20, seed=1),
        20,
        terms,
        {"ridge": 1.0, "least_squares": 0.0},
        train_fractions,
    )


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each specimen's probability of being flagged using logistic regression."""
    model = kept(spark, "logistic", fit_logistic(read_flagged_specimens(spark, folder)))
    predictions_df = model.transform(read_specimens(spark, folder, keep=("flagged",)))
    return predictions_df.selectExpr(
        "id specimen_id", "flagged", "margin", "probability", "predicted"
    )


def linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and evaluate linear SVMs for ``flagged`` at three regularisation strengths."""
    df = read_flagged_specimens(spark, folder)
    c_values = (0.01, 1, 100)
    hyperplanes_df = svm.evaluate_hyperplanes(
        df, svm.fit_linear_svms(df, c_values), c_values
    )
    weight_cols = named_features(SPECIMEN_FEATURES, prefix="w", vector="weights")
    return hyperplanes_df.select(
        _log10_column("c"), "n_rows", *weight_cols, "intercept", "objective", "accuracy"
    )


def rbf_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Classify held-out specimens with an RBF-kernel SVM."""
    train_df, test_df = get_train_and_test(
        train_test_split(read_specimens(spark, folder, "label"))
    )
    model = svm.fit_kernel_svm(train_df, c=1, gamma=0.1)
    return model.transform(test_df).selectExpr(
        "id specimen_id", "label", "predicted", "decision"
    )


def support_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the specimens on or inside the margin of an RBF SVM trained to predict ``flagged``."""
    df = select_first_two_features(read_flagged_specimens(spark, folder))
    margins_df = svm.fit_kernel_svm(df, c=1, gamma=0.1).with_margin(df)
    return svm.support_vectors(margins_df).withColumnRenamed("id", "specimen_id")


def svm_decision_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the margin of the RBF SVM for ``flagged`` on a 100 by 100 grid.

    Each grid line is a cross-section of the decision function.
    """
    df = select_first_two_features(read_flagged_specimens(spark, folder))
    margins_df = svm.fit_kernel_svm(df, c=1, gamma=0.1).with_margin(
        Grid.around(df, 100, padding=0.5).points(spark)
    )
    return margins_df.select("i", "j", "x", "y", "margin", "predicted")


def svm_cross_section(spark: SparkSession, folder: str) -> DataFrame:
    """Return an RBF SVM's margin at 100 points along y = 10, with predictions at thresholds 0 and -0.8."""
    train_df, _ = get_train_and_test(
        train_test_split(
            select_first_two_features(read_flagged_specimens(spark, folder))
        )
    )
    model = kept(
        spark, "cross-section-svm", svm.fit_kernel_svm(train_df, c=1, gamma=0.05)
    )
    stats = feature_stats(train_df)
    line_df = points_between(
        spark,
        (stats.minimum.min(), 10),
        (stats.maximum.max(), 10),
        100 if stats.rows else 0,
    )
    decision_exprs = (
        "margin decision",
        "int(margin > 0) predicted",
        "int(margin > -0.8) predicted_low",
    )
    return model.with_margin(line_df).selectExpr(
        "int(id) i", "features[0] x", "features[1] y", *decision_exprs
    )


def threshold_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare an RBF SVM's false negatives and false positives at decision thresholds 0 and -0.8."""
    train_df, test_df = get_train_and_test(
        train_test_split(
            select_first_two_features(read_flagged_specimens(spark, folder))
        )
    )
    return metrics.threshold_decisions(
        svm.fit_kernel_svm(train_df, c=1, gamma=0.05).with_margin(test_df), [0, -0.8]
    )


def svm_grid_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate 36 combinations of C and gamma, refit the best SVM, and score it on a held-out test set."""
    df = read_specimens(spark, folder, "label")
    model, scores_df, test_accuracy = held_out.tune_kernel_classifier(
        df, costs=SEARCHED_VALUES, gammas=SEARCHED_VALUES
    )
    kept(spark, "best-svm", model)
    scores_df.write.parquet(new_scratch_path(spark, "svm-scores"))
    fold_cols = ("fold", "n_rows", "accuracy", "mean_accuracy", "is_best")
    return scores_df.select(
        _log10_column("c"),
        _log10_column("gamma"),
        *fold_cols,
        _test_accuracy_if_best(test_accuracy),
    )


def svm_gamma_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Classify held-out specimens with RBF SVMs at six gamma values.

    The kernels range from wider than the data range to narrower than the spacing between samples.
    """
    predictions_df = held_out.sweep_kernel_widths(
        read_specimens(spark, folder, "label"), SEARCHED_VALUES
    ).predictions
    return predictions_df.select(
        _log10_column("gamma"),
        col("id").alias("specimen_id"),
        "label",
        "predicted",
        "accuracy",
    )


def model_selection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate three scaling options with four classifiers for ``flagged``, then refit and test the best pair."""
    scalers = {"none": fit_chain, "standard": fit_standard, "minmax": fit_minmax}
    classifiers = {f"knn_{k}": KnnCandidate(k) for k in (1, 3, 9)} | {
        "logistic": LogisticCandidate()
    }
    model, scores_df, test_accuracy = held_out.select_classifier(
        read_flagged_specimens(spark, folder), scalers, classifiers
    )
    kept(spark, "best-classifier", model)
    accuracy_df = scores_df.withColumnsRenamed(
        {"score": "accuracy", "mean_score": "mean_accuracy"}
    )
    return accuracy_df.select("*", _test_accuracy_if_best(test_accuracy))


def pipeline_tuning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tune a ``pyspark.ml`` pipeline of a scaler and a k-NN classifier, then save, reload and test the best model."""
    scaler = FeatureScaler()
    knn = NeighborClassifier()
    param_grid = (
        ParamGridBuilder()
        .addGrid(scaler.method, ["minmax", "standard"])
        .addGrid(knn.k, [1, 9])
        .build()
    )
    df = read_specimens(spark, folder, "label")
    model_path = new_scratch_path(spark, "pipeline")
    _, scores_df, test_accuracy = tune_pipeline(
        df, Pipeline(stages=[scaler, knn]), param_grid, model_path
    )
    return scores_df.withColumnRenamed("method", "scaler").select(
        "*", _test_accuracy_if_best(test_accuracy)
    )


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Return each specimen's leaf and prediction at maximum tree depths of 1, 2 and 9."""
    df = read_specimens(spark, folder, "label")
    predictions_df = fit_tree(df, max_depth=9).transform_at(df, [1, 2, 9])
    return predictions_df.selectExpr(
        "max_depth", "id specimen_id", "label", "leaf_id", "predicted"
    )


def tree_explain(spark: SparkSession, folder: str) -> DataFrame:
    """Return the split and class counts for each node of a decision tree with maximum depth 9."""
    return fit_tree(read_specimens(spark, folder, "label"), max_depth=9).explain(spark)


def full_tree_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a decision tree with no depth limit, write its nodes, and return each specimen's leaf and prediction."""
    tree = fit_full_tree(read_specimens(spark, folder, "label"))
    tree.nodes().write.parquet(new_scratch_path(spark, "tree-nodes"))
    predictions_df = tree.transform(read_specimens(spark, folder, keep=("label",)))
    return predictions_df.selectExpr(
        "id specimen_id", "label", "leaf_path", "predicted"
    )


def stored_models_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a scaled k-NN classifier and a fully grown tree, then reload them to classify unlabelled specimens."""
    models_path = new_scratch_path(spark, "classifiers")
    stored_classifiers.train_and_save_classifiers(
        read_specimens(spark, folder, "label"), models_path
    )
    unlabelled_df = read_specimens(spark, folder, keep=("label",)).filter(
        col("label").isNull()
    )
    return stored_classifiers.predict_with_saved_classifiers(
        unlabelled_df, models_path
    ).withColumnRenamed("id", "specimen_id")


def tree_feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature importances of a fully grown decision tree fitted on the specimens."""
    return fit_full_tree(read_specimens(spark, folder, "label")).importances()


def tree_region_borders(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a tree on the first two features and return the points of a 1000 by 1000 grid on its leaf boundaries."""
    df = select_first_two_features(read_specimens(spark, folder, "label"))
    predictions_df = fit_tree(df, max_depth=9).transform(
        Grid.around(df, 1_000).points(spark)
    )
    return region_borders(
        predictions_df.select("i", "j", "x", "y", "leaf_id", "predicted"), "leaf_id"
    )


def _fit_ridge_model(spark: SparkSession, folder: str) -> linear.LinearModel:
    """Fit min-max scaling on all dwellings, then fit and save a ridge model on those with a price."""
    terms = linear.Terms(fit_minmax(read_dwellings(spark, folder)), degree=2)
    return kept(
        spark,
        "ridge",
        linear.fit_linear(read_dwellings(spark, folder, "price"), alpha=1, terms=terms),
    )


def _log10_column(col_name: str) -> Column:
    return F.round(log10(col_name)).cast("int").alias(f"log_{col_name}")


def _test_accuracy_if_best(test_accuracy: float | None) -> Column:
    return when(col("is_best"), test_accuracy).cast("double").alias("test_accuracy")
