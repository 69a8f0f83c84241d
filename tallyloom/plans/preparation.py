"""Queries that profile, split and scale feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer

from tallyloom.operators import aggregates, features, profile, scaling, splits
from tallyloom.plans.inputs import SPECIMEN_FEATURES, read_dwellings, read_specimens
from tallyloom.sources.tables import read_table


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count images per subject, keeping subjects with more than one."""
    counts = aggregates.label_counts(
        read_table(spark, folder, "images"), "subject_id", min_size=2
    )
    return counts.withColumnRenamed("size", "n_images")


def dominant_label_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent label per site and its percentage."""
    specimens = read_table(spark, folder, "specimens").filter(
        "site_id IS NOT NULL AND label IS NOT NULL"
    )
    return aggregates.dominant_category(
        specimens, "site_id", ["label"]
    ).withColumnRenamed("n_category", "n_label")


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the range, mean and standard deviation per dwelling feature and across all features."""
    return profile.feature_profile(read_dwellings(spark, folder))


def feature_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 20-bin histogram of each specimen feature."""
    return profile.feature_histogram(read_specimens(spark, folder))


def feature_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 20x20 histogram per class for each pair of specimen features."""
    return profile.feature_pair_counts(read_specimens(spark, folder, "label"))


def approx_feature_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quartiles of each dwelling feature."""
    return profile.approximate_quartiles(read_dwellings(spark, folder))


def head_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five raw specimen rows, with one column per feature."""
    head = features.head_rows(
        read_table(spark, folder, "specimens"), order="specimen_id"
    )
    return head.select(
        "position", "specimen_id", *features.named_features(SPECIMEN_FEATURES), "label"
    )


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out a random 25% of the dwellings as a test set."""
    return splits.train_test_split(_read_dwelling_ids(spark, folder)).withColumnRenamed(
        "id", "dwelling_id"
    )


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out 25% of the specimens as a test set, stratified by label."""
    return splits.stratified_split(
        _read_specimen_ids(spark, folder, "label")
    ).selectExpr("id specimen_id", "label", "role")


def three_way_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the specimens into training (60%), validation (15%) and test (25%) sets."""
    return splits.three_way_split(_read_specimen_ids(spark, folder)).withColumnRenamed(
        "id", "specimen_id"
    )


def kfold(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each dwelling to one of 5 contiguous folds and one of 20 shuffled folds."""
    contiguous_folds = splits.kfold(_read_dwelling_ids(spark, folder), 5)
    return splits.kfold(
        contiguous_folds, 20, seed=1, name="shuffled_fold"
    ).withColumnRenamed("id", "dwelling_id")


def stratified_kfold(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the specimens to three folds, stratified by label."""
    folds = splits.stratified_kfold(_read_specimen_ids(spark, folder, "label"), 3)
    return folds.selectExpr("id specimen_id", "label", "fold")


def group_kfold(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the specimens to three balanced folds, keeping each site in a single fold."""
    folds = splits.group_kfold(
        _read_specimen_ids(spark, folder, "site_id"), "site_id", 3
    )
    return folds.selectExpr("id specimen_id", "site_id", "group_size", "fold")


def shuffle_split(spark: SparkSession, folder: str) -> DataFrame:
    """Generate four independent splits of the specimens, each with 50% for training and 20% for testing."""
    assignments = splits.shuffle_split(
        _read_specimen_ids(spark, folder), n_splits=4, train_share=0.5, test_share=0.2
    )
    return assignments.selectExpr("split", "id specimen_id", "role")


def scale_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Scale specimen features to mean 0 and standard deviation 1."""
    specimens = read_specimens(spark, folder)
    return _expand_feature_columns(scaling.fit_standard(specimens).transform(specimens))


def scale_robust(spark: SparkSession, folder: str) -> DataFrame:
    """Scale specimen features to median 0 and interquartile range 1."""
    specimens = read_specimens(spark, folder)
    return _expand_feature_columns(scaling.fit_robust(specimens).transform(specimens))


def scale_minmax(spark: SparkSession, folder: str) -> DataFrame:
    """Scale specimen features to the range [0, 1]."""
    specimens = read_specimens(spark, folder)
    return _expand_feature_columns(scaling.fit_minmax(specimens).transform(specimens))


def scale_nonnegative(spark: SparkSession, folder: str) -> DataFrame:
    """Scale specimen features to unit variance, then shift them by a common offset so all are non-negative."""
    specimens = read_specimens(spark, folder)
    return _expand_feature_columns(
        scaling.fit_nonnegative_scaler(specimens).transform(specimens)
    )


def normalize_l2(spark: SparkSession, folder: str) -> DataFrame:
    """Scale each specimen's feature vector to unit L2 norm."""
    return _expand_feature_columns(scaling.normalize_l2(read_specimens(spark, folder)))


def polynomial_features(spark: SparkSession, folder: str) -> DataFrame:
    """Generate the 104 polynomial features of degree one and two for each dwelling, after min-max scaling."""
    dwellings = read_dwellings(spark, folder)
    expanded = scaling.polynomial_features(
        scaling.fit_minmax(dwellings).transform(dwellings)
    )
    return expanded.select(
        col("id").alias("dwelling_id"),
        posexplode_outer("features").alias("term", "value"),
    )


def _read_specimen_ids(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "specimens").selectExpr("specimen_id id", *columns)


def _read_dwelling_ids(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dwellings").selectExpr("dwelling_id id")


def _expand_feature_columns(scaled: DataFrame) -> DataFrame:
    return scaled.select(
        col("id").alias("specimen_id"), *features.named_features(SPECIMEN_FEATURES)
    )
