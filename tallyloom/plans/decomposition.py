"""PCA and NMF queries for images and specimens."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.decomposition import nmf
from tallyloom.operators.decomposition.pca import fit_pca
from tallyloom.operators.splits import get_train_and_test, train_test_split
from tallyloom.plans.inputs import read_images, kept, read_specimens

COMPRESSED_SIZES = (10, 50, 100)


def pca_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten principal components of the images with their explained variance."""
    loadings_df = fit_pca(read_images(spark, folder)).leading(10).loadings(spark)
    return loadings_df.withColumnsRenamed({"pos": "pixel", "mean": "pixel_mean"})


def pca_project_whiten(spark: SparkSession, folder: str) -> DataFrame:
    """Return each specimen's raw and whitened principal component scores."""
    df = read_specimens(spark, folder)
    return fit_pca(df).scores(df).withColumnRenamed("id", "specimen_id")


def pca_reconstructed_images(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the test images from 10, 50 and 100 principal components."""
    train_df, test_df = get_train_and_test(train_test_split(read_images(spark, folder)))
    return (
        kept(spark, "pca", fit_pca(train_df))
        .reconstruct(test_df, COMPRESSED_SIZES)
        .withColumnRenamed("id", "image_id")
    )


def pca_reconstruct(spark: SparkSession, folder: str) -> DataFrame:
    """Return each test image's reconstruction error with 10, 50 and 100 principal components."""
    return pca_reconstructed_images(spark, folder).drop("reconstruction")


def nmf_factorize(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a rank-10 NMF model and return its components and per-image weights."""
    df = nmf.filter_nonnegative_rows(read_images(spark, folder))
    return nmf.fit_nmf(df, [10])[10].factors(df)


def nmf_reconstruct(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the test images from 10, 50 and 100 NMF components."""
    train_df, test_df = get_train_and_test(
        train_test_split(nmf.filter_nonnegative_rows(read_images(spark, folder)))
    )
    models = {
        rank: kept(spark, f"nmf-{rank}", model)
        for rank, model in nmf.fit_nmf(train_df, COMPRESSED_SIZES).items()
    }
    return nmf.nmf_reconstruct(test_df, models).withColumnRenamed("id", "image_id")
