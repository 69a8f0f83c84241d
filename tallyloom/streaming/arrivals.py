"""File sources for Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.sources.files import escape_glob

# Process a backlog in several micro-batches, so that only one has to be replayed after a failure.
FILES_PER_BATCH = 1_000


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
    kind: str = "parquet",
) -> DataFrame:
    """Stream the existing and new files in a directory, or a single file, with an explicit schema."""
    reader = (
        spark.readStream.format(kind)
        .schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
    )
    # Spark requires a plain path to be a directory, but a glob may match a single file. Empty braces make it a glob.
    return reader.load(escape_glob(path.rstrip("/")) + "{}")


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream text files with one row per ``line``."""
    return read_file_stream(spark, path, "line string", files_per_batch, kind="text")
