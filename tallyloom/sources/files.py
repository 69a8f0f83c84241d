"""I/O for small text files, such as reports or model centroids, on any file system that Spark supports.

Writing a few lines through the Hadoop FileSystem API takes milliseconds, whereas a DataFrame write launches a job.
"""

import re
import uuid

from pyspark.sql import SparkSession


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a text file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, target = _resolve_hadoop_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0] or '.'}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, target):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the full contents of a non-empty file written by ``write_text``."""
    return spark.read.text(escape_glob(path), wholetext=True).first().value


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding those Spark treats as hidden, or [] if it is missing."""
    fs, target = _resolve_hadoop_path(spark, folder)
    names = (
        (status.getPath().getName() for status in fs.listStatus(target))
        if fs.exists(target)
        else ()
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def rename_file(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within its file system. Raise ``FileExistsError`` if the target already exists."""
    (fs, source), (_, target) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    if fs.exists(target):
        raise FileExistsError(new_path)
    if not fs.rename(source, target):
        raise OSError(f"could not rename {path}")


def escape_glob(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
