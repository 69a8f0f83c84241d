"""Read and write text files as ``line_no, line`` tables, and quarantine lines that fail to parse.

Every parser in this package keeps one row per line and adds a ``valid`` flag next to the typed fields. Writers never
overwrite: they fail if their target exists.
"""

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, struct
from pyspark.sql.types import IntegralType

from tallyloom.errors import DataQualityError
from tallyloom.parallel.ranks import with_rank
from tallyloom.parallel.workspace import get_shuffle_partitions
from tallyloom.sources.files import escape_glob

# Spark zero-pads part file numbers to five digits, so at most this many files sort correctly by name.
MAX_ORDERED_FILES = 100_000


class LoadResult(NamedTuple):
    """The valid records and quarantined lines written by ``load``."""

    records: DataFrame
    quarantined: DataFrame

    def by_line(self) -> DataFrame:
        """Return one row per line with its ``valid`` flag, to reconcile a load with its input."""
        fields = self.records.drop("line_no").columns
        accepted = self.records.select("line_no", lit(True).alias("valid"), *fields)
        rejected = self.quarantined.select("line_no", lit(False).alias("valid"))
        return accepted.unionByName(rejected, allowMissingColumns=True)


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files into a DataFrame with one row per line.

    ``line_no`` is a struct of file path, split byte offset and a monotonically increasing ID. It sorts in file order
    and traces a quarantined line to its source, without the extra pass that consecutive numbering would require.
    """
    position = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split_offset"),
        monotonically_increasing_id().alias("counter"),
    )
    raw_lines = spark.read.text(paths if isinstance(paths, str) else list(paths))
    return raw_lines.select(position.alias("line_no"), col("value").alias("line"))


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Return ``position, line`` for ``read_lines`` output, numbered from 1 across all files without a global sort."""
    bucketed = lines.selectExpr(
        "struct(line_no.file, line_no.split_offset) bucket", "line_no.counter", "line"
    )
    return with_rank(bucketed, ["counter"]).selectExpr("rank + 1 position", "line")


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the lines by ascending ``line_no`` as text files whose names sort in that order."""
    partitioned = lines.repartitionByRange(
        min(MAX_ORDERED_FILES, get_shuffle_partitions(lines.sparkSession)), "line_no"
    )
    partitioned.sortWithinPartitions("line_no").select("line").write.text(folder)


def read_header(spark: SparkSession, paths: str | Sequence[str]) -> str | None:
    """Read the first line of the first non-empty file, matching ``get_first_line`` without scanning every file."""
    files = sorted(read_lines(spark, paths).inputFiles())
    first_rows = (spark.read.text(escape_glob(unquote(file))).first() for file in files)
    return next((row.value for row in first_rows if row), None)


def get_first_line(lines: DataFrame) -> str | None:
    """Return the line with the lowest ``line_no``, or None. For Parquet tables, only ``line_no`` is fully scanned."""
    if isinstance(lines.schema["line_no"].dataType, IntegralType):
        min_row = lines.select("line_no").orderBy("line_no").first()
        lines = lines.filter(col("line_no") == min_row.line_no) if min_row else lines
    first_row = lines.orderBy("line_no").first()
    return first_row.line if first_row else None


def require_valid(parsed: DataFrame) -> None:
    """Raise ``DataQualityError`` if any line failed to parse."""
    invalid_row = parsed.filter("NOT valid").select("line_no", "line").first()
    if invalid_row:
        raise DataQualityError(
            f"invalid line {invalid_row.line_no}: {invalid_row.line!r:.200}"
        )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the typed records for successfully parsed lines."""
    return parsed.filter("valid").drop("valid", "line")


def load(parsed: DataFrame, path: str, strict: bool = False) -> LoadResult:
    """Store a parsed file in one pass: records in ``status=loaded``, invalid lines in ``status=quarantined``."""
    if strict:
        require_valid(parsed)
    with_status = parsed.withColumns(
        {
            "line": expr("IF(valid, NULL, line)"),
            "status": expr("IF(valid, 'loaded', 'quarantined')"),
        }
    ).drop("valid")
    with_status.write.partitionBy("status").parquet(path)
    stored = parsed.sparkSession.read.schema(with_status.schema).parquet(path)
    return LoadResult(
        records=stored.filter("status = 'loaded'").drop("status", "line"),
        quarantined=stored.filter("status = 'quarantined'").select("line_no", "line"),
    )
