"""Helpers for moving small tables between Spark and the driver, guarded by size checks."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.errors import ModelTooLargeError
from tallyloom.parallel.workspace import checkpoint_with_metrics

MAX_BROADCAST_ROWS = 20_000
MAX_BROADCAST_BYTES = 32 << 20


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as model parameters. Uses Arrow to avoid Python worker tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow(rows, struct_type), struct_type)


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than ``max_rows``."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a model's rows, raising ``ModelTooLargeError`` if there are more than ``max_rows``."""
    rows = collect_if_small(df, max_rows)
    if rows is None:
        raise ModelTooLargeError(f"more than {max_rows} {description}")
    return rows


def join_side(df: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint and measure a DataFrame in one pass. Return it and whether it is small enough to broadcast."""
    size_bytes = F.sum(octet_length(to_json(struct("*"))))
    checkpointed, metrics = checkpoint_with_metrics(
        df, rows=count("*"), size=size_bytes
    )
    return (
        checkpointed,
        metrics["rows"] <= MAX_BROADCAST_ROWS
        and (metrics["size"] or 0) <= MAX_BROADCAST_BYTES,
    )


def _to_arrow(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_struct_array(
        pa.array([tuple(row) for row in rows], pa.struct(to_arrow_schema(schema)))
    )
