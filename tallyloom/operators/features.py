"""Feature tables, the input to every machine-learning operator.

A feature table has a unique ``id bigint``, a fixed-length ``features array<double>`` of finite values and, for
supervised learning, a non-null ``label``. Spark rows are unordered, so the id is used to align results and break ties.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, get, lit, row_number, size
from pyspark.sql.types import DoubleType, FloatType

from tallyloom.functions.parsing import is_finite
from tallyloom.functions.vectors import array_from_exprs, is_valid_vector
from tallyloom.parallel.small import collect_bounded

MAX_CLASSES = 1_000


def feature_table(
    df: DataFrame,
    id_column: str,
    vector: str,
    width: int,
    label: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build a feature table from rows with exactly ``width`` finite ``vector`` values and a valid ``label``, if given."""
    valid_df = df.filter(is_valid_vector(vector, width))
    columns = [
        col(id_column).cast("bigint").alias("id"),
        _alias_features(col(vector).cast("array<double>"), width),
    ]
    if label is not None:
        is_float = isinstance(df.schema[label].dataType, (DoubleType, FloatType))
        valid_df = valid_df.filter(
            is_finite(col(label)) if is_float else col(label).isNotNull()
        )
        columns.append(col(label).alias("label"))
    return valid_df.select(*columns, *keep)


def get_num_features(df: DataFrame) -> int:
    """Return the feature count from the column metadata set by ``feature_table``, falling back to the first row."""
    width = df.schema["features"].metadata.get("width")
    if width is not None:
        return width
    first_row = df.select(size("features")).first()
    if first_row is None:
        raise ValueError(
            "cannot tell the width of an empty table that was not built with feature_table"
        )
    return first_row[0]


def with_features(df: DataFrame, vector: Column, width: int) -> DataFrame:
    """Set the ``features`` column and record its width in the column metadata."""
    other_columns = [name for name in df.columns if name != "features"]
    return df.select(*other_columns, _alias_features(vector, width))


def select_features(df: DataFrame, indices: Sequence[int]) -> DataFrame:
    """Keep only the features at the given indices."""
    return with_features(
        df, array_from_exprs(f"features[{index}]" for index in indices), len(indices)
    )


def named_features(
    width: int, prefix: str = "f", vector: str = "features"
) -> list[Column]:
    """Expand an array into columns ``f0``, ``f1`` and so on, with nulls where the array is too short."""
    return [get(vector, index).alias(f"{prefix}{index}") for index in range(width)]


def head_rows(df: DataFrame, n: int = 5, order: str = "id") -> DataFrame:
    """Return the first ``n`` rows ordered by a unique column, with a 1-based ``position``."""
    return (
        df.orderBy(order)
        .limit(n)
        .withColumn("position", row_number().over(Window.orderBy(order)))
    )


def get_classes(df: DataFrame, limit: int = MAX_CLASSES) -> list[int]:
    """Return the distinct labels in ascending order. Raise an error if there are more than ``limit``."""
    return sorted(
        row.label
        for row in collect_bounded(df.select("label").distinct(), limit, "classes")
    )


def decode_label(label: Column, class_names: Sequence[str]) -> Column:
    """Map a class index to its name, or null if it is out of range."""
    return get(lit(list(class_names)), label)


def _alias_features(vector: Column, width: int) -> Column:
    return vector.alias("features", metadata={"width": width})
