"""Parser for wide-format time-use files: unquoted CSV with a header and one diary day per line."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode_outer,
    size,
    split,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tallyloom.errors import DataQualityError
from tallyloom.functions.parsing import identifier, is_full_match
from tallyloom.functions.vectors import array_from_exprs, is_valid_vector
from tallyloom.parallel.generators import with_column_computed_once
from tallyloom.sources.lines import get_first_line

# Labour status, sex and age columns. The fallback header for empty input is the case ID followed by these.
DEMOGRAPHIC_COLUMNS = ("telfs", "tesex", "teage")
MINIMAL_HEADER = ",".join(["tucaseid", *DEMOGRAPHIC_COLUMNS])


def build_diary_schema(names: Sequence[str]) -> StructType:
    """Build a non-nullable schema from header names: the first column is a string and the rest are doubles."""
    name_counts = Counter(
        name.lower() for name in [*names, "line_no", "line", "valid", "status"]
    )
    if conflicts := [name for name, count in name_counts.items() if count > 1]:
        raise DataQualityError(f"header names are repeated or reserved: {conflicts}")
    return StructType(
        [
            StructField(name, DoubleType() if i else StringType(), False)
            for i, name in enumerate(names)
        ]
    )


def parse_diaries(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Parse each line using the schema from ``header``, which defaults to the first line.

    All occurrences of the header are skipped. Any other line is valid if it has as many fields as the header and every
    field but the first is a finite decimal number.
    """
    header = header or get_first_line(lines)
    if header is None:
        header = MINIMAL_HEADER
    id_col, *value_cols = build_diary_schema(header.split(",")).names

    # A cast would also accept literals such as NaN, hex digits, type suffixes and tabs, so reject those first.
    is_well_formed = (size("fields") == len(value_cols) + 1) & is_full_match(
        col("line"), "[^,]*+[0-9,. eE+-]*+"
    )
    numbers = when(
        is_well_formed, F.slice("fields", 2, len(value_cols)).try_cast("array<double>")
    )
    tokenized = with_column_computed_once(
        lines.filter(col("line") != header), "fields", split("line", ",")
    )
    is_valid = coalesce(is_valid_vector("numbers", len(value_cols)), lit(False))
    validated = with_column_computed_once(
        with_column_computed_once(tokenized, "numbers", numbers), "valid", is_valid
    )

    # Emit the output columns from a generator too. Otherwise whole-stage codegen would fuse hundreds of them into one
    # method, which is too large for the JVM to compile.
    value_exprs = (
        f"get(numbers, {position}) AS {identifier(name)}"
        for position, name in enumerate(value_cols)
    )
    struct_fields = ", ".join([f"fields[0] AS {identifier(id_col)}", *value_exprs])
    return validated.selectExpr(
        "line_no", "line", "valid", f"inline_outer(array(struct({struct_fields})))"
    )


def unpivot_nonzero_cells(diaries: DataFrame) -> DataFrame:
    """Unpivot a parsed wide table to ``line_no, case_id, column_name, value``, keeping only non-zero values."""
    id_col, *value_cols = diaries.drop("line_no").columns
    values = array_from_exprs(map(identifier, value_cols)).cast("array<double>")
    packed = diaries.select(
        "line_no", col(identifier(id_col)).alias("case_id"), values.alias("numbers")
    )
    exploded = packed.select("line_no", "case_id", posexplode_outer("numbers"))
    name = split(lit(",".join(value_cols)), ",")[col("pos")]
    return exploded.filter("col != 0").select(
        "line_no", "case_id", name.alias("column_name"), col("col").alias("value")
    )
