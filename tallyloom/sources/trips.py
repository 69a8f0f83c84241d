"""Bike-hire trip CSV files: a header, then one trip per line, with double quotes as the quote character."""

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from tallyloom.errors import DataQualityError
from tallyloom.functions.parsing import (
    parse_decimal,
    parse_integer,
    parse_wall_clock,
    split_csv_line,
    unquote,
)
from tallyloom.parallel.generators import with_column_computed_once
from tallyloom.sources.lines import get_first_line, filter_valid_records

TIME_COLUMN = "starttime"

# Column types of a trip file, in the default column order.
TRIP_TYPES = {
    "duration_s": "double",
    "starttime": "timestamp",
    "station_id": "string",
    "bike_id": "bigint",
    "distance_km": "double",
    "birth_year": "bigint",
    "rider_type": "string",
    "station_name": "string",
}
DEFAULT_HEADER = ",".join(TRIP_TYPES)

PARSERS_BY_TYPE = {
    "bigint": parse_integer,
    "double": parse_decimal,
    "timestamp": parse_wall_clock,
    "string": lambda text: text,
}


@dataclass(frozen=True)
class TripFile:
    """The raw lines and header of a trip file.

    A line is valid if its field count matches the header and its start time parses. Repeated headers are skipped.
    """

    lines: DataFrame
    header: str = DEFAULT_HEADER

    @classmethod
    def with_own_header(cls, lines: DataFrame, header: str | None = None) -> Self:
        """Use the first line as the header. Pass ``header`` if it is already known."""
        header = header or get_first_line(lines)
        return cls(lines) if header is None else cls(lines, header)

    def __post_init__(self) -> None:
        if TIME_COLUMN not in self.names:
            raise DataQualityError(
                f"the header has no {TIME_COLUMN} column: {self.header!r:.200}"
            )

    @property
    def names(self) -> Sequence[str]:
        """The header's column names, unquoted."""
        return next(csv.reader([self.header]))

    def parse(self, types: Mapping[str, str] = TRIP_TYPES) -> DataFrame:
        """Add ``valid`` and the columns in ``types``. Empty, missing or unparseable fields become null."""
        typed_columns = (
            PARSERS_BY_TYPE[dtype](self._named(name)).alias(name)
            for name, dtype in types.items()
        )
        return self._split().select(*self.lines.columns, "valid", *typed_columns)

    def infer_types(self) -> DataFrame:
        """Return one row per column with the narrowest type that fits its values, and its non-null and null counts."""
        cells = (
            self._split()
            .filter("valid")
            .select(posexplode("fields").alias("pos", "text"))
        )
        text = col("text")
        type_rank = (
            when(parse_integer(text).isNotNull(), 0)
            .when(parse_decimal(text).isNotNull(), 1)
            .otherwise(2)
        )
        column_stats = cells.groupBy("pos").agg(
            F.max(when(text.isNotNull(), type_rank)).alias("breadth"),
            count(text).alias("n_values"),
            count_if(text.isNull()).alias("n_empty"),
        )
        columns = self.lines.sparkSession.tvf.posexplode(lit(self.names)).toDF(
            "pos", "column_name"
        )
        value_type = lit(["bigint", "double", "string"])[coalesce("breadth", lit(2))]
        inferred_type = when(col("column_name") == TIME_COLUMN, "timestamp").otherwise(
            value_type
        )
        profile = columns.join(column_stats, "pos", "left").fillna(
            0, ["n_values", "n_empty"]
        )
        return profile.select(
            "pos",
            "column_name",
            inferred_type.alias("inferred_type"),
            "n_values",
            "n_empty",
        )

    def parse_inferred(self) -> DataFrame:
        """Like ``parse``, but parse every header column using its inferred type."""
        columns = sorted(self.infer_types().collect())
        return self.parse(
            {column.column_name: column.inferred_type for column in columns}
        )

    def trips(self) -> DataFrame:
        """Return the valid trips, parsed with the default types."""
        return filter_valid_records(self.parse())

    def _split(self) -> DataFrame:
        """Add ``valid`` and the unquoted ``fields`` array, with empty fields set to null."""
        fields = transform(
            split_csv_line(col("line")),
            lambda field: when(~field.isin("", '""'), unquote(field)),
        )
        fields_df = with_column_computed_once(
            self.lines.filter(col("line") != self.header), "fields", fields
        )
        is_valid = (size("fields") == len(self.names)) & parse_wall_clock(
            self._named(TIME_COLUMN)
        ).isNotNull()
        return with_column_computed_once(fields_df, "valid", is_valid)

    def _named(self, name: str) -> Column:
        return (
            get("fields", self.names.index(name))
            if name in self.names
            else lit(None).cast("string")
        )
