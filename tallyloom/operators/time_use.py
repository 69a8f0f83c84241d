"""Time-use statistics by demographic group, from a wide table with one column of minutes per activity."""

import sys
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, posexplode_outer, when
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tallyloom.errors import DataQualityError
from tallyloom.functions.parsing import identifier
from tallyloom.functions.vectors import array_from_exprs
from tallyloom.parallel.small import local_table

# Activity code prefixes for each class. The first matching class wins, so travel (t18) related to primary needs or
# work is assigned to that class, and all remaining travel is classified as other.
ACTIVITY_PREFIXES = {
    "primary_needs": ("t01", "t03", "t11", "t1801", "t1803"),
    "work": ("t05", "t1805"),
    "other": (
        "t02",
        "t04",
        "t06",
        "t07",
        "t08",
        "t09",
        "t10",
        "t12",
        "t13",
        "t14",
        "t15",
        "t16",
        "t18",
    ),
}
GROUP_COLUMNS = ("working", "sex", "age")
HOUR_COLUMNS = tuple(ACTIVITY_PREFIXES)

TIME_USE_RECORD = StructType(
    [StructField(name, StringType()) for name in GROUP_COLUMNS]
    + [StructField(name, DoubleType()) for name in HOUR_COLUMNS]
)

Rules = Mapping[str, Sequence[str]]


def classify_columns(
    columns: Iterable[str], rules: Rules = ACTIVITY_PREFIXES
) -> dict[str, str]:
    """Map column names to activity classes by prefix, omitting unmatched columns."""
    matches = (
        (
            col,
            [
                label
                for label, prefixes in rules.items()
                if col.startswith(tuple(prefixes))
            ],
        )
        for col in columns
    )
    return {col: labels[0] for col, labels in matches if labels}


def activity_totals(diaries: DataFrame, rules: Rules = ACTIVITY_PREFIXES) -> DataFrame:
    """Return ``activity, activity_class, total_minutes`` and ``n_active`` (rows above 0) per classified column."""
    classes = classify_columns(diaries.columns, rules)
    minutes = array_from_exprs(map(identifier, classes)).cast("array<double>")
    unpivoted = diaries.select(minutes.alias("row")).select(
        posexplode_outer("row").alias("pos", "minutes")
    )
    grouped = unpivoted.filter("minutes != 0 AND abs(minutes) < double('inf')").groupBy(
        "pos"
    )
    totals = grouped.agg(
        F.sum("minutes").alias("total_minutes"),
        count_if(F.col("minutes") > 0).alias("n_active"),
    )
    activity_rows = ((pos, *entry) for pos, entry in enumerate(classes.items()))
    activities = local_table(
        diaries.sparkSession,
        activity_rows,
        "pos int, activity string, activity_class string",
    )
    return activities.join(totals, "pos", "left").drop("pos").fillna(0)


def in_labour_force() -> Column:
    """Return a predicate for respondents who are employed or looking for work."""
    return F.col("telfs") <= 4


def demographics() -> list[Column]:
    """Build the ``working``, ``sex`` and ``age`` labels. Missing or refused values get the ``otherwise`` label."""
    status, age = F.col("telfs"), F.col("teage")
    return [
        when((status >= 1) & (status < 3), "working")
        .otherwise("not working")
        .alias("working"),
        when(F.col("tesex") == 1, "male").otherwise("female").alias("sex"),
        when(age.between(15, 22), "young")
        .when(age.between(23, 55), "active")
        .otherwise("elder")
        .alias("age"),
    ]


def activity_hours(
    columns: Iterable[str], rules: Rules = ACTIVITY_PREFIXES
) -> list[Column]:
    """Build a column of total hours per row for each activity class. Null and non-finite minutes count as 0."""
    minute_exprs = {label: [] for label in rules}
    for col, label in classify_columns(columns, rules).items():
        minute_exprs[label].append(
            f"IF(abs({identifier(col)}) <= {sys.float_info.max}D, {identifier(col)}, 0D)"
        )
    return [
        (expr(_balanced_sum(terms or ["0D"])) / 60).alias(label)
        for label, terms in minute_exprs.items()
    ]


def summarize(diaries: DataFrame) -> DataFrame:
    """Return one ``TIME_USE_RECORD`` per diary for respondents in the labour force."""
    summary = diaries.filter(in_labour_force()).select(
        *demographics(), *activity_hours(diaries.columns)
    )
    return enforce_schema(summary, TIME_USE_RECORD)


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name without casting. Raise ``DataQualityError`` on missing or mistyped ones."""
    actual_types = {field.name: field.dataType for field in df.schema}
    if mismatches := [
        field.simpleString()
        for field in schema
        if actual_types.get(field.name) != field.dataType
    ]:
        raise DataQualityError(
            f"{df.schema.simpleString()} lacks {', '.join(mismatches)}"
        )
    return df.select(*schema.names)


def group_means(summary: DataFrame) -> DataFrame:
    """Compute mean hours per demographic group, rounded half up to one decimal and sorted by group."""
    means = (expr(_rounded_mean(name)).alias(name) for name in HOUR_COLUMNS)
    return summary.groupBy(*GROUP_COLUMNS).agg(*means).orderBy(*GROUP_COLUMNS)


def group_means_typed(summary: DataFrame) -> DataFrame:
    """Run ``group_means``, validating the input and output schemas against ``TIME_USE_RECORD``."""
    return enforce_schema(
        group_means(enforce_schema(summary, TIME_USE_RECORD)), TIME_USE_RECORD
    )


def group_means_sql(view_name: str) -> str:
    """Build the Spark SQL equivalent of ``group_means`` for a summary view."""
    keys = ", ".join(GROUP_COLUMNS)
    means = ", ".join(f"{_rounded_mean(name)} AS {name}" for name in HOUR_COLUMNS)
    return f"SELECT {keys}, {means} FROM {identifier(view_name)} GROUP BY {keys} ORDER BY {keys}"


def group_means_via_view(summary: DataFrame, view_name: str) -> DataFrame:
    """Register the summary as a temporary view and run ``group_means_sql`` against it."""
    summary.createOrReplaceTempView(view_name)
    return summary.sparkSession.sql(group_means_sql(view_name))


def _rounded_mean(hours_col: str) -> str:
    """Build a SQL expression for the mean rounded to one decimal, handling exact ties correctly.

    Summing hours as doubles introduces floating-point error that can round a tie either way, depending on the
    partitioning. Whole minutes sum exactly, and fractional minutes are summed as decimals. 0.1 hours is 6 minutes.
    """
    whole_minutes = f"rint({hours_col} * 60)"
    fractional_minutes = (
        f"try_cast(nullif({hours_col} * 60 - {whole_minutes}, 0D) AS decimal(8, 8))"
    )
    return f"round((sum({whole_minutes}) + coalesce(double(sum({fractional_minutes})), 0D)) / (6 * count(*))) / 10"


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, since chaining hundreds of additions makes the plan slow to analyse."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
