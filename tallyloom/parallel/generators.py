"""Query plan optimisations based on Spark's generator expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, least, lit, sequence

from tallyloom.parallel.workspace import get_shuffle_partitions

STRETCH = 4_096


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive expression as a column that is evaluated once per row.

    With a plain alias, Spark would inline the expression into every filter that references it. A generator prevents
    this, even if it yields only one row.
    """
    return df.withColumn(name, explode(array(expr)))


def explode_range(df: DataFrame, name: str, first: Column, last: Column) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, inclusive.

    Ranges are split into chunks and repartitioned first, so a very long range is never materialised as a single array
    or processed by a single task.
    """
    chunks = df.withColumn(name, explode(sequence(first, last, lit(STRETCH))))
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    return repartitioned.withColumn(
        name, explode(sequence(name, least(col(name) + (STRETCH - 1), last)))
    )
