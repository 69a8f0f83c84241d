"""Integer arithmetic and the seeded sort key used for random sampling."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, lit, md5


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def random_sort_key(row_id: Column, seed: int | Column) -> Column:
    """Return the MD5 hex digest of ``<seed>:<id>``.

    Sorting by this key gives a uniformly random order. Unlike ``rand()``, it is independent of row order and
    partitioning, so reruns and task retries after executor loss sample the same rows.
    """
    return md5(concat(lit(seed).cast("string"), lit(":"), row_id.cast("string")))
