"""Vocabulary tables, with a unique ``name`` and its list position ``pos``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyloom.parallel.small import local_table
from tallyloom.sources.tables import SCHEMAS

# The programming languages that jobs search for by default. List order determines their order on the clustering axis.
LANGUAGES = (
    "JavaScript",
    "Java",
    "PHP",
    "Python",
    "C#",
    "C++",
    "Ruby",
    "CSS",
    "Objective-C",
    "Perl",
    "Scala",
    "Haskell",
    "MATLAB",
    "Clojure",
    "Groovy",
)


def vocabulary(spark: SparkSession, names: Iterable[str] = LANGUAGES) -> DataFrame:
    """Build a vocabulary from a list of names, deduplicated by first occurrence."""
    return local_table(
        spark,
        ((name, pos) for pos, name in enumerate(dict.fromkeys(names))),
        SCHEMAS["languages"],
    )
