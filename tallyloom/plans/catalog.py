"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans import (
    articles,
    clustering,
    decomposition,
    diaries,
    models,
    neighbors,
    postings,
    preparation,
    trips,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    articles,
    postings,
    diaries,
    trips,
    preparation,
    decomposition,
    neighbors,
    clustering,
    models,
)


def catalog() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name in definition order."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
