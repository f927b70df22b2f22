"""Registry of public query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from showledger.queries import (
    batch,
    composition,
    learned,
    preparation,
    profiling,
    quality,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        batch,
        profiling,
        quality,
        preparation,
        composition,
        trends,
        streams,
        learned,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
