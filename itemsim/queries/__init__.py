"""Predefined queries over a folder of the standard tables. Each takes (spark, folder) and returns a DataFrame.

Queries that run a full job write its outputs to a new folder under `spark.checkpoint.dir`. Queries expressible
in SQL have an equivalent DuckDB statement defined next to them, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from itemsim.queries import (
    dump_reports,
    framing,
    preprocessing,
    rating_matrix,
    similarity,
    streams,
    upkeep,
)


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    return {
        name: function
        for module in (
            preprocessing,
            framing,
            dump_reports,
            rating_matrix,
            similarity,
            streams,
            upkeep,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
