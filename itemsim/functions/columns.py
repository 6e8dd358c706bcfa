"""Helpers for building and projecting expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def select_without_pushdown(**columns: Column) -> Column:
    """Project the named columns through a generator so that downstream filters don't recompute them.

    Predicate pushdown inlines a projected expression into every pushed filter and join condition, but does not
    inline generator output.
    """
    return F.inline(
        F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    )
