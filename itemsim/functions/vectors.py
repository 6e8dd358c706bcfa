"""Arithmetic on factor vectors, referenced by column name.

Expressions are unrolled by rank because Spark interprets higher-order array functions instead of using codegen.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value_col: str) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null."""
    return F.expr(_is_finite_sql(value_col))


def is_valid_vector(vector_col: str, rank: int) -> Column:
    """Check whether the vector has exactly `rank` elements, all finite; never null."""
    all_finite_sql = " AND ".join(
        _is_finite_sql(f"get({vector_col}, {i})") for i in range(rank)
    )
    return F.expr(f"coalesce(size({vector_col}) = {rank} AND {all_finite_sql}, false)")


def is_nonzero_vector(vector_col: str) -> Column:
    """Check whether a valid vector has at least one non-zero element."""
    return (F.array_min(vector_col) < 0) | (F.array_max(vector_col) > 0)


def dot(left_col: str, right_col: str, rank: int) -> Column:
    """Compute the dot product of two valid vectors, summing in index order in double precision."""
    return F.expr(
        " + ".join(
            f"DOUBLE(get({left_col}, {i})) * DOUBLE(get({right_col}, {i}))"
            for i in range(rank)
        )
    )


def length(vector_col: str, rank: int) -> Column:
    """Compute the Euclidean (L2) norm of a valid vector."""
    return F.sqrt(dot(vector_col, vector_col, rank))


def _is_finite_sql(value_sql: str) -> str:
    """Build a SQL finiteness check. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"abs({value_sql}) < DOUBLE('Infinity')"
