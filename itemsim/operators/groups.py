"""Grouping and join helpers that keep partitions balanced when keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The largest rank limit that Spark pushes down before the shuffle.
MAX_PUSHDOWN_LIMIT = 1000


def top_n_per_group(
    df: DataFrame, key: Sequence[Column | str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `rank`.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles at most `n` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def filter_small_groups(df: DataFrame, key: Sequence[str], threshold: int) -> DataFrame:
    """Return all rows of groups with fewer than `threshold` rows, adding `group_size`.

    The first `threshold` rows are enough to rule a group out, so the rest need not be shuffled.
    """
    if threshold > MAX_PUSHDOWN_LIMIT:
        group_sizes = df.groupBy(*key).agg(F.count("*").alias("group_size"))
        return skew_join(df, group_sizes.filter(F.col("group_size") < threshold), key)
    top_rows = top_n_per_group(df, key, key, threshold).drop("rank")
    return top_rows.withColumn(
        "group_size", F.count("*").over(Window.partitionBy(*key))
    ).filter(F.col("group_size") < threshold)


def skew_join(
    df: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup` so that Spark can split skewed partitions. `lookup` must have no null join keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on their partitioning. A plain join to an aggregate on the same key meets neither
    condition. Null-safe equality partitions by its own expressions, so it meets both.
    """
    key_aliases = {
        column: f"lookup_{column}"
        for column in ([key] if isinstance(key, str) else key)
    }
    condition = " AND ".join(
        f"{column} <=> {alias}" for column, alias in key_aliases.items()
    )
    renamed_lookup = lookup.toDF(
        *[key_aliases.get(column, column) for column in lookup.columns]
    )
    return df.join(renamed_lookup, F.expr(condition), how).drop(*key_aliases.values())
