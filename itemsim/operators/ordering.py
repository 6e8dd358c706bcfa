"""Compute global row numbers and consecutive pairs without sorting all rows in a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itemsim.scratch import materialise_with_metrics

_ROWS_PER_RANGE = 256


def number_sorted_chunks(df: DataFrame, chunk_cols: Sequence[str]) -> DataFrame:
    """Add a zero-based global `position`, ordering chunks by key. Each chunk must be sorted and in one partition.

    Chunk boundaries may change on recomputation, so the rows are checkpointed as they are numbered. The cumulative
    sum window processes only one row per chunk.
    """
    df, metrics = materialise_with_metrics(
        df.withColumn("position", F.monotonically_increasing_id()),
        start=F.min("position"),
        is_one_piece=F.min(F.xxhash64(*chunk_cols)).eqNullSafe(
            F.max(F.xxhash64(*chunk_cols))
        ),
    )
    if metrics["is_one_piece"]:
        return df.withColumn("position", F.col("position") - (metrics["start"] or 0))
    sizes = df.groupBy(*chunk_cols).agg(
        F.count("*").alias("n"), F.min("position").alias("start")
    )
    rows_before = F.sum("n").over(Window.orderBy(*chunk_cols)) - F.col("n")
    offsets = sizes.select(*chunk_cols, (rows_before - F.col("start")).alias("shift"))
    numbered = df.join(offsets, list(chunk_cols), "left").withColumn(
        "position", F.col("position") + F.col("shift")
    )
    return numbered.select(*df.columns)


def number_in_order(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add a zero-based global row number, `position`, ordered by `order_cols`."""
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    return number_sorted_chunks(
        sorted_df.withColumn("piece", F.spark_partition_id()), ["piece"]
    ).drop("piece")


def assign_dense_ids(df: DataFrame, value_col: str, id_col: str) -> DataFrame:
    """Assign consecutive zero-based ids to the distinct values of a column, in ascending order."""
    return number_in_order(df.select(value_col).distinct(), [value_col]).select(
        F.col("position").alias(id_col), value_col
    )


def consecutive_pairs(
    df: DataFrame, key_col: str, order_col: str, value_col: str
) -> DataFrame:
    """Return (source, target) for consecutive values within each key, ordered by `order_col` and then by value.

    The window is partitioned by short ranges of the global order to avoid skew from hot keys. Ranges overlap: the
    first row of each is also the last row of the previous one.
    """
    range_ids_sql = f"explode(array_distinct(array(position div {_ROWS_PER_RANGE}, (position - 1) div {_ROWS_PER_RANGE})))"
    next_row = F.lead(F.struct(key_col, value_col)).over(
        Window.partitionBy("stretch").orderBy("position")
    )
    return (
        number_in_order(df, [key_col, order_col, value_col])
        .withColumn("stretch", F.expr(range_ids_sql))
        .withColumn("following", next_row)
        .filter(F.col("following")[key_col] == F.col(key_col))
        .select(
            F.col(value_col).alias("source"),
            F.col("following")[value_col].alias("target"),
        )
    )
