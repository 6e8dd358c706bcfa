"""Buffer a stream's entries in Spark's state store until their key reaches a minimum count.

The state holds a count and the earliest few entries per key. Both are partially aggregated before the shuffle, so a
hot key costs one row per task, and a micro-batch only accesses the state of the keys it contains.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from itemsim.operators.groups import skew_join


def collect_smallest(column: Column | str, n: int) -> Column:
    """Collect the `n` smallest values in ascending order, using a Spark aggregate that has no public API."""
    return InternalFunction._invoke_internal_function_over_columns(
        "collect_top_k", column, F.lit(n), F.lit(True)
    )


def with_running_counts(entries_df: DataFrame, min_count: int) -> DataFrame:
    """Union each micro-batch of (key, entry, ...) rows with one (key, n, earliest) row per non-null key in it.

    Arrival order is based on the batch start timestamp, which is preserved when a batch is replayed.
    """
    timestamped_df = entries_df.filter("key IS NOT NULL").withColumn(
        "arrival", F.current_timestamp()
    )
    earliest_entries = collect_smallest(F.struct("arrival", "entry"), min_count)[
        "entry"
    ]
    counts_df = timestamped_df.groupBy("key").agg(
        F.count("*").alias("n"), earliest_entries.alias("earliest")
    )
    return entries_df.unionByName(counts_df, allowMissingColumns=True)


def select_qualified_keys(batch_df: DataFrame, min_count: int) -> DataFrame:
    """Return (key, earliest, is_new) for batch keys that meet `min_count`. `is_new` marks those that just reached it."""
    batch_counts_df = (
        batch_df.filter("key IS NOT NULL AND n IS NULL").groupBy("key").count()
    )
    qualified_df = batch_df.filter(F.col("n") >= min_count).join(batch_counts_df, "key")
    return qualified_df.select(
        "key", "earliest", (F.col("n") - F.col("count") < min_count).alias("is_new")
    )


def select_qualified_entries(batch_df: DataFrame, min_count: int) -> DataFrame:
    """Return the batch's entries whose key meets `min_count`, plus the buffered entries of newly qualified keys.

    Entries must be unique across the stream.
    """
    keys_df = select_qualified_keys(batch_df, min_count)
    entries_df = batch_df.filter("n IS NULL")
    buffered_df = keys_df.filter("is_new").select(F.explode("earliest").alias("entry"))
    return (
        skew_join(entries_df, keys_df, "key", "left_semi")
        .select("entry")
        .union(buffered_df)
        .distinct()
    )
