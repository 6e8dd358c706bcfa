"""Streaming jobs over rating events: current ratings and daily metrics per product."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.functions.times import utc_date
from itemsim.operators.events import (
    PAIR_KEY,
    PRODUCT,
    get_latest_ratings,
    filter_valid_ratings,
)
from itemsim.sources.tables import SCHEMAS, stream_table
from itemsim.sources.versioned import VersionedTable
from itemsim.streaming.runner import (
    start_merge_stream,
    await_streams,
    start_write_stream,
)

CURRENT_SCHEMA = "product_hash BIGINT, user_hash BIGINT, rating_id BIGINT, rating DOUBLE, rated_at TIMESTAMP, n_versions BIGINT"
DAILY_SCHEMA = "product_hash BIGINT, rated_on DATE, n_ratings BIGINT, mean_rating DOUBLE, n_late BIGINT"


def read_rating_stream(spark: SparkSession, events: str) -> DataFrame:
    """Stream complete, finite ratings, deduplicated by `rating_id` no matter how late a duplicate arrives."""
    return filter_valid_ratings(
        stream_table(spark, events, "rating_events")
    ).dropDuplicates(["rating_id"])


def stream_current_ratings(
    spark: SparkSession, events: str, output: str, interval: str | None = None
) -> DataFrame:
    """Maintain the latest rating per user and product. An older rating arriving out of order never overwrites it."""
    table = VersionedTable(spark, output, CURRENT_SCHEMA, key=PAIR_KEY)
    await_streams(
        start_write_stream(
            get_latest_ratings(read_rating_stream(spark, events)), table, interval
        )
    )
    return table.read()


def stream_daily_ratings(
    spark: SparkSession,
    events: str,
    output: str,
    late_hours: int = 168,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the `daily` table of rating counts and means per product and UTC rating date.

    Ratings received more than `late_hours` after their event time contribute only to `n_late`, and are written
    to the `late` table. Lateness is computed from each row's timestamps, so batching doesn't affect it.
    """
    daily_table = VersionedTable(
        spark, f"{output}/daily", DAILY_SCHEMA, key=[PRODUCT, "rated_on"]
    )
    late_table = VersionedTable(spark, f"{output}/late", SCHEMAS["rating_events"])
    delay_micros = F.unix_micros("received_at") - F.unix_micros("rated_at")
    is_late = delay_micros > timedelta(hours=late_hours) // timedelta(microseconds=1)
    ratings_df = read_rating_stream(spark, events).filter("rated_at IS NOT NULL")
    # A late rating counts towards its day and also forms its own group, so a single pass populates both tables.
    group_keys = F.slice(
        F.array(F.lit(None), F.struct(*ratings_df.columns)),
        1,
        F.when(is_late, 2).otherwise(1),
    )
    by_day = ratings_df.withColumn("late", F.explode(group_keys)).groupBy(
        PRODUCT, utc_date("rated_at").alias("rated_on"), "late"
    )
    metrics_df = by_day.agg(
        F.count_if(~is_late).alias("n_ratings"),
        F.avg(F.when(~is_late, F.col("rating"))).alias("mean_rating"),
        F.count_if(is_late).alias("n_late"),
    )

    def commit_batch(version: int, batch_df: DataFrame) -> None:
        if not late_table.has(version):
            late_table.commit(
                version, batch_df.filter("late IS NOT NULL").select("late.*")
            )
        daily_table.commit(version, batch_df.filter("late IS NULL").drop("late"))

    await_streams(start_merge_stream(metrics_df, daily_table, commit_batch, interval))
    return daily_table.read()
