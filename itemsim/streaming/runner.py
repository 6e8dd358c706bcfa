"""Write a stream to a versioned table, one commit per micro-batch.

The batch id is the table version, so writes are idempotent when a batch is replayed after a restart. Without a trigger
`interval`, such as '5 minutes', a stream processes the available data and stops.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from itemsim.scratch import checkpoint_root
from itemsim.session import apply_default_settings, local_defaults
from itemsim.sources.folders import exists, temporary_folder
from itemsim.sources.versioned import VersionedTable

Commit = Callable[[int, DataFrame], None]

# State is never evicted, so default to on-disk RocksDB with changelog checkpointing and no row count tracking.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SETTINGS_LOCK = Lock()


def start_write_stream(
    stream_df: DataFrame, table: VersionedTable, interval: str | None
) -> StreamingQuery:
    """Start a query that commits each micro-batch's new or changed rows to the table."""
    return _start_stream(stream_df, table, table.commit, interval)


def start_merge_stream(
    stream_df: DataFrame,
    table: VersionedTable,
    commit_batch: Commit,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `commit_batch`, which computes the table's next version.

    Each batch is staged as Parquet and read back in the table's own session. It can then be read repeatedly, and its
    joins get the adaptive skew handling that Spark disables inside a stateful stream.
    """
    spark = table.spark

    def stage_and_commit(version: int, batch_df: DataFrame) -> None:
        with temporary_folder(spark, checkpoint_root(spark), "batch") as staging_dir:
            batch_df.write.parquet(f"{staging_dir}/rows")
            commit_batch(
                version,
                spark.read.schema(batch_df.schema).parquet(f"{staging_dir}/rows"),
            )

    return _start_stream(stream_df, table, stage_and_commit, interval)


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def reading_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to list and read many files per task, without overriding explicit settings.

    By default Spark starts one listing task per file in a micro-batch, and one read task for every 32 files.
    A file source reads its session's config on every batch, so the streams must terminate within the block.
    """
    defaults = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "128k",
    }
    with _SETTINGS_LOCK:
        applied_keys = apply_default_settings(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _start_stream(
    stream_df: DataFrame,
    table: VersionedTable,
    commit_batch: Commit,
    interval: str | None,
) -> StreamingQuery:
    spark = table.spark
    checkpoint_dir = f"{table.path}/checkpoint"
    if table.versions() and not exists(spark, checkpoint_dir):
        raise FileExistsError(
            f"{table.path} has commits but no stream checkpoint to resume from"
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        if table.has(version):
            # A replayed batch must still be evaluated, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()
        else:
            commit_batch(version, batch_df)

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config on start, so the defaults only need to be set during that call.
    with _SETTINGS_LOCK:
        applied_keys = apply_default_settings(
            spark, STATE_DEFAULTS | local_defaults(spark)
        )
        try:
            return writer.start()
        finally:
            for key in applied_keys:
                spark.conf.unset(key)
