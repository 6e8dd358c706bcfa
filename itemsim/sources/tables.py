"""Declared schemas of the Parquet input tables, and batch and stream readers for them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.sources.folders import is_file

SCHEMAS = {
    "review_records": "record_id BIGINT, dump_name STRING, received_at TIMESTAMP, record_text STRING",
    "dump_lines": "file_name STRING, byte_offset BIGINT, line_text STRING",
    "dump_files": "file_name STRING, file_text STRING",
    "rating_events": (
        "rating_id BIGINT, product_hash BIGINT, user_hash BIGINT, rating DOUBLE,"
        " rated_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "rating_lines": "line_no BIGINT, line_text STRING",
    "dictionary_lines": "line_no BIGINT, line_text STRING",
    "query_items": "query_no BIGINT, product_id STRING",
    "product_factors": "product_hash BIGINT, features ARRAY<FLOAT>",
    "user_factors": "user_hash BIGINT, features ARRAY<FLOAT>",
    "wide_factors": "product_hash BIGINT, features ARRAY<FLOAT>",
}

# Process a backlog in micro-batches of bounded size. By default Spark would skip files with an old modification time.
STREAM_OPTIONS = {"maxBytesPerTrigger": 16 << 30, "maxFileAge": "36500d"}


def table_path(folder: str, table_name: str) -> str:
    """Return the Parquet path of the named table under `folder`."""
    return f"{folder.rstrip('/')}/{table_name}.parquet"


def table_paths(folder: str, *table_names: str) -> list[str]:
    """Return the Parquet path of each named table under `folder`."""
    return [table_path(folder, table_name) for table_name in table_names]


def is_parquet_path(path: str) -> bool:
    """Return whether the path ends in `.parquet`, which distinguishes Parquet inputs from text inputs."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files using the schema of the named table."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def load_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the named table from a directory of tables."""
    return read_table(spark, table_path(folder, table_name), table_name)


def stream_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet files at `path` as a streaming DataFrame."""
    if is_file(spark, path):
        # The file source needs a directory or a glob, so turn a single file's path into a glob that matches only it.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**STREAM_OPTIONS)
        .parquet(path)
    )


def create_summary_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few result rows, such as one per trained model."""
    structs = [F.struct(*map(F.lit, row)).cast(f"STRUCT<{schema}>") for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
