"""Schemas and readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.sources.folders import get_size_bytes
from itemsim.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}

_MIN_BYTES_PER_TASK = 2 << 20


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table from a folder of tables."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def load_for_scanning(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents for per-character processing, repartitioning across cores if too small for Spark to split."""
    docs = load(spark, folder, "documents")
    n_tasks = (
        get_size_bytes(spark, table_path(folder, "documents")) // _MIN_BYTES_PER_TASK
        + 1
    )
    n_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(min(n_tasks, n_cores), F.xxhash64("doc_id"))
        if 1 < n_tasks <= 2 * n_cores
        else docs
    )
