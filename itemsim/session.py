"""Spark session defaults and job submission helpers."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8
# The library only broadcasts tables whose measured size is within this limit.
MAX_BROADCAST_BYTES = 32 << 20

# These settings only take effect at session startup.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches generate the same code; these two settings let them reuse the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Values set through spark-submit override these defaults.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

Result = TypeVar("Result")


def build_session(
    app_name: str = "itemsim", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from spark-submit or `settings`, which takes precedence."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    apply_default_settings(spark, DEFAULT_SETTINGS | local_defaults(spark))
    return spark


def local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return local-mode defaults: one shuffle partition per core instead of Spark's 200. Empty on a cluster."""
    sc = spark.sparkContext
    is_local = sc.master.startswith("local")
    return (
        {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)} if is_local else {}
    )


def apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    """Apply defaults for config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def task_count(spark: SparkSession, n_rows: int, min_rows: int, max_rows: int) -> int:
    """Return the task count for a compute-heavy stage with little data, which Spark would otherwise over-coalesce.

    Uses the session's shuffle partition count, clamped to keep the rows per task within the given bounds.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(min(shuffle_partitions, n_rows // min_rows + 1), n_rows // max_rows + 1)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
