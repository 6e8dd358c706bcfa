"""Persist intermediate results in the shared checkpoint directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_ROOT_LOCK = Lock()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Without it, a local session gets one until the process ends."""
    sc = spark.sparkContext
    with _ROOT_LOCK:
        active_dir = sc.getCheckpointDir()
        root = spark.conf.get("spark.checkpoint.dir", None) or active_dir
        if root is None:
            if not sc.master.startswith("local"):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            root = _scratch_folder()
        if active_dir is None:
            sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialise_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialise a DataFrame and compute the named aggregates in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return materialise(observed_df), observation.get


def materialise_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialise a DataFrame and count its rows in the same pass."""
    rows, metrics = materialise_with_metrics(rows, n=F.count("*"))
    return rows, metrics["n"]


def spill(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet, for use in iterative self-joins.

    A checkpoint inherits Spark's size estimate, which repeated self-joins multiply until query planning stalls.
    """
    path = scratch_path(rows.sparkSession, "spill")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def spill_counting(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialise a DataFrame as Parquet and count its rows in the same pass."""
    observation = Observation()
    return (
        spill(rows.observe(observation, F.count("*").alias("n"))),
        observation.get["n"],
    )


def _scratch_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="itemsim-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
