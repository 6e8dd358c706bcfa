"""Atomic publishing of output directories on any Hadoop file system that supports atomic renames."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from itemsim.session import run_concurrently

log = logging.getLogger(__name__)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def fail_if_exists(spark: SparkSession, output: str) -> None:
    """Raise FileExistsError if the output already exists; jobs never overwrite outputs."""
    if exists(spark, output):
        raise FileExistsError(f"output folder already exists: {output}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file, directory or glob."""
    fs, hadoop_path = _resolve_path(spark, path)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Return file sizes keyed by URI for a file, directory or glob, including empty and hidden files."""
    fs, hadoop_path = _resolve_path(spark, path)
    matches = fs.globStatus(hadoop_path)
    if not matches:
        raise FileNotFoundError(f"nothing matches {path}")
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    files = (status for status in fs.listStatus(paths) if status.isFile())
    return {status.getPath().toUri().toString(): status.getLen() for status in files}


def copy_file(spark: SparkSession, uri: str, target: str) -> None:
    """Copy the file at `uri`, as returned by `list_files`, to a new path."""
    copy_args = *_resolve_path(
        spark, getattr(spark._jvm, "java.net.URI")(uri)
    ), *_resolve_path(spark, target)
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
        *copy_args, False, False, spark._jsc.hadoopConfiguration()
    )


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, such as a settings file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_note(spark: SparkSession, path: str) -> str:
    """Read a text file written by `write_note`."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a uniquely named temporary directory under `parent` and delete it on exit."""
    fs, temp_dir = _resolve_path(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
    fs.mkdirs(temp_dir)
    try:
        yield str(temp_dir)
    finally:
        fs.delete(temp_dir, True)


@contextmanager
def publishing(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a hidden staging directory that is renamed to `output` once the block succeeds.

    Raises FileExistsError if `output` exists, leaving it unchanged. A failed or killed run creates no `output`.
    """
    fail_if_exists(spark, output)
    fs, target = _resolve_path(spark, output)
    with temporary_folder(
        spark, str(target.getParent()), f"_{target.getName()}.partial"
    ) as staging_dir:
        yield staging_dir
        write_note(spark, f"{staging_dir}/_SUCCESS", "")
        _, source = _resolve_path(spark, staging_dir)
        # If the target was created concurrently, rename moves the source inside it instead of failing.
        renamed = not fs.exists(target) and fs.rename(source, target)
        if not renamed or exists(spark, f"{target}/{source.getName()}"):
            raise FileExistsError(
                f"could not publish {output}; another run may have made it"
            )
    log.info("published %s", output)


def write_parts(output_dir: str, **parts: DataFrame) -> None:
    """Write each DataFrame to its named subdirectory: as text if its only column is `value`, otherwise as Parquet."""
    write_actions = [
        partial(
            df.write.text if df.columns == ["value"] else df.write.parquet,
            f"{output_dir}/{name}",
        )
        for name, df in parts.items()
    ]
    run_concurrently(next(iter(parts.values())).sparkSession, *write_actions)


def publish(spark: SparkSession, output: str, **parts: DataFrame) -> None:
    """Atomically write the given DataFrames to a new output directory."""
    with publishing(spark, output) as staging_dir:
        write_parts(staging_dir, **parts)


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Read a DataFrame's Parquet output so that downstream steps don't recompute it."""
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and fully qualified Path for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)
