"""A versioned Parquet table that supports appends and upserts without modifying or deleting existing files."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsim.operators.groups import top_n_per_group
from itemsim.sources.folders import (
    list_child_names,
    exists,
    publish,
    publishing,
    read_note,
    write_note,
    write_parts,
)

_ROW_OVERHEAD_BYTES = 24


@dataclass(frozen=True)
class VersionedTable:
    """A directory of numbered commits, each published by a single rename and containing only the changed rows.

    With a `key`, rows are upserted; without one, they are appended. A commit may include side outputs, such as a
    quarantine table, which are published atomically with its rows. Every `snapshot_every` commits are compacted into
    a snapshot, the same number of snapshots into a larger one, and so on. As a result, reads scan few directories and
    each row is rewritten only a few times.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    snapshot_every: int = 32

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VersionedTable":
        """Open an existing table using the schema and key recorded in its latest commit."""
        table = cls(spark, path, schema="")
        if not table.versions():
            raise FileNotFoundError(f"no table with a finished commit at {path}")
        return cls(
            spark,
            path,
            **json.loads(
                read_note(spark, f"{table.folder(table.versions()[-1])}/layout.json")
            ),
        )

    def versions(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        return self._numbers("commit")

    def has(self, version: int) -> bool:
        """Return whether the version has been committed."""
        return exists(self.spark, self.folder(version))

    def next_version(self) -> int:
        """Return the version number for the next commit."""
        return max(self.versions(), default=-1) + 1

    def folder(self, version: int, kind: str = "commit") -> str:
        """Return the directory containing a version's `rows` and side outputs."""
        return f"{self.path}/{kind}-{version:010d}"

    def commit(self, version: int, rows: DataFrame, **side_outputs: DataFrame) -> None:
        """Atomically commit `rows` as a new version. There must be at most one row per key.

        If two writers commit the same version, the second fails.
        """
        with publishing(self.spark, self.folder(version)) as staging_dir:
            write_parts(staging_dir, rows=_with_version(rows, version), **side_outputs)
            write_note(
                self.spark,
                f"{staging_dir}/layout.json",
                json.dumps({"schema": self.schema, "key": self.key}),
            )
        if (n_commits := self._span(version)) > 1:
            snapshot_df = self.read(since=version + 1 - n_commits).hint("rebalance")
            publish(
                self.spark,
                self.folder(version, "snapshot"),
                rows=_with_version(snapshot_df, version),
            )

    def read(self, since: int = 0, before: float = math.inf) -> DataFrame:
        """Read the current rows, optionally using only the commits in the version range [`since`, `before`)."""
        snapshot_versions = set(self._numbers("snapshot"))
        folders = []
        for version in reversed(self.versions()):
            if since <= version < before:
                use_snapshot = (
                    version in snapshot_versions
                    and version + 1 - self._span(version) >= since
                )
                folders.append(
                    self.folder(version, "snapshot" if use_snapshot else "commit")
                )
                before = version + 1 - (self._span(version) if use_snapshot else 1)
        rows = self._scan(folders, "rows", f"{self.schema}, version BIGINT")
        if self.key and len(folders) > 1:
            rows = top_n_per_group(rows, self.key, [F.desc("version")], 1).drop("rank")
        return rows.drop("version")

    def side_output(self, name: str, schema: str) -> DataFrame:
        """Read the named side output across all commits."""
        return self._scan(
            [self.folder(version) for version in self.versions()], name, schema
        )

    def _span(self, version: int) -> int:
        """Return the number of commits compacted into the snapshot that ends at `version`."""
        n_commits = 1
        while (version + 1) % (n_commits * max(self.snapshot_every, 2)) == 0:
            n_commits *= max(self.snapshot_every, 2)
        return n_commits

    def _scan(self, folders: list[str], name: str, schema: str) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(
            *[f"{folder}/{name}" for folder in folders]
        )
        return df if folders else df.limit(0)

    def _numbers(self, kind: str) -> list[int]:
        name_parts = (
            name.partition("-") for name in list_child_names(self.spark, self.path)
        )
        return sorted(int(number) for prefix, _, number in name_parts if prefix == kind)


def _with_version(rows: DataFrame, version: int) -> DataFrame:
    return rows.withColumn("version", F.lit(version).cast("bigint"))
