"""Store numbered releases in a directory and track which one is being served.

Published releases are immutable. Activating a release publishes a numbered pointer to it, so readers switch between
complete releases atomically, on both promotion and rollback.
"""

import json
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from itemsim.sources.folders import (
    list_child_names,
    publishing,
    read_note,
    write_note,
    write_parts,
)


class Release(NamedTuple):
    """Release metadata: its number, table directory, parent release and the fingerprints of all included dumps."""

    number: int
    folder: str
    parent: int | None
    dumps: list[str]


@dataclass(frozen=True)
class ReleaseStore:
    """Manage the releases stored under a root path."""

    spark: SparkSession
    path: str

    def serving(self) -> Release:
        """Return the active release."""
        pointer_version = self._next("serving") - 1
        if pointer_version < 0:
            raise FileNotFoundError(f"no release is in service at {self.path}")
        number = int(
            read_note(
                self.spark, f"{self._folder('serving', pointer_version)}/release.txt"
            )
        )
        folder = self._folder("release", number)
        return Release(
            number, folder, **json.loads(read_note(self.spark, f"{folder}/origin.json"))
        )

    def publish(
        self, parent: Release | None, dumps: list[str], **tables: DataFrame
    ) -> Release:
        """Write a release and activate it. Activation fails if `parent` is no longer the active release."""
        number = self._next("release")
        with publishing(self.spark, self._folder("release", number)) as staging_dir:
            write_parts(staging_dir, **tables)
            lineage = {"parent": parent and parent.number, "dumps": dumps}
            write_note(self.spark, f"{staging_dir}/origin.json", json.dumps(lineage))
        self.switch(parent, number)
        return Release(number, self._folder("release", number), **lineage)

    def switch(self, expected: Release | None, number: int) -> None:
        """Activate a release if `expected` is still active. If two runs replace the same release, the second fails."""
        pointer_version = self._next("serving")
        if (self.serving() if pointer_version else None) != expected:
            raise FileExistsError(f"another release is in service at {self.path}")
        with publishing(
            self.spark, self._folder("serving", pointer_version)
        ) as staging_dir:
            write_note(self.spark, f"{staging_dir}/release.txt", str(number))

    def _folder(self, kind: str, number: int) -> str:
        return f"{self.path}/{kind}-{number:06d}"

    def _next(self, kind: str) -> int:
        name_parts = (
            name.partition("-") for name in list_child_names(self.spark, self.path)
        )
        return max(
            (int(number) + 1 for prefix, _, number in name_parts if prefix == kind),
            default=0,
        )
