"""Versioned output folders with atomic commits, so an interrupted or retried job never exposes partial output.

Every write goes to a new subfolder and becomes visible only once an empty commit marker of the same name exists::

    output/00000000-full-1f0c9a2e/examples/part-....parquet
    output/_committed/00000000-full-1f0c9a2e

A ``full`` version is a snapshot that supersedes all earlier versions, and an ``added`` version appends to them.
Nothing is overwritten or deleted, so readers of older versions are unaffected; retention is left to the folder's
owner. Concurrent writers are not supported. After the first thousand versions, markers are sharded into subfolders
of a thousand each, so finding the latest versions does not require a full listing.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from termweave.sources import paths

MARKERS = "_committed"
MARKERS_PER_FOLDER = 1000
ONWARD = "-onward"


class Version(NamedTuple):
    number: int
    is_full: bool
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of named tables that are committed together, read at the latest version or as of version ``until``."""

    spark: SparkSession
    path: str
    until: float = math.inf

    def history(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        marker_names = self._markers(f"{self.path}/{MARKERS}")
        versions = (
            Version(
                int(name.partition("-")[0]), "-full-" in name, f"{self.path}/{name}"
            )
            for name in marker_names
        )
        return (version for version in versions if version.number <= self.until)

    def latest(self) -> Version | None:
        return next(self.history(), None)

    def live_versions(self) -> list[Version]:
        """Return the latest full version and all subsequent versions, oldest first."""
        versions = []
        for version in self.history():
            versions.append(version)
            if version.is_full:
                break
        return versions[::-1]

    def last_number(self) -> int:
        """Return the latest version number, or -1 if nothing has been committed."""
        latest = self.latest()
        return latest.number if latest else -1

    def is_empty(self) -> bool:
        return self.latest() is None

    def locations(self, table: str) -> list[str]:
        """Return the table's path in each live version."""
        versions = self.live_versions()
        if not versions:
            raise FileNotFoundError(f"{self.path} holds no complete output")
        return [f"{version.path}/{table}" for version in versions]

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(*self.locations(table))

    @contextmanager
    def new_version(
        self, full: bool = True, number: int | None = None
    ) -> Iterator[str]:
        """Yield the path of a new version, and commit it if the ``with`` block exits without an error."""
        number = self.last_number() + 1 if number is None else number
        name = f"{number:08d}-{'full' if full else 'added'}-{uuid4().hex[:8]}"
        yield f"{self.path}/{name}"
        shard_start = number - number % MARKERS_PER_FOLDER
        subfolder = f"{shard_start:08d}{ONWARD}/" if shard_start else ""
        paths.create_marker(self.spark, f"{self.path}/{MARKERS}/{subfolder}{name}")

    def write(
        self,
        tables: Mapping[str, DataFrame],
        full: bool = True,
        number: int | None = None,
    ) -> None:
        """Write the tables as Parquet and commit them as a single version."""
        with self.new_version(full, number) as version_path:
            for table, df in tables.items():
                df.write.parquet(f"{version_path}/{table}")

    def _markers(self, folder: str) -> Iterator[str]:
        for name in paths.iter_names_descending(self.spark, folder):
            yield from (
                self._markers(f"{folder}/{name}") if name.endswith(ONWARD) else [name]
            )
