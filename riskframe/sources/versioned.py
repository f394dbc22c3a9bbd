"""A versioned Parquet table with atomic writes."""

import posixpath
import re
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from riskframe.sources.files import (
    list_finished_subfolders,
    mark_finished,
    resolve_hadoop_path,
)

_FOLDER_NAME = re.compile(r"version-(\d+)(?:-by-(.+))?")


class _Version(NamedTuple):
    """A full snapshot of the table or, if ``key`` is set, a delta of rows to upsert on that key."""

    number: int
    key: str | None = None

    @property
    def name(self) -> str:
        return f"version-{self.number:08d}" + (f"-by-{self.key}" if self.key else "")


@dataclass
class VersionedTable:
    """A table that writes each version to a new numbered folder and reads only committed versions.

    A failed write therefore leaves the existing rows intact. An upsert writes only a delta, and once there are
    ``max_changes`` deltas, the next upsert compacts them into a snapshot. Writing a snapshot deletes the versions
    that this instance wrote before the previous snapshot. Versions from earlier runs are retained as history.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    location: str
    max_changes: int = 8
    _written: list[_Version] = field(default_factory=list, init=False)

    def version(self) -> int:
        """Return the current version number, or 0 before the first write."""
        return max((version.number for version in self._current()), default=0)

    def read(self) -> DataFrame:
        if not (versions := self._current()):
            raise FileNotFoundError(f"No table has been stored at {self.location}")
        snapshot = self.spark.read.parquet(self._folder(versions[0]))
        if not (key := versions[-1].key):
            return snapshot
        reader = self.spark.read.schema(snapshot.schema)
        deltas = (
            reader.parquet(self._folder(v)).withColumn("_version", lit(v.number))
            for v in versions[1:]
        )
        changes = reduce(DataFrame.union, deltas)
        latest_versions = changes.groupBy(key).agg(F.max("_version").alias("_version"))
        unchanged = snapshot.join(latest_versions, key, "left_anti").select(
            *snapshot.columns
        )
        return unchanged.union(
            changes.join(latest_versions, [key, "_version"]).select(*snapshot.columns)
        )

    def read_or_create(self, initial: DataFrame | None) -> DataFrame:
        """Read the table, first creating it from ``initial`` if it does not exist yet."""
        if initial is not None and not self.version():
            self.replace(initial)
        return self.read()

    def replace(self, rows: DataFrame) -> None:
        retained_versions = self._current()
        self._write(rows, _Version(self.version() + 1))
        while (
            retained_versions and self._written[0].number < retained_versions[0].number
        ):
            fs, path = resolve_hadoop_path(
                self.spark, self._folder(self._written.pop(0))
            )
            fs.delete(path, True)

    def upsert(self, changes: DataFrame, key: str) -> None:
        """Replace all rows whose key is in ``changes`` and insert rows with new keys. Keys must not be null."""
        versions = self._current()
        if len(versions) > self.max_changes or (
            versions and versions[-1].key not in (None, key)
        ):
            self.replace(self.read())
        self._write(changes, _Version(self.version() + 1, key if versions else None))

    def _current(self) -> list[_Version]:
        """Return the latest snapshot and all subsequent deltas."""
        matches = map(
            _FOLDER_NAME.fullmatch, list_finished_subfolders(self.spark, self.location)
        )
        versions = sorted(
            _Version(int(match[1]), match[2]) for match in matches if match
        )
        snapshot_number = max(
            (version.number for version in versions if not version.key), default=0
        )
        return [version for version in versions if version.number >= snapshot_number]

    def _write(self, rows: DataFrame, version: _Version) -> None:
        rows.write.mode("overwrite").parquet(self._folder(version))
        mark_finished(self.spark, self._folder(version))
        self._written.append(version)

    def _folder(self, version: _Version) -> str:
        return posixpath.join(self.location, version.name)
