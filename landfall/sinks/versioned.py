"""Versioned Parquet tables, where every write creates a new folder instead of overwriting.

A version is visible only once it has a commit marker, so a partial write leaves the table
unchanged. Assumes a single writer, which deletes only the superseded folders that it wrote itself.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.functions.names import exact_column
from landfall.storage import OwnedFolder, Storage

_COMMITTED_MARKER = "_COMMITTED"
_FULL, _DELTA = "full", "delta"


class Version(NamedTuple):
    """A committed folder containing a ``full`` snapshot or a ``delta`` on earlier versions."""

    number: int
    kind: str
    folder: str


class VersionedTable:
    """A table stored as a sequence of numbered version folders."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._spark = spark
        self._storage = Storage(spark)
        self._written: dict[int, OwnedFolder] = {}

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        versions = []
        for marker in self._storage.glob(f"{self.folder}/[0-9]*/{_COMMITTED_MARKER}"):
            folder = marker.rpartition("/")[0]
            number, kind, _ = folder.rpartition("/")[2].split("-")
            versions.append(Version(int(number), kind, folder))
        return sorted(versions)

    def live_versions(self) -> list[Version]:
        """Return the live versions: the latest full snapshot and any subsequent deltas."""
        versions = self.versions()
        base_number = max((v.number for v in versions if v.kind == _FULL), default=0)
        return [version for version in versions if version.number >= base_number]

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current rows. If ``schema`` is given, a table with no commits reads as empty."""
        return self._scan(self.live_versions(), schema)

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> Version:
        """Replace the table's contents with ``rows``, which may derive from the current version."""
        return self._commit(
            rows, _next_version_number(self.versions()), _FULL, partition_by
        )

    def add(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> Version:
        """Append ``rows`` as a delta, keeping the earlier versions live."""
        return self._commit(
            rows, _next_version_number(self.versions()), _DELTA, partition_by
        )

    def _scan(
        self, versions: Sequence[Version], schema: StructType | None
    ) -> DataFrame:
        if not versions and schema is None:
            raise FileNotFoundError(f"No version was committed in {self.folder}")
        reader = self._spark.read if schema is None else self._spark.read.schema(schema)
        return reader.parquet(*(version.folder for version in versions))

    def _commit(
        self, rows: DataFrame, number: int, kind: str, partition_by: Sequence[str] = ()
    ) -> Version:
        # Retain the currently live versions for one more commit so in-flight reads can finish.
        for superseded in self._written.keys() - {
            v.number for v in self.live_versions()
        }:
            self._written.pop(superseded).remove()
        folder = self._storage.new_folder(self.folder, f"{number:010d}-{kind}")
        rows.write.mode("append").partitionBy(*partition_by).parquet(folder.path)
        self._storage.touch(f"{folder.path}/{_COMMITTED_MARKER}")
        self._written[number] = folder
        return Version(number, kind, folder.path)


class MergedTable(VersionedTable, ABC):
    """A keyed table that merges incoming batches using :meth:`combine`.

    Small tables are rewritten for every batch. Large tables store batches as deltas and merge them
    on read until a compaction threshold is reached, so the cost of a batch scales with its own
    size rather than the table's.
    """

    always_rewrite_below_bytes = 256 * 1024 * 1024
    max_delta_share = 0.25
    max_deltas = 100

    @abstractmethod
    def combine(self, rows: DataFrame) -> DataFrame:
        """Reduce to one row per key, preserving the columns. Must be associative."""

    def merge(self, updates: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch. A streaming ``batch_id`` is the version number, so replays are skipped."""
        live_versions = self.live_versions()
        number = _next_version_number(live_versions) if batch_id is None else batch_id
        if number < _next_version_number(live_versions):
            return
        if live_versions and self._takes_a_delta(live_versions):
            self._commit(self.combine(updates), number, _DELTA)
        else:
            rows = (
                updates.unionByName(self._scan(live_versions, updates.schema))
                if live_versions
                else updates
            )
            self._commit(self.combine(rows), number, _FULL)

    def read(self, schema: StructType | None = None) -> DataFrame:
        live_versions = self.live_versions()
        rows = self._scan(live_versions, schema)
        return self.combine(rows) if len(live_versions) > 1 else rows

    def _takes_a_delta(self, live_versions: Sequence[Version]) -> bool:
        base_size, *delta_sizes = (
            self._storage.size(version.folder) for version in live_versions
        )
        return (
            base_size >= self.always_rewrite_below_bytes
            and len(delta_sizes) < self.max_deltas
            and sum(delta_sizes) < self.max_delta_share * base_size
        )


def overwrite_versioned_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the versioned table in ``folder`` and read it back, preserving column order."""
    table = VersionedTable(rows.sparkSession, folder)
    table.replace(rows, partition_by)
    stored_df = table.read(rows.schema)
    return (
        stored_df.select(*map(exact_column, rows.columns))
        if partition_by
        else stored_df
    )


def _next_version_number(versions: Sequence[Version]) -> int:
    return versions[-1].number + 1 if versions else 0
