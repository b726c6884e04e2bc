"""Exactly-once streaming appends to folders that any Parquet reader can list.

A plain append is not enough: a replayed batch is written twice, and files left by a killed job are
committed by the next job in that folder. Spark's file sink avoids both problems, but only for
readers that use its metadata log, which a raw table over a single date partition does not.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from landfall.execution import parallel_map
from landfall.storage import OwnedFolder, Storage

_STAGED_MARKER = "_STAGED"


class StagedAppender:
    """Appends batches sequentially to the partitioned folder ``target``.

    ``staging`` must be a folder on the same file system that is hidden from readers of ``target``.
    """

    def __init__(
        self, spark: SparkSession, target: str, staging: str, partitions: Sequence[str]
    ) -> None:
        self._spark = spark
        self._storage = Storage(spark)
        self._target = target
        self._staging = staging
        self._partitions = partitions
        self._previous: dict[str, OwnedFolder] = {}

    def append(self, batch_name: str, write_fn: Callable[[str], object]) -> None:
        """Call ``write_fn`` on an empty staging folder, mark it complete and publish its files.

        If the marker already exists, a replayed batch only moves the remaining files.
        """
        for previous_batch in self._previous.keys() - {batch_name}:
            self._previous.pop(previous_batch).remove()
        if markers := self._storage.glob(
            f"{self._staging}/{batch_name}-*/{_STAGED_MARKER}"
        ):
            folder = markers[0].rpartition("/")[0]
        else:
            self._previous[batch_name] = self._storage.new_folder(
                self._staging, batch_name
            )
            folder = self._previous[batch_name].path
            write_fn(folder)
            self._storage.touch(f"{folder}/{_STAGED_MARKER}")
        publish_files(self._spark, folder, self._target, self._partitions)


def publish_files(
    spark: SparkSession, staged: str, target: str, partitions: Sequence[str]
) -> None:
    """Move the remaining Parquet files in ``staged`` to the matching partitions of ``target``."""
    storage = Storage(spark)

    def publish_file(file: str) -> None:
        _, *relative_parts = file.rsplit("/", len(partitions) + 1)
        storage.move(file, "/".join([target, *relative_parts]))

    pattern = "/".join([staged, *(f"{name}=*" for name in partitions), "*.parquet"])
    parallel_map(spark, publish_file, storage.glob(pattern))
