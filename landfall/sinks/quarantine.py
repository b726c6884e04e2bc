"""Quarantine for rejected payloads, which are stored in full for debugging and replay.

The quarantine is a folder of immutable batches. A replay adds a new batch that lists the batches
it supersedes, which readers then skip.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from landfall.lake import Lake
from landfall.storage import Storage

_COLUMNS = {
    "table_name": "string",
    "run_date": "date",
    "origin": "string",
    "verdict": "string",
    "body": "string",
}
_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in _COLUMNS.items())
_REPLACES, _FINISHED = "_REPLACES", "_FINISHED"

log = logging.getLogger(__name__)


def quarantine_payloads(
    rejected: DataFrame, lake: Lake, batch_name: str | None = None
) -> DataFrame:
    """Write rejected payloads to the lake's quarantine and return the stored rows.

    Each batch has its own folder, so concurrent runs do not conflict. Calls with the same
    ``batch_name`` are idempotent.
    """
    spark = rejected.sparkSession
    root = _get_quarantine_folder(lake)
    storage = Storage(spark)
    target = f"{root}/{batch_name or uuid.uuid4().hex}"
    if not storage.exists(target):
        staging_folder = storage.new_folder(root, "_pending").path
        rejected.select(*_COLUMNS).write.mode("append").parquet(staging_folder)
        storage.move(staging_folder, target)
        log.info("Rejected payloads, if any, are in %s", target)
    return read_batches(spark, [target])


def read_quarantine(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read all currently quarantined payloads, with their origin, verdict and body."""
    return read_batches(spark, list_active_batches(spark, lake))


def read_batches(spark: SparkSession, batch_folders: Sequence[str]) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(*batch_folders)


def list_active_batches(spark: SparkSession, lake: Lake) -> list[str]:
    """List the batch folders that have not been superseded by a replay."""
    batch_folders = Storage(spark).glob(f"{_get_quarantine_folder(lake)}/[^._]*")
    superseded = {
        name
        for metadata in _read_replacement_metadata(spark, lake).values()
        for name in metadata["replaces"]
    }
    return [
        folder
        for folder in batch_folders
        if folder.rpartition("/")[2] not in superseded
    ]


def replace_batches(
    rejected: DataFrame, lake: Lake, batch_folders: Sequence[str], metadata: dict
) -> None:
    """Supersede ``batch_folders`` with ``rejected`` and its ``metadata`` in a single rename."""
    storage = Storage(rejected.sparkSession)
    batch_names = [folder.rpartition("/")[2] for folder in batch_folders]
    staging_folder = storage.new_folder(_get_quarantine_folder(lake), "_pending").path
    rejected.select(*_COLUMNS).write.mode("append").parquet(staging_folder)
    storage.write_text(
        f"{staging_folder}/{_REPLACES}",
        json.dumps(metadata | {"replaces": batch_names}),
    )
    storage.move(
        staging_folder, f"{_get_quarantine_folder(lake)}/replay-{uuid.uuid4().hex}"
    )


def get_pending_replacements(spark: SparkSession, lake: Lake) -> dict[str, dict]:
    """Return metadata by batch folder for replacements awaiting :func:`finish_replacement`."""
    storage = Storage(spark)
    metadata = _read_replacement_metadata(spark, lake)
    return {
        folder: metadata[folder]
        for folder in metadata
        if not storage.exists(f"{folder}/{_FINISHED}")
    }


def finish_replacement(spark: SparkSession, batch_folder: str) -> None:
    Storage(spark).touch(f"{batch_folder}/{_FINISHED}")


def _read_replacement_metadata(spark: SparkSession, lake: Lake) -> dict[str, dict]:
    storage = Storage(spark)
    metadata_paths = storage.glob(
        f"{_get_quarantine_folder(lake)}/replay-*/{_REPLACES}"
    )
    return {
        path.rpartition("/")[0]: json.loads(storage.read_text(path))
        for path in metadata_paths
    }


def _get_quarantine_folder(lake: Lake) -> str:
    return lake.folder("quarantine", "payloads")
