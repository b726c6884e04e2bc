"""Fixtures for the corpus operators."""

import os
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from landfall import execution
from landfall.operators import joins


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Force large-data query plans by disabling broadcasts and salting even small groups."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)


@pytest.fixture
def shuffle_disk(spark, monkeypatch):
    """Record shuffle bytes on disk per Parquet write, including files left by earlier writes."""
    original_write = DataFrameWriter.parquet
    cleanup_key = execution._SHUFFLE_CLEANUP_SETTING
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    retained_sizes, disk_usage = [], []

    def list_shuffle_files():
        return {
            file
            for path in local_dirs
            for file in Path(str(path)).glob("*/shuffle_*.data")
        }

    def write_and_measure(writer, path):
        existing_files = list_shuffle_files()
        cleanup = spark.conf.get(cleanup_key)
        size = 0
        # Disable cleanup so that the shuffle files can be measured after the write.
        spark.conf.set(cleanup_key, "false")
        try:
            original_write(writer, path)
        finally:
            spark.conf.set(cleanup_key, cleanup)
        for file in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                size += file.stat().st_size
        disk_usage.append(sum(retained_sizes) + size)
        if cleanup != "true":
            retained_sizes.append(size)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_measure)
    return disk_usage
