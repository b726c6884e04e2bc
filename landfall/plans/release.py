"""Find stored bronze data that is no longer referenced by any table. Nothing is deleted here."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.lake import Lake
from landfall.session import create_small_df
from landfall.sinks.catalog import (
    RAW,
    TableDefinition,
    day_folders,
    load_table_definitions,
)
from landfall.sinks.versioned import VersionedTable, overwrite_versioned_table

_COPIES_SCHEMA = """
    layer string, table_name string, write_no int, ingestion_date date,
    state string, location string
"""


def stored_copies(spark: SparkSession, lake: Lake) -> DataFrame:
    """List the date partitions of every completed bronze or history write, using only storage.

    ``write_no`` numbers a table's writes from 1. ``state`` is ``live`` if the table references the
    copy at ``location``, otherwise ``superseded``. Each location is a single partition folder, so
    locations are never nested. Writes not yet published to their table are excluded.
    """
    definitions = load_table_definitions(spark, lake.warehouse)
    copies = [
        copy
        for table in definitions
        if table.layer != RAW
        for copy in _iter_stored_copies(spark, table)
    ]
    reader = spark.read.schema("ingestion_date date").option(
        "recursiveFileLookup", True
    )
    rows_per_file = (
        reader.parquet(*(copy[-1] for copy in copies))
        .groupBy("_metadata.file_path")
        .count()
    )
    rows_per_copy = rows_per_file.groupBy(_extract_copy_id("file_path")).agg(
        F.sum("count").alias("row_count")
    )
    copies_df = create_small_df(spark, copies, _COPIES_SCHEMA).select(
        "*", _extract_copy_id("location")
    )
    return (
        copies_df.join(rows_per_copy, "copy_id", "left")
        .drop("copy_id")
        .fillna({"row_count": 0})
    )


def write_release_list(spark: SparkSession, lake: Lake) -> DataFrame:
    """Write and return :func:`stored_copies`; ``state=superseded`` lists what can be cleaned up."""
    return overwrite_versioned_table(
        stored_copies(spark, lake), lake.folder("manifests", "release"), ["state"]
    )


def _iter_stored_copies(
    spark: SparkSession, definition: TableDefinition
) -> Iterator[tuple]:
    live_partitions = set(definition.day_folders.values())
    live_version_folders = {
        folder.rpartition("/")[0] for folder in live_partitions
    } or {definition.folder}
    versions = VersionedTable(
        spark, min(live_version_folders).rpartition("/")[0]
    ).versions()
    latest_live_number = max(
        (v.number for v in versions if v.folder in live_version_folders), default=-1
    )
    for version in (v for v in versions if v.number <= latest_live_number):
        write_key = definition.layer, definition.table, version.number + 1
        for day, folder in day_folders(spark, version).items():
            state = "live" if folder in live_partitions else "superseded"
            yield *write_key, date.fromisoformat(day), state, folder


def _extract_copy_id(path_column: str) -> Column:
    """Extract the version and date, which unlike the rest of a path are never percent-encoded."""
    return F.regexp_extract(
        path_column, "([0-9a-f]{32}/ingestion_date=[0-9-]+)", 1
    ).alias("copy_id")
