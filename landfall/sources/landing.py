"""Readers for the landing zone.

Date partition paths are passed explicitly, so only the requested partitions are listed and source
columns named year, month or day keep their values. Files with conflicting column types are scanned
separately and cast to a lossless common type.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.errors import MissingDayError, ReservedColumnError
from landfall.functions.dates import DATE_PARTS, LANDING_DATE, resolve_run_date
from landfall.functions.paths import partition_date_from_path
from landfall.lake import LandingZone
from landfall.operators.unify import union_with_schema
from landfall.sources.footers import group_folders_by_schema
from landfall.storage import Storage

_DAY_FOLDER_PATTERN = re.compile(r"/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})\Z")


def list_landed_days(spark: SparkSession, zone: LandingZone, table: str) -> list[date]:
    """List the table's partition dates, oldest first."""
    days = []
    for folder in Storage(spark).glob(
        f"{zone.table_folder(table)}/year=*/month=*/day=*"
    ):
        if match := _DAY_FOLDER_PATTERN.search(folder):
            with suppress(ValueError):
                days.append(date(*map(int, match.groups())))
    return sorted(days)


def list_landed_files(
    spark: SparkSession,
    zone: LandingZone,
    table: str,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """List each file's ``landing_date``, ``path`` and ``length`` for ``days`` (default: all).

    Files are opened only if the ``content`` column is also selected.
    """
    days = list_landed_days(spark, zone, table) if days is None else days
    files_df = spark.read.format("binaryFile").load(
        [zone.day_folder(table, day) for day in days]
    )
    return files_df.withColumn(LANDING_DATE, partition_date_from_path(files_df["path"]))


def read_landed_day(
    spark: SparkSession,
    zone: LandingZone,
    table: str,
    run_date: date | str | None = None,
) -> DataFrame:
    """Read one date partition, merging the schemas of its files."""
    return union_with_schema(
        scan_landed_day(spark, zone, table, resolve_run_date(run_date))
    )


def scan_landed_day(
    spark: SparkSession, zone: LandingZone, table: str, day: date
) -> list[DataFrame]:
    """Return one DataFrame per distinct schema in a date partition."""
    folder = zone.day_folder(table, day)
    groups = group_folders_by_schema(spark, [folder])
    if not groups:
        raise MissingDayError(f"No files were landed in {folder}")
    return [spark.read.schema(schema).parquet(*paths) for schema, paths in groups]


def read_landed_days(
    spark: SparkSession,
    zone: LandingZone,
    table: str,
    days: Sequence[date] | None = None,
    schema: StructType | str | None = None,
    day_column: str = LANDING_DATE,
) -> DataFrame:
    """Read the partitions for ``days`` (default: all), with the partition date as the first column.

    Passing ``schema`` selects its columns and avoids reading footers. Every file must store those
    columns with the given types.
    """
    days = list_landed_days(spark, zone, table) if days is None else days
    if schema is None:
        return union_with_schema(scan_landed_days(spark, zone, table, days, day_column))
    folders = [zone.day_folder(table, day) for day in days]
    return scan_with_day(spark, zone.table_folder(table), folders, schema, day_column)


def scan_landed_days(
    spark: SparkSession,
    zone: LandingZone,
    table: str,
    days: Sequence[date],
    day_column: str,
) -> list[DataFrame]:
    """Return one DataFrame per schema for ``days``, with the partition date as the first column."""
    folder = zone.table_folder(table)
    groups = group_folders_by_schema(
        spark, [zone.day_folder(table, day) for day in days]
    )
    if not groups:
        raise MissingDayError(f"No files to read in {folder}")
    return [
        scan_with_day(spark, folder, paths, schema, day_column)
        for schema, paths in groups
    ]


def scan_with_day(
    spark: SparkSession,
    table_folder: str,
    paths: Sequence[str],
    schema: StructType | str,
    day_column: str,
) -> DataFrame:
    """Read the given partition folders or files, with the partition date as the first column."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.schema(schema)
    # Partition columns have no per-row cost, but would shadow source columns with the same name.
    if not paths or {name.lower() for name in schema.names} & {*DATE_PARTS, day_column}:
        return _with_partition_date(reader.parquet(*paths), day_column)
    rows = reader.option("basePath", table_folder).parquet(*paths)
    return rows.select(F.make_date(*DATE_PARTS).alias(day_column), "*").drop(
        *DATE_PARTS
    )


def stream_landing_zone(
    spark: SparkSession, zone: LandingZone, table: str, schema: StructType | str
) -> DataFrame:
    """Stream rows from all of a table's partitions, with ``landing_date`` as the first column."""
    partition_glob = f"{zone.table_folder(table)}/year=????/month=??/day=??"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return _with_partition_date(reader.parquet(partition_glob), LANDING_DATE)


def _with_partition_date(rows: DataFrame, day_column: str) -> DataFrame:
    if day_column in rows.columns:
        raise ReservedColumnError(f"The source already has a column named {day_column}")
    partition_date = partition_date_from_path(
        rows.metadataColumn("_metadata")["file_path"]
    )
    return rows.select(partition_date.alias(day_column), "*")
