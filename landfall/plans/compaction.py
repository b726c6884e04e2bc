"""Compact a landing zone's small files into fewer, larger ones.

The output is a second zone with the same layout. The source zone is not modified, so raw tables
that point at it keep working, and it can be expired once its readers have migrated.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.errors import LandfallError
from landfall.execution import parallel_map
from landfall.functions.dates import LANDING_DATE
from landfall.functions.names import exact_column
from landfall.lake import LandingZone
from landfall.operators.unify import union_with_schema
from landfall.session import create_small_df
from landfall.sinks.landing import snappy_appender
from landfall.sinks.staged import publish_files
from landfall.sources.footers import group_files_by_schema
from landfall.sources.landing import list_landed_files, read_landed_days
from landfall.storage import Storage, escape_glob

# Prefix of the hidden manifests that list the source files compacted into a day folder.
_SOURCES_NAME = "_sources"
TARGET_FILE_BYTES = 128 * 1024 * 1024


class CompactedDay(NamedTuple):
    landing_date: date
    files_before: int
    files_after: int


class _Rewrite(NamedTuple):
    """The source files rewritten for one day, their rows, and the output's staging folder."""

    names: list[str]
    rows: DataFrame
    pending: str


def compact_landing(
    spark: SparkSession,
    source: LandingZone,
    target: LandingZone,
    table: str,
    days: Sequence[date] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> list[CompactedDay]:
    """Compact the given days (default: all) without a shuffle, preserving each day's columns.

    New files are published to ``target`` only after their row count is verified, along with a
    manifest of their source files. A rerun therefore resumes an interrupted compaction, and
    late-arriving files are compacted and appended by the next run.
    """
    storage = Storage(spark)
    source_sizes = _get_folder_sizes(spark, source, table, days)
    staging_root = target.staging_folder(table)

    def publish_day(day: date) -> None:
        """Publish the day's verified folders. The manifest marks them as such and is moved last."""
        for manifest_path in storage.glob(
            f"{staging_root}/compacting-{day}-*/{_SOURCES_NAME}-*"
        ):
            staging_path, _, name = manifest_path.rpartition("/")
            publish_files(spark, staging_path, target.day_folder(table, day), ())
            storage.move(manifest_path, f"{target.day_folder(table, day)}/{name}")

    def rewrite_day(day: date) -> _Rewrite | None:
        publish_day(day)
        folder = source.day_folder(table, day)
        manifests = storage.glob(f"{target.day_folder(table, day)}/{_SOURCES_NAME}-*")
        if not manifests and storage.data_files(target.day_folder(table, day)):
            raise LandfallError(
                f"{target.day_folder(table, day)} holds files of unknown origin"
            )
        processed_files = {
            name for path in manifests for name in json.loads(storage.read_text(path))
        }
        new_files = sorted(set(storage.data_files(folder)) - processed_files)
        if not new_files:
            return None
        groups = group_files_by_schema(
            spark, [f"{folder}/{name}" for name in new_files]
        )
        df = union_with_schema(
            [
                spark.read.schema(s).parquet(*map(escape_glob, paths))
                for s, paths in groups
            ]
        )
        staging_path = storage.new_folder(staging_root, f"compacting-{day}").path
        estimated_bytes = (
            source_sizes[day].bytes * len(new_files) / source_sizes[day].files
        )
        snappy_appender(
            df.coalesce(max(1, math.ceil(estimated_bytes / file_bytes)))
        ).parquet(staging_path)
        return _Rewrite(new_files, df, staging_path)

    rewrites = [
        rewrite
        for rewrite in parallel_map(spark, rewrite_day, sorted(source_sizes))
        if rewrite
    ]
    _verify_row_counts(spark, rewrites)
    for rewrite in rewrites:
        storage.write_text(
            f"{rewrite.pending}/{_SOURCES_NAME}-{uuid.uuid4().hex}",
            json.dumps(rewrite.names),
        )
    parallel_map(spark, publish_day, sorted(source_sizes))
    return [
        CompactedDay(
            day,
            source_sizes[day].files,
            len(storage.data_files(target.day_folder(table, day))),
        )
        for day in sorted(source_sizes)
    ]


def describe_compaction(
    spark: SparkSession,
    target: LandingZone,
    table: str,
    compacted: Sequence[CompactedDay],
    schema: StructType | None = None,
) -> DataFrame:
    """Read back each compacted day and return its row, distinct record and file counts."""
    df = read_landed_days(
        spark, target, table, [day.landing_date for day in compacted], schema
    )
    file_counts = create_small_df(
        spark, compacted, "landing_date date, files_before bigint, files_after bigint"
    )
    return (
        df.groupBy(*map(exact_column, df.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(LANDING_DATE)
        .agg(
            F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_records")
        )
        .join(file_counts, LANDING_DATE)
    )


def _get_folder_sizes(
    spark: SparkSession, zone: LandingZone, table: str, days: Sequence[date] | None
) -> dict[date, Row]:
    files_by_day = list_landed_files(spark, zone, table, days).groupBy(LANDING_DATE)
    sizes_df = files_by_day.agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )
    return {row[LANDING_DATE]: row for row in sizes_df.collect()}


def _verify_row_counts(spark: SparkSession, rewrites: Sequence[_Rewrite]) -> None:
    """Check each rewritten folder's row count against its source files in a single aggregation."""
    tagged_dfs = [
        df.select(
            F.lit(rewrite.pending).alias("folder"),
            F.lit(df is rewrite.rows).alias("original"),
        )
        for rewrite in rewrites
        for df in (
            rewrite.rows,
            spark.read.schema(rewrite.rows.schema).parquet(rewrite.pending),
        )
    ]
    if not tagged_dfs:
        return
    count_aggs = F.count_if("original"), F.count_if(~F.col("original"))
    row_counts = reduce(DataFrame.union, tagged_dfs).groupBy("folder").agg(*count_aggs)
    for folder, expected, actual in row_counts.collect():
        if actual != expected:
            raise LandfallError(
                f"{folder} holds {actual} rows, but its source has {expected}"
            )
