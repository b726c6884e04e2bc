"""Promote one landed day to the raw and bronze tables."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from landfall.functions.dates import resolve_run_date
from landfall.lake import Lake
from landfall.operators.snapshot import (
    INGESTION_DATE,
    build_bronze_snapshot,
    rename_reserved_column,
)
from landfall.operators.unify import get_stored_types, type_name, union_with_schema
from landfall.sinks.catalog import set_raw_table_location, replace_snapshot
from landfall.sinks.versioned import VersionedTable
from landfall.sources.landing import scan_landed_day

log = logging.getLogger(__name__)


class TableState(NamedTuple):
    """A table's ingestion date and its raw and bronze row counts at a point in time."""

    ingestion_date: date | None = None
    raw_rows: int = 0
    bronze_rows: int = 0


class TypeConflict(NamedTuple):
    """A column with conflicting types across a day's files, and its resolved type."""

    column: str
    stored: list[str]
    chosen: str


class Promotion(NamedTuple):
    state: TableState
    conflicts: list[TypeConflict]


def register_raw_table(
    spark: SparkSession, lake: Lake, table: str, run_date: date | str | None = None
) -> DataFrame:
    """Point the raw table at one day's files, using their merged schema, and return it.

    Raises and leaves the table unchanged if the day has no files.
    """
    day = resolve_run_date(run_date)
    folder, raw_df, _ = _locate_day(spark, lake, table, day)
    return set_raw_table_location(spark, lake, table, folder, raw_df.schema, day)


def promote(
    spark: SparkSession,
    lake: Lake,
    table: str,
    run_date: date | str | None = None,
    rename_reserved: bool = False,
) -> DataFrame:
    """Point raw at one landed day, overwrite bronze with that day's snapshot, and return bronze.

    The snapshot holds the day's deduplicated records with their ingestion date. Days can be
    promoted in any order and any number of times. Neither table changes until the new snapshot is
    fully written. Deduplication is the job's only shuffle. A source column named ``ingestion_date``
    is rejected unless ``rename_reserved`` allows renaming it.
    """
    promote_with_report(spark, lake, table, resolve_run_date(run_date), rename_reserved)
    return spark.table(lake.bronze_table(table))


def promote_with_report(
    spark: SparkSession,
    lake: Lake,
    table: str,
    day: date,
    rename_reserved: bool = False,
) -> Promotion:
    """Like :func:`promote`, but return the row counts observed on write and any type conflicts."""
    folder, raw_df, conflicts = _locate_day(spark, lake, table, day)
    records = rename_reserved_column(raw_df) if rename_reserved else raw_df
    observation = Observation()
    replace_snapshot(build_bronze_snapshot(records, day, observation), lake, table)
    set_raw_table_location(spark, lake, table, folder, raw_df.schema, day)
    return Promotion(
        TableState(day, observation.get["rows"] or 0, observation.get["distinct"]),
        conflicts,
    )


def get_table_state(spark: SparkSession, lake: Lake, table: str) -> TableState:
    """Return the current ingestion date and row counts of the raw and bronze catalog tables."""
    table_names = (lake.raw_table(table), lake.bronze_table(table))
    if not all(map(spark.catalog.tableExists, table_names)):
        return TableState()
    raw_df, bronze_df = map(spark.table, table_names)
    date_col = F.col(INGESTION_DATE)
    dates_df = bronze_df.select(date_col).union(raw_df.select(F.lit(None)))
    return TableState(
        *dates_df.agg(
            F.max(date_col), F.count_if(date_col.isNull()), F.count(date_col)
        ).first()
    )


def _locate_day(
    spark: SparkSession, lake: Lake, table: str, day: date
) -> tuple[str, DataFrame, list[TypeConflict]]:
    """Return the raw table location for a day, along with its rows and type conflicts.

    The location is the day's landing folder, unless a column type changed between that day's loads.
    A table cannot span files with conflicting types, so a lossless copy is written and used instead.
    """
    scans = scan_landed_day(spark, lake.zone, table, day)
    unified_df = union_with_schema(scans)
    conflicts = [
        TypeConflict(
            name, list(map(type_name, fields)), type_name(unified_df.schema[name])
        )
        for name, fields in get_stored_types(scans).items()
        if len(fields) > 1
    ]
    if not conflicts:
        return lake.zone.day_folder(table, day), unified_df, conflicts
    log.warning(
        "The files of %s for %s disagree about types: %s", table, day, conflicts
    )
    harmonised_table = VersionedTable(spark, lake.folder("harmonised", table))
    return (
        harmonised_table.replace(unified_df).folder,
        harmonised_table.read(unified_df.schema),
        conflicts,
    )
