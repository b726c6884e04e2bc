"""Migrate a landing zone with conflicting column types to one that Spark can read directly."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from landfall.errors import LandfallError
from landfall.functions.dates import LANDING_DATE
from landfall.lake import LandingZone
from landfall.operators.unify import FLOAT_TYPES, infer_common_schema, union_with_schema
from landfall.sinks.landing import append_day_folders
from landfall.sources.landing import (
    list_landed_days,
    read_landed_days,
    scan_landed_days,
)
from landfall.storage import Storage


def harmonise_landing(
    spark: SparkSession,
    source: LandingZone,
    target: LandingZone,
    table: str,
    integer_columns: Iterable[str] = (),
    float_flag: str | None = None,
) -> DataFrame:
    """Copy a table to ``target`` with one type per column, and return the copy.

    A pandas-based writer stores an integer column as double whenever a batch contains nulls in it.
    Such columns are cast back to bigint if the cast is lossless. Columns in ``integer_columns`` are
    forced to bigint, and values that do not fit become null. If ``float_flag`` is given, a column
    with that name flags rows whose source file stored any integer column as floating point.

    The source files are not modified. The copy is published with a single rename, so an
    interrupted run is safe to retry.
    """
    storage = Storage(spark)
    folder = target.table_folder(table)
    if storage.exists(folder):
        raise LandfallError(f"{folder} exists already")
    days = list_landed_days(spark, source, table)
    scans = scan_landed_days(spark, source, table, days, LANDING_DATE)
    schema = infer_common_schema(scans, integer_columns)

    def add_float_flag(df: DataFrame) -> DataFrame:
        float_columns = (
            field.name for field in df.schema if isinstance(field.dataType, FLOAT_TYPES)
        )
        was_float = any(schema[name].dataType == LongType() for name in float_columns)
        return df.withColumn(float_flag, F.lit(was_float))

    if float_flag:
        scans, schema = list(map(add_float_flag, scans)), schema.add(
            float_flag, "boolean"
        )
    unified_df = union_with_schema(scans, schema)
    staging_path = storage.new_folder(target.staging_folder(table), "harmonising").path
    append_day_folders(unified_df, staging_path, LANDING_DATE, days)
    storage.move(staging_path, folder)
    return read_landed_days(
        spark, target, table, schema=unified_df.drop(LANDING_DATE).schema
    )
