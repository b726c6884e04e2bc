"""Append-only writers for the landing zone. Existing files are never overwritten or deleted."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from landfall.errors import InvalidBatchError
from landfall.execution import parallel_map
from landfall.functions.dates import DATE_PARTS, date_parts, resolve_run_date
from landfall.functions.names import exact_column
from landfall.lake import LandingZone, day_path
from landfall.operators.validation import validate_batch, validate_columns


def land_parquet(
    batch: DataFrame, zone: LandingZone, table: str, run_date: date | str | None = None
) -> str:
    """Validate a flat batch, append it to its date partition and return the partition folder."""
    folder = zone.day_folder(table, resolve_run_date(run_date))
    snappy_appender(validate_batch(batch)).parquet(folder)
    return folder


def land_by_day(
    batch: DataFrame,
    zone: LandingZone,
    table: str,
    day_column: str,
    days: Collection[date] | None = None,
) -> dict[date, str]:
    """Append rows to date partitions by ``day_column``, which is dropped from the output.

    Returns the partition folder for each date; an empty batch writes nothing. Pass ``days``, if
    known, to avoid an extra scan of the batch.
    """
    return append_day_folders(batch, zone.table_folder(table), day_column, days)


def append_day_folders(
    batch: DataFrame,
    table_folder: str,
    day_column: str,
    days: Collection[date] | None = None,
) -> dict[date, str]:
    """Append rows like :func:`land_by_day`, to a table folder that may be outside a landing zone."""
    day_expr = exact_column(day_column)
    data_columns = batch.drop(day_column).columns
    validate_columns(data_columns)
    if days is None:
        days = [row[0] for row in batch.select(day_expr).distinct().collect()]
    if None in days:
        raise InvalidBatchError(f"Some rows have no {day_column}")
    folders = {day: f"{table_folder}/{day_path(day)}" for day in sorted(days)}

    def write_partition(day: date) -> None:
        snappy_appender(batch.filter(day_expr == F.lit(day)).drop(day_column)).parquet(
            folders[day]
        )

    # With partitionBy, a source column named year, month or day would be lost.
    if len(folders) <= 1 or {name.lower() for name in data_columns} & set(DATE_PARTS):
        parallel_map(batch.sparkSession, write_partition, folders)
    else:
        output_df = batch.withColumns(date_parts(day_expr)).drop(day_column)
        snappy_appender(output_df).partitionBy(*DATE_PARTS).parquet(table_folder)
    return folders


def snappy_appender(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("append").option("compression", "snappy")
