"""Build bronze snapshots by deduplicating raw rows and adding the ingestion date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from landfall.errors import InvalidBatchError, ReservedColumnError
from landfall.functions.dates import resolve_run_date
from landfall.functions.names import exact_column

INGESTION_DATE = "ingestion_date"

# Spark's planner recurses once per grouping column, so wider rows are grouped as one struct.
_MAX_GROUPING_COLUMNS = 200


def distinct_rows(df: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Deduplicate rows on all columns, treating null as equal to null and NaN as equal to NaN.

    No key is used, so different versions of an entity are all kept. Partial aggregation removes
    duplicates within each task before the shuffle, so heavily duplicated records cause no skew.
    ``observation`` receives the ``rows`` and ``distinct`` counts when an action runs on the result.
    """
    incomparable_columns = [
        field.name for field in df.schema if not _is_comparable(field.dataType)
    ]
    if incomparable_columns:
        raise InvalidBatchError(
            f"Maps and variants cannot be compared: {incomparable_columns}"
        )
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    is_wide = len(df.columns) > _MAX_GROUPING_COLUMNS
    keys_df = (
        positional_df.select(F.struct("*").alias("row")) if is_wide else positional_df
    )
    grouped_df = keys_df.groupBy(keys_df.columns).count()
    if observation is not None:
        # Observe after the shuffle so that recomputed tasks are not double-counted.
        metrics = F.sum("count").alias("rows"), F.count("*").alias("distinct")
        grouped_df = grouped_df.observe(observation, *metrics)
    return (grouped_df.select("row.*") if is_wide else grouped_df.drop("count")).toDF(
        *df.columns
    )


def with_ingestion_date(df: DataFrame, run_date: date | str | None) -> DataFrame:
    """Append the run date as the last column, ``ingestion_date``."""
    _check_no_reserved_column(df)
    return df.withColumn(INGESTION_DATE, F.lit(resolve_run_date(run_date)))


def build_bronze_snapshot(
    raw_df: DataFrame,
    run_date: date | str | None,
    observation: Observation | None = None,
) -> DataFrame:
    """Deduplicate one day's records and add the run date as ``ingestion_date``."""
    return with_ingestion_date(distinct_rows(raw_df, observation), run_date)


def build_bronze_snapshots(raw_df: DataFrame, date_column: str) -> DataFrame:
    """Deduplicate each day's records in one pass; ``date_column`` becomes ``ingestion_date``."""
    _check_no_reserved_column(raw_df)
    return (
        distinct_rows(raw_df)
        .withColumn(INGESTION_DATE, exact_column(date_column))
        .drop(date_column)
    )


def rename_reserved_column(df: DataFrame) -> DataFrame:
    """Rename a source's ``ingestion_date`` to ``source_ingestion_date`` to avoid a collision."""
    name = INGESTION_DATE
    while name in df.columns:
        name = f"source_{name}"
    return df.withColumnRenamed(INGESTION_DATE, name)


def _check_no_reserved_column(df: DataFrame) -> None:
    if INGESTION_DATE in map(str.lower, df.columns):
        raise ReservedColumnError(
            f"The source already has a column named {INGESTION_DATE}"
        )


def _is_comparable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_comparable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_comparable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)
