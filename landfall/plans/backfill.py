"""Backfill and reconcile the bronze history, a table of daily snapshots partitioned by day."""

from __future__ import annotations

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.errors import MissingDayError
from landfall.functions.dates import ROUTING_DAY
from landfall.lake import Lake
from landfall.operators.snapshot import INGESTION_DATE, build_bronze_snapshots
from landfall.sinks.catalog import replace_history_days
from landfall.sources.landing import list_landed_days, read_landed_days

# Each task writes one file per day, so a job spanning years would produce many small files.
DAYS_PER_JOB = 31


def backfill_history(
    spark: SparkSession,
    lake: Lake,
    table: str,
    first: date = date.min,
    last: date = date.max,
) -> DataFrame:
    """Rebuild the history of the landed days from ``first`` through ``last``.

    Schema drift between days (added, dropped or retyped columns) is handled without data loss.
    """
    days = [
        day for day in list_landed_days(spark, lake.zone, table) if first <= day <= last
    ]
    if not days:
        raise MissingDayError(f"{table} has no landed day from {first} through {last}")
    for day_batch in batched(days, DAYS_PER_JOB):
        landed_df = read_landed_days(
            spark, lake.zone, table, day_batch, day_column=ROUTING_DAY
        )
        replace_history_days(
            build_bronze_snapshots(landed_df, ROUTING_DAY), lake, table, day_batch
        )
    return spark.table(lake.history_table(table))


def reconcile_history(
    spark: SparkSession, lake: Lake, table: str, key: str | None = None
) -> DataFrame:
    """Compare daily row counts in the landing zone (``raw_rows``) and history (``bronze_rows``).

    Includes days present on only one side. If ``key`` is given, ``ids`` is its distinct count in
    the history.
    """
    landed_df = read_landed_days(
        spark, lake.zone, table, None, StructType(), INGESTION_DATE
    )
    raw_counts = landed_df.groupBy(INGESTION_DATE).agg(F.count("*").alias("raw_rows"))
    key_aggs = [F.count_distinct(key).alias("ids")] if key else []
    history_df = spark.table(lake.history_table(table))
    bronze_counts = history_df.groupBy(INGESTION_DATE).agg(
        F.count("*").alias("bronze_rows"), *key_aggs
    )
    return raw_counts.join(bronze_counts, INGESTION_DATE, "full").fillna(0)
