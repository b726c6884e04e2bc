"""Jobs that build raw, bronze, history and current tables from exported landing zones."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.execution import parallel_map
from landfall.functions.dates import LANDING_DATE
from landfall.operators.history import (
    LANDING_ORDER,
    get_current_rows,
    select_dated_records,
)
from landfall.operators.latest import get_latest_rows
from landfall.operators.records import RecordLayout, parse_and_validate_records
from landfall.operators.snapshot import build_bronze_snapshots
from landfall.plans.backfill import backfill_history, reconcile_history
from landfall.plans.guard import promote_latest_complete_day
from landfall.plans.promote import promote, get_table_state
from landfall.plans.upsert import CurrentTable, merge_into
from landfall.queries.tables import (
    create_lake,
    read_landed,
    read_responses,
    restore_landing_zone,
)
from landfall.session import create_small_df
from landfall.sinks.versioned import VersionedTable
from landfall.sources.landing import read_landed_days
from landfall.sources.payloads import get_successful_payloads
from landfall.storage import create_workspace
from landfall.territory.resources import (
    DAILY_TABLES,
    MUNICIPALITIES,
    STATES,
    TRACKED_COLUMNS,
    TRACKED_SCHEMA,
)

_LAYER_COUNTS_SCHEMA = (
    "ingestion_date date, raw_rows bigint, bronze_rows bigint, landed_rows bigint"
)
_HISTORY_COUNTS_SCHEMA = (
    "ingestion_date date, raw_rows bigint, bronze_rows bigint, ids bigint"
)


def promote_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the latest states partition and return the bronze table."""
    return _promote_latest(spark, data_dir, STATES)


def promote_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the latest municipalities partition and return the bronze table."""
    return _promote_latest(spark, data_dir, MUNICIPALITIES)


def promote_past_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each table back from its latest day to its earliest and return row counts per layer."""
    lake = create_lake(spark)

    def roll_back(table: str) -> DataFrame:
        days = restore_landing_zone(spark, data_dir, lake, table)
        if not days:
            return create_small_df(spark, [], _LAYER_COUNTS_SCHEMA)
        promote(spark, lake, table, days[-1])
        promote(spark, lake, table, days[0])
        landed_row_count = read_landed_days(
            spark, lake.zone, table, schema="id bigint"
        ).count()
        return create_small_df(
            spark,
            [(*get_table_state(spark, lake, table), landed_row_count)],
            _LAYER_COUNTS_SCHEMA,
        )

    return _run_for_daily_tables(spark, roll_back)


def backfill_bronze_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each table's history, rebuild only its latest day, and reconcile the counts."""
    lake = create_lake(spark)

    def backfill(table: str) -> DataFrame:
        days = restore_landing_zone(spark, data_dir, lake, table)
        if not days:
            return create_small_df(spark, [], _HISTORY_COUNTS_SCHEMA)
        backfill_history(spark, lake, table, days[0], days[-1])
        backfill_history(spark, lake, table, first=days[-1])
        return reconcile_history(spark, lake, table, key="id")

    return _run_for_daily_tables(spark, backfill)


def guarded_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each table's latest complete day and return the promotion decision for every day."""
    lake = create_lake(spark)

    def promote_table(table: str) -> DataFrame:
        return promote_latest_complete_day(
            select_dated_records(read_landed(spark, data_dir, table)), lake, table
        )

    return _run_for_daily_tables(spark, promote_table)


def upsert_current_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rows into a current table in two batches, split at the midpoint of ``landed_at``."""
    landed = read_landed(spark, data_dir)
    landed_at = F.col("landed_at")
    midpoint = F.min(landed_at) + (F.max(landed_at) - F.min(landed_at)) / 2
    cutoff = F.lit(landed.agg(midpoint.cast("string")).first()[0]).cast("timestamp_ntz")
    table = CurrentTable(spark, create_workspace(spark, "current"))
    table.upsert(landed.filter(landed_at <= cutoff))
    table.upsert(landed.filter(landed_at > cutoff))
    return table.read()


def merge_fetched_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the logged payloads into the landed municipalities and report the action per ID."""
    landed = read_landed(spark, data_dir).select("id", *TRACKED_COLUMNS, *LANDING_ORDER)
    table = VersionedTable(spark, create_workspace(spark, "merged"))
    table.replace(get_current_rows(landed))

    arrival_order = ("run_date", "response_id", "record_no")
    payloads = get_successful_payloads(read_responses(spark, data_dir), MUNICIPALITIES)
    records = parse_and_validate_records(
        payloads, RecordLayout.declared(TRACKED_SCHEMA)
    )
    keyed_rows = records.select("record.*", *arrival_order).filter(
        F.col("id").isNotNull()
    )
    return merge_into(
        table, get_latest_rows(keyed_rows, ["id"], arrival_order).drop(*arrival_order)
    )


def _promote_latest(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    lake = create_lake(spark)
    days = restore_landing_zone(spark, data_dir, lake, table)
    if not days:
        return build_bronze_snapshots(
            select_dated_records(read_landed(spark, data_dir, table)), LANDING_DATE
        )
    return promote(spark, lake, table, days[-1])


def _run_for_daily_tables(
    spark: SparkSession, job: Callable[[str], DataFrame]
) -> DataFrame:
    def run_for_table(table: str) -> DataFrame:
        return job(table).select(F.lit(table).alias("table_name"), "*")

    return reduce(DataFrame.union, parallel_map(spark, run_for_table, DAILY_TABLES))
