"""Streaming queries that process all available input and then read back their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.functions.dates import LANDING_DATE
from landfall.operators.history import LANDING_ORDER
from landfall.operators.records import flatten_schema
from landfall.operators.snapshot import INGESTION_DATE
from landfall.queries.tables import create_lake, stream_table
from landfall.sources.landing import read_landed_days
from landfall.storage import create_workspace
from landfall.streaming import layers, monitoring
from landfall.streaming.runner import run_available_now
from landfall.territory.resources import (
    MUNICIPALITIES,
    MUNICIPALITY_SCHEMA,
    TRACKED_COLUMNS,
)


def stream_ingest_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all municipality responses into the landing zone and return the landed records."""
    lake = create_lake(spark)
    responses = stream_table(spark, data_dir, "api_responses")
    run_available_now(
        layers.ingest_stream(responses, lake, MUNICIPALITIES, MUNICIPALITY_SCHEMA)
    )
    record_schema = flatten_schema(MUNICIPALITY_SCHEMA)
    landing_schema = StructType(
        [*StructType.fromDDL("response_id bigint, record_no int"), *record_schema]
    )
    landed = read_landed_days(spark, lake.zone, MUNICIPALITIES, schema=landing_schema)
    return landed.select("response_id", "record_no", LANDING_DATE, *record_schema.names)


def stream_bronze_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed rows into a date-partitioned bronze table and return it."""
    landed = stream_table(spark, data_dir, "landed_municipalities")
    bronze_dir = create_workspace(spark, "bronze")
    run_available_now(layers.build_bronze_stream_writer(landed, bronze_dir))
    bronze_schema = landed.drop(*LANDING_ORDER).schema.add(INGESTION_DATE, "date")
    return spark.read.schema(bronze_schema).parquet(bronze_dir)


def stream_current_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row for each municipality, maintained by streaming upserts."""
    current_table = layers.CurrentRows(spark, create_workspace(spark, "current"))
    run_available_now(
        current_table.follow(
            stream_table(spark, data_dir, "landed_municipalities"), TRACKED_COLUMNS
        )
    )
    return current_table.read().drop("row_id")


def stream_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry of all fields observed in each table's payloads."""
    registry = monitoring.FieldRegistry(spark, create_workspace(spark, "fields"))
    run_available_now(registry.follow(stream_table(spark, data_dir, "api_responses")))
    return registry.read()


def stream_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts, transient failures and throttled responses per table and hour."""
    hourly_errors = monitoring.HourlyFetchErrors(
        spark, create_workspace(spark, "errors")
    )
    run_available_now(
        hourly_errors.follow(stream_table(spark, data_dir, "api_responses"))
    )
    return hourly_errors.read()


def stream_overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that were not served within ten minutes."""
    status_table = monitoring.RequestStatusTable(
        spark, create_workspace(spark, "ledger")
    )
    requests = stream_table(spark, data_dir, "api_requests")
    run_available_now(
        status_table.follow(requests, stream_table(spark, data_dir, "api_responses"))
    )
    return status_table.overdue()
