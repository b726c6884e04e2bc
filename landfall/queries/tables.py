"""Readers for a data directory's ``NAME.parquet`` tables, and helpers to load them into a lake."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.execution import repartition_small_scan
from landfall.functions.dates import LANDING_DATE
from landfall.lake import Lake
from landfall.operators.history import select_dated_records
from landfall.sinks.landing import land_by_day
from landfall.storage import create_workspace
from landfall.territory.resources import CENSUS, MUNICIPALITIES, STATES

# Cap the micro-batch size to limit the work lost if a stream stops while processing a backlog.
MICRO_BATCH_BYTES = 256 * 1024**3

_LANDING_COLUMNS_DDL = "row_id bigint, landing_date date, landed_at timestamp_ntz"
_UNIT_FIELDS_DDL = "id: bigint, name: string"

SCHEMAS = {
    "api_requests": """
        request_id bigint, requested_at timestamp_ntz, dt string, base_url string, path string
    """,
    "api_responses": """
        response_id bigint, request_id bigint, run_date date, path string,
        fetched_at timestamp_ntz, status int, retry_after int, elapsed_ms int, body string
    """,
    "nested_municipalities": f"""
        id bigint, name string, population bigint, aliases array<string>,
        microregion struct<
            {_UNIT_FIELDS_DDL}, state: struct<id: bigint, code: string, name: string, region: struct<{_UNIT_FIELDS_DDL}>>
        >,
        urbanarea struct<{_UNIT_FIELDS_DDL}>, centroid struct<lat: double, lon: double>,
        districts array<struct<{_UNIT_FIELDS_DDL}>>
    """,
    "landed_municipalities": f"""
        {_LANDING_COLUMNS_DDL},
        id bigint, name string, population bigint, area_km2 double, aliases array<string>,
        microregion_id bigint, microregion_name string,
        microregion_state_id bigint, microregion_state_code string, microregion_state_name string,
        microregion_state_region_id bigint, microregion_state_region_name string,
        urbanarea_id bigint, urbanarea_name string
    """,
    "landed_states": f"""
        {_LANDING_COLUMNS_DDL}, id bigint, code string, name string, region_id bigint, region_name string
    """,
    "landing_files": "object_key string, size_bytes bigint, created_at timestamp_ntz",
    "rerun_payloads": "payload_id bigint, run_date date, run_no int, body string",
}

# Maps each resource to the table containing its landing zone export.
EXPORTS = {STATES: "landed_states", MUNICIPALITIES: "landed_municipalities"}
# The nested export has no date column.
NESTED_EXPORT_DATE = date(2026, 1, 5)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream. The glob pattern matches a directory or a single file."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", MICRO_BATCH_BYTES
    )
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the response log, partitioned so that bodies can be parsed in parallel."""
    return repartition_small_scan(
        read_table(spark, data_dir, "api_responses"), "response_id"
    )


def read_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read census response bodies as payloads. The census is fetched several times a day."""
    return repartition_small_scan(
        read_table(spark, data_dir, "rerun_payloads"), "payload_id"
    ).withColumns(
        {
            "table_name": F.lit(CENSUS),
            "origin": F.concat(F.lit("payload "), "payload_id"),
            "failure": F.lit(None).cast("string"),
        }
    )


def read_landed(
    spark: SparkSession, data_dir: str, table: str = MUNICIPALITIES
) -> DataFrame:
    return read_table(spark, data_dir, EXPORTS[table])


def get_run_date_range(
    spark: SparkSession, data_dir: str
) -> tuple[date | None, date | None]:
    """Return the earliest and latest run dates in the response log."""
    responses = read_table(spark, data_dir, "api_responses")
    return tuple(responses.agg(F.min("run_date"), F.max("run_date")).first())


def create_lake(spark: SparkSession) -> Lake:
    """Create an empty, isolated lake with its own directory and namespaces."""
    return Lake.under(
        create_workspace(spark, "lake"), prefix=f"lake_{uuid.uuid4().hex[:16]}"
    )


def restore_landing_zone(
    spark: SparkSession, data_dir: str, lake: Lake, table: str
) -> list[date]:
    """Load a table's export into daily landing partitions and return their dates, oldest first."""
    records = select_dated_records(read_landed(spark, data_dir, table))
    return list(land_by_day(records, lake.zone, table, LANDING_DATE))
