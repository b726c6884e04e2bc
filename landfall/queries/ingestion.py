"""Jobs that ingest the response log and run end-to-end daily refreshes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.errors import UnknownHostError
from landfall.execution import parallel_map
from landfall.functions.dates import LANDING_DATE, resolve_run_date
from landfall.lake import Lake
from landfall.operators.flatten import clean_column_names, flatten_structs
from landfall.operators.records import flatten_schema
from landfall.operators.routing import with_landing_keys
from landfall.plans.ingest import ingest
from landfall.plans.manifest import write_manifest
from landfall.plans.promote import promote, get_table_state
from landfall.plans.refresh import (
    STEP_RETRIES,
    RefreshReport,
    TableOutcome,
    build_outcomes_df,
    refresh,
)
from landfall.queries.tables import (
    NESTED_EXPORT_DATE,
    create_lake,
    read_responses,
    read_table,
    get_run_date_range,
)
from landfall.session import create_small_df
from landfall.sinks.landing import land_parquet
from landfall.sources.landing import read_landed_day, read_landed_days
from landfall.sources.payloads import (
    ApiSource,
    LogSource,
    PayloadSource,
    get_successful_payloads,
)
from landfall.sources.transports import HttpTransport, RecordedTransport
from landfall.territory.resources import (
    DAILY_TABLES,
    MUNICIPALITIES,
    MUNICIPALITY_SCHEMA,
    STATE_SCHEMA,
    STATES,
)


def ingest_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every logged states payload and return the landed records."""
    return _ingest_table(spark, data_dir, STATES, STATE_SCHEMA)


def ingest_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every logged municipalities payload and return the landed records."""
    return _ingest_table(spark, data_dir, MUNICIPALITIES, MUNICIPALITY_SCHEMA)


def ingest_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every logged resource, regardless of schema, and return the manifest."""
    lake = create_lake(spark)
    report = ingest(
        get_successful_payloads(read_responses(spark, data_dir)), lake
    ).raise_failures()
    return write_manifest(spark, lake, report.landed)


def land_nested_export(
    spark: SparkSession, data_dir: str, run_date: date = NESTED_EXPORT_DATE
) -> DataFrame:
    """Flatten, clean, validate and land already decoded records, then read the partition back."""
    zone = create_lake(spark).zone
    nested = read_table(spark, data_dir, "nested_municipalities")
    flattened = nested.transform(flatten_structs).transform(clean_column_names)
    land_parquet(flattened, zone, MUNICIPALITIES, run_date)
    return read_landed_day(spark, zone, MUNICIPALITIES, run_date)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the latest daily run, from its requests to the two bronze tables."""
    day = resolve_run_date(get_run_date_range(spark, data_dir)[1])
    requests = read_table(spark, data_dir, "api_requests").filter(
        F.col("dt") == day.isoformat()
    )
    transport = RecordedTransport(read_table(spark, data_dir, "api_responses"))
    source = ApiSource(requests, DAILY_TABLES, transport)
    summary = (
        _run_daily_refresh(spark, create_lake(spark), source, day)
        .raise_failures()
        .summary()
    )
    return summary.select("table_name", "run_date", "raw_rows", "bronze_rows").fillna(0)


def refresh_from_live_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the latest day's requests to the live API and refresh the two bronze tables.

    Return each table's outcome and its number of failed or rejected requests. If the API hostname
    does not resolve, no requests are sent and both tables are reported as failed with that error.
    """
    routed_requests = with_landing_keys(read_table(spark, data_dir, "api_requests"))
    day = resolve_run_date(routed_requests.agg(F.max(LANDING_DATE)).first()[0])
    requests = routed_requests.filter(F.col(LANDING_DATE) == day)
    source = ApiSource(requests, DAILY_TABLES, HttpTransport(check_hosts=True))
    try:
        report = _run_daily_refresh(spark, create_lake(spark), source, day)
    except UnknownHostError as error:
        outcomes = [
            TableOutcome(table, day, "failed", error=str(error))
            for table in DAILY_TABLES
        ]
        return build_outcomes_df(spark, outcomes).withColumn(
            "rejected", F.lit(0).cast("bigint")
        )
    rejected_counts = report.ingested.rejected.groupBy("table_name").agg(
        F.count("*").alias("rejected")
    )
    return (
        report.summary()
        .join(rejected_counts, "table_name", "left")
        .fillna({"rejected": 0})
    )


def refresh_all_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independently refresh every table that has payloads on the latest run date."""
    source = LogSource(read_responses(spark, data_dir))
    report = refresh(
        spark, create_lake(spark), [source], get_run_date_range(spark, data_dir)[1]
    )
    return report.summary().select("table_name", "outcome", "raw_rows", "bronze_rows")


def daily_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted run and report the state of both tables before and after a restart.

    The earliest run date is refreshed in full. The latest run is interrupted after both tables
    are landed but only the states table is promoted, and is then rerun.
    """
    lake = create_lake(spark)
    source = LogSource(read_responses(spark, data_dir), DAILY_TABLES)
    earliest_date, latest_date = map(
        resolve_run_date, get_run_date_range(spark, data_dir)
    )

    def collect_table_stats(stage: str) -> list[tuple[str, str, date | None, int, int]]:
        return parallel_map(
            spark,
            lambda table: (stage, table, *get_table_state(spark, lake, table)),
            DAILY_TABLES,
        )

    _run_daily_refresh(spark, lake, source, earliest_date).raise_failures()
    ingest_report = ingest(
        source.payloads(spark, latest_date), lake, retries=STEP_RETRIES
    ).raise_failures()
    if any(landed.table == STATES for landed in ingest_report.landed):
        promote(spark, lake, STATES, latest_date, rename_reserved=True)
    stats_before_restart = collect_table_stats("stopped")
    _run_daily_refresh(spark, lake, source, latest_date).raise_failures()
    return create_small_df(
        spark,
        stats_before_restart + collect_table_stats("restarted"),
        "stage string, table_name string, ingestion_date date, raw_rows bigint, bronze_rows bigint",
    ).select("stage", "table_name", "ingestion_date", "bronze_rows", "raw_rows")


def _run_daily_refresh(
    spark: SparkSession, lake: Lake, source: PayloadSource, day: date
) -> RefreshReport:
    """Run a refresh that renames reserved columns instead of refusing promotion.

    The two daily tables are critical and must not go stale because of an unexpected
    ``ingestion_date`` field.
    """
    return refresh(spark, lake, [source], day, rename_reserved=True)


def _ingest_table(
    spark: SparkSession, data_dir: str, table: str, keys: str
) -> DataFrame:
    """Ingest all fields and read back those in the ``keys`` schema, with their declared types."""
    lake = create_lake(spark)
    pinned_schema = flatten_schema(keys)
    payloads = get_successful_payloads(read_responses(spark, data_dir), table)
    ingest(payloads, lake, pinned={table: pinned_schema}).raise_failures()
    return read_landed_days(spark, lake.zone, table, schema=pinned_schema)
