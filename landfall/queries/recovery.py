"""Recovery queries for missed days, type drift, rejected payloads and catalog loss."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.execution import run_in_parallel
from landfall.functions.dates import LANDING_DATE, ROUTING_DAY
from landfall.functions.mixed import as_mixed, scalar_text, whole_number
from landfall.functions.names import exact_column
from landfall.functions.values import names_where
from landfall.lake import Lake
from landfall.operators.history import select_dated_records
from landfall.operators.snapshot import INGESTION_DATE, build_bronze_snapshots
from landfall.plans import replay
from landfall.plans.catch_up import catch_up, count_new_values
from landfall.plans.ingest import IngestRules, ingest
from landfall.plans.promote import promote
from landfall.plans.release import write_release_list
from landfall.queries.tables import (
    create_lake,
    read_landed,
    read_reruns,
    read_responses,
    read_table,
    restore_landing_zone,
)
from landfall.session import create_small_df
from landfall.sinks import catalog
from landfall.sources.landing import read_landed_days
from landfall.territory.resources import (
    CENSUS,
    CENSUS_COLUMNS,
    CENSUS_RENAMES,
    DAILY_TABLES,
)

# Normalized column names never contain spaces, so this cannot collide with a source column.
_ORIGIN_COLUMN = "payload origin"
_RESTORED_SCHEMA = """
    layer string, table_name string, serving_date date, row_count bigint, ids bigint,
    column_names array<string>
"""


def catch_up_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill raw and bronze history for every logged run date and return daily statistics."""
    lake = create_lake(spark)
    counts = catch_up(read_responses(spark, data_dir), lake, DAILY_TABLES)
    new_value_counts = count_new_values(spark, lake, DAILY_TABLES)
    join_keys = ["table_name", INGESTION_DATE]
    return new_value_counts.join(counts, join_keys).select(
        *join_keys,
        "column_name",
        "raw_rows",
        "bronze_rows",
        "filled",
        "distinct_values",
        "new_values",
    )


def promote_drifted_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each run of the latest census day with its own schema, then promote them together."""
    lake = create_lake(spark)
    payloads = read_reruns(spark, data_dir)
    runs = (
        read_table(spark, data_dir, "rerun_payloads")["run_date", "run_no"]
        .distinct()
        .collect()
    )
    latest_date = max((run.run_date for run in runs), default=None)

    def ingest_run(run_no: int) -> bool:
        rules = IngestRules(reject_reserved=True)
        run_payloads = payloads.filter(
            (F.col("run_date") == latest_date) & (F.col("run_no") == run_no)
        )
        return bool(ingest(run_payloads, lake, rules=rules).raise_failures().landed)

    if any(
        [ingest_run(run.run_no) for run in sorted(runs) if run.run_date == latest_date]
    ):
        bronze = promote(spark, lake, CENSUS, latest_date)
    else:
        bronze = create_small_df(spark, [], f"{INGESTION_DATE} date")

    def get_mixed_column(name: str) -> Column:
        if name not in bronze.columns:
            return F.lit(None).cast("string").alias(name)
        return as_mixed(F.col(name), bronze.schema[name]).alias(name)

    return bronze.select(
        *map(get_mixed_column, ["id", *CENSUS_COLUMNS]), INGESTION_DATE
    ).select(
        whole_number(F.col("id")).alias("id"),
        *(scalar_text(F.col(name)).alias(name) for name in CENSUS_COLUMNS),
        INGESTION_DATE,
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the census, replay its quarantined payloads with a fix, and report each outcome."""
    lake = create_lake(spark)
    rules = IngestRules(reject_reserved=True, origin_column=_ORIGIN_COLUMN)
    rejected = (
        ingest(read_reruns(spark, data_dir), lake, rules=rules)
        .raise_failures()
        .rejected
    )
    fix = replay.Fix(replay.first_json_value, CENSUS_RENAMES)
    updated_partitions, still_rejected = replay.replay_quarantine(
        spark, lake, fix, rules
    )
    return (
        rejected.select(
            "origin", "run_date", _categorize_verdict().alias("old_verdict")
        )
        .join(
            still_rejected.select("origin", _categorize_verdict().alias("verdict")),
            "origin",
            "left",
        )
        .join(
            _summarize_landed_by_origin(
                spark, lake, [day for _, day in updated_partitions]
            ),
            "origin",
            "left",
        )
        .select(
            F.substring_index("origin", " ", -1).cast("bigint").alias("payload_id"),
            "run_date",
            "old_verdict",
            F.coalesce("verdict", F.lit("ok")).alias("new_verdict"),
            F.coalesce("landed_rows", F.lit(0)).alias("landed_rows"),
            F.coalesce("column_names", F.array()).alias("column_names"),
        )
    )


def restore_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a recovery drill: promote, drop and restore the catalog, then summarize each table.

    States advance from their earliest day to their latest; municipalities are rolled back.
    """
    lake = create_lake(spark)

    def promote_twice(table: str, day_indices: tuple[int, int]) -> None:
        days = restore_landing_zone(spark, data_dir, lake, table)
        for index in day_indices if days else ():
            promote(spark, lake, table, days[index])

    promotions = zip(DAILY_TABLES, [(0, -1), (-1, 0)], strict=True)
    run_in_parallel(
        spark, *(partial(promote_twice, *promotion) for promotion in promotions)
    )
    # Safe to drop: these namespaces were created above and contain only external tables.
    for namespace in (lake.raw_namespace, lake.bronze_namespace):
        for name in (namespace, f"{namespace}_versions"):
            spark.sql(f"DROP NAMESPACE IF EXISTS {name} CASCADE")

    def summarize_table(definition: catalog.TableDefinition) -> DataFrame:
        df = spark.table(definition.name)
        labels = (
            definition.layer,
            definition.table,
            date.fromisoformat(definition.serving_date),
        )
        counts = F.count("*"), F.count_distinct("id")
        return df.agg(*map(F.lit, labels), *counts, F.lit(sorted(df.columns)))

    summaries = map(summarize_table, catalog.restore_catalog(spark, lake.warehouse))
    return reduce(
        DataFrame.union, summaries, create_small_df(spark, [], _RESTORED_SCHEMA)
    )


def release_superseded_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a snapshot and one history partition, then report which versions are still in use."""
    lake = create_lake(spark)
    landed = select_dated_records(read_landed(spark, data_dir))
    days = sorted(row[0] for row in landed.select(LANDING_DATE).distinct().collect())

    def build_snapshots(batch_days: list[date]) -> DataFrame:
        return build_bronze_snapshots(
            landed.filter(F.col(LANDING_DATE).isin(batch_days)), LANDING_DATE
        )

    def write_current() -> None:
        for batch_days in (days[:1], days[-1:]):
            catalog.replace_snapshot(build_snapshots(batch_days), lake, "current")

    def write_history() -> None:
        for batch_days in (days, days[-1:]):
            catalog.replace_history_days(
                build_snapshots(batch_days), lake, "history", batch_days
            )

    if days:
        run_in_parallel(spark, write_current, write_history)
    return write_release_list(spark, lake).select(
        "table_name", "write_no", INGESTION_DATE, "row_count", "state", "location"
    )


def _categorize_verdict() -> Column:
    verdict = F.col("verdict")
    return (
        F.when(verdict.isin("empty", "not_records"), "no_records")
        .when(verdict.isin("empty_name", "name_clash", "reserved_name"), "bad_name")
        .otherwise(verdict)
    )


def _summarize_landed_by_origin(
    spark: SparkSession, lake: Lake, days: list[date]
) -> DataFrame:
    if not days:
        return create_small_df(
            spark, [], "origin string, landed_rows long, column_names array<string>"
        )
    landed = read_landed_days(spark, lake.zone, CENSUS, days, day_column=ROUTING_DAY)
    data_columns = sorted(landed.drop(ROUTING_DAY, _ORIGIN_COLUMN).columns)
    populated_columns = names_where(
        {name: F.count(exact_column(name)) > 0 for name in data_columns}
    )
    summary = landed.groupBy(_ORIGIN_COLUMN).agg(F.count("*"), populated_columns)
    return summary.toDF("origin", "landed_rows", "column_names")
