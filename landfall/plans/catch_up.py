"""Catch up on missed run dates and backfill them into the bronze history tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.errors import LandfallError
from landfall.execution import parallel_map
from landfall.functions.names import exact_column
from landfall.lake import Lake
from landfall.operators.snapshot import INGESTION_DATE
from landfall.plans.backfill import backfill_history, reconcile_history
from landfall.plans.ingest import IngestRules
from landfall.plans.refresh import refresh
from landfall.session import create_small_df
from landfall.sources.landing import list_landed_days
from landfall.sources.payloads import LogSource, get_successful_payloads

_COUNTS_SCHEMA = (
    "table_name string, ingestion_date date, raw_rows bigint, bronze_rows bigint"
)
_NEW_VALUES_SCHEMA = """
    table_name string, ingestion_date date, column_name string,
    filled bigint, distinct_values bigint, new_values bigint
"""


def catch_up(
    responses: DataFrame,
    lake: Lake,
    tables: Sequence[str],
    first: date = date.min,
    last: date = date.max,
) -> DataFrame:
    """Refresh each table's logged run dates that have not landed, oldest first, then backfill.

    Schemas are inferred per day, as in the daily run. A response with an ``ingestion_date`` column
    would block that day's promotion, so it is quarantined with the other rejected responses.
    Returns the landed ``raw_rows`` and stored ``bronze_rows`` per table and day of its history.
    """
    spark = responses.sparkSession
    logged_df = (
        get_successful_payloads(responses, *tables)
        .select("run_date", "table_name")
        .distinct()
    )
    landed = {
        (day, table)
        for table in tables
        for day in list_landed_days(spark, lake.zone, table)
    }
    missing = {
        tuple(row) for row in logged_df.collect() if first <= row.run_date <= last
    } - landed
    for day in sorted({day for day, _ in missing}):
        source = LogSource(
            responses, [table for table in tables if (day, table) in missing]
        )
        rules = IngestRules(reject_reserved=True)
        refresh(spark, lake, [source], day, rules=rules).raise_failures()

    def backfill_table(table: str) -> list[tuple]:
        if not any(
            first <= day <= last for day in list_landed_days(spark, lake.zone, table)
        ):
            return []
        backfill_history(spark, lake, table, first, last)
        counts = reconcile_history(spark, lake, table).collect()
        for day, raw_rows, bronze_rows in counts:
            if first <= day <= last and not 0 < bronze_rows <= raw_rows:
                raise LandfallError(
                    f"{table} has {bronze_rows} of {raw_rows} rows for {day}"
                )
        return [(table, *row) for row in counts]

    return create_small_df(
        spark, sum(parallel_map(spark, backfill_table, tables), []), _COUNTS_SCHEMA
    )


def count_new_values(
    spark: SparkSession, lake: Lake, tables: Sequence[str]
) -> DataFrame:
    """Count non-null, distinct and first-seen values per history table, day and column."""

    def unpivot_history(table: str) -> DataFrame:
        history_df = spark.table(lake.history_table(table))
        # A column has the same type on every day, so equal values serialize to the same JSON.
        value_exprs = {
            name: (
                F.to_json(F.array(exact_column(name)))
                if "<" in dtype
                else exact_column(name)
            )
            for name, dtype in history_df.drop(INGESTION_DATE).dtypes
        }
        pairs = (
            F.struct(
                F.lit(name).alias("column_name"),
                F.when(exact_column(name).isNotNull(), value_expr.cast("string")).alias(
                    "value"
                ),
            )
            for name, value_expr in value_exprs.items()
        )
        table_col = F.lit(table).alias("table_name")
        return history_df.select(
            table_col, INGESTION_DATE, F.inline(F.array(*pairs))
        ).dropna()

    existing_tables = [
        table
        for table in tables
        if spark.catalog.tableExists(lake.history_table(table))
    ]
    if not existing_tables:
        return create_small_df(spark, [], _NEW_VALUES_SCHEMA)
    # Values are pre-aggregated, so each window partition has at most one row per calendar day.
    value_window = Window.partitionBy("table_name", "column_name", "value")
    first_seen = F.min(INGESTION_DATE).over(value_window)
    return (
        reduce(DataFrame.union, map(unpivot_history, existing_tables))
        .groupBy("table_name", INGESTION_DATE, "column_name", "value")
        .count()
        .withColumn("is_new", F.col(INGESTION_DATE) == first_seen)
        .groupBy("table_name", INGESTION_DATE, "column_name")
        .agg(
            F.sum("count").alias("filled"),
            F.count("*").alias("distinct_values"),
            F.count_if("is_new").alias("new_values"),
        )
    )
