"""Build an audit manifest for an ingest run by reading back the landed files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import batched, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.execution import parallel_map
from landfall.functions.dates import ROUTING_DAY
from landfall.functions.names import exact_column
from landfall.functions.paths import day_partition_path
from landfall.lake import Lake
from landfall.plans.ingest import LandedDay
from landfall.session import create_small_df
from landfall.sources.landing import read_landed_days
from landfall.storage import Storage

# Limits the size of the query plan, which has one scan per table.
_TABLES_PER_JOB = 64
_SCHEMA = (
    "table_name string, run_date date, location string, responses bigint, row_count bigint, "
    "column_names array<string>, filled_cells bigint"
)


def write_manifest(
    spark: SparkSession, lake: Lake, landed_days: Sequence[LandedDay]
) -> DataFrame:
    """Write and return a manifest with one row per landed table and day.

    ``responses`` counts the run's accepted payloads. ``row_count``, ``filled_cells`` and
    ``column_names`` (columns with at least one non-null value) cover the whole day folder.
    """
    folder = Storage(spark).new_folder(lake.folder("manifests", "ingest"), "run").path
    tables = [
        list(days) for _, days in groupby(sorted(landed_days), lambda day: day.table)
    ]
    for batch_index, batch in enumerate(batched(tables, _TABLES_PER_JOB)):
        _summarize_tables(spark, lake, batch).write.parquet(f"{folder}/{batch_index}")
    return (
        spark.read.schema(_SCHEMA).option("recursiveFileLookup", True).parquet(folder)
    )


def _summarize_tables(
    spark: SparkSession, lake: Lake, tables: Sequence[list[LandedDay]]
) -> DataFrame:
    """Compute the manifest rows for a batch of tables.

    Each row is encoded as one non-null flag per column, so tables with different schemas can share
    a single aggregation.
    """

    def scan_non_null_flags(days: list[LandedDay]) -> tuple[DataFrame, list[tuple]]:
        table = days[0].table
        dates = [landed_day.day for landed_day in days]
        df = read_landed_days(spark, lake.zone, table, dates, day_column=ROUTING_DAY)
        names = sorted(df.drop(ROUTING_DAY).columns)
        flags = F.concat(
            *(F.nvl2(exact_column(name), F.lit("1"), F.lit("0")) for name in names)
        )
        metadata = [
            (table, landed_day.day, landed_day.payloads, names) for landed_day in days
        ]
        return df.select(F.lit(table), ROUTING_DAY, flags), metadata

    scans, metadata = zip(
        *parallel_map(spark, scan_non_null_flags, tables), strict=True
    )
    keys = ["table_name", "run_date"]
    count = F.col("count")
    metadata_schema = (
        "table_name string, run_date date, responses bigint, names array<string>"
    )
    non_null_names = F.filter(
        "names", lambda _, index: F.substring("flags", index + 1, 1) == "1"
    )
    location = day_partition_path(lake.zone.system, *map(F.col, keys)).alias("location")
    return (
        reduce(DataFrame.union, scans)
        .toDF(*keys, "flags")
        .groupBy(*keys, "flags")
        .count()
        .join(create_small_df(spark, sum(metadata, []), metadata_schema), keys)
        .select(
            *keys,
            "responses",
            count,
            F.posexplode_outer(non_null_names).alias("index", "name"),
        )
        .groupBy(*keys, location, "responses")
        .agg(
            F.sum(F.when(F.coalesce("index", F.lit(0)) == 0, count)).alias("row_count"),
            F.sort_array(F.collect_set("name")).alias("column_names"),
            F.sum(F.nvl2("name", count, F.lit(0))).alias("filled_cells"),
        )
    )
