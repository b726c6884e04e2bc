"""Tests for the raw, bronze, history and current tables."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import landfall
from landfall.plans.backfill import backfill_history
from landfall.plans.guard import promote_latest_complete_day
from landfall.plans.promote import get_table_state
from landfall.plans.upsert import CurrentTable, merge_into
from landfall.queries import sql
from landfall.queries.tables import read_landed
from landfall.session import create_small_df
from landfall.sinks.catalog import ensure_namespaces
from landfall.sinks.versioned import VersionedTable
from tests.comparison import assert_matches_sql
from tests.helpers import DAY, NEXT_DAY, sort_rows, read_parquet_files, payloads, rows


def make_failing_df(df):
    """Return a copy of the DataFrame that raises an error when evaluated."""
    return df.withColumn("id", F.raise_error("simulated crash").cast("bigint"))


def test_repeated_landing_and_promotion_leave_bronze_unchanged(spark, lake):
    for batch_count in (1, 2):
        landfall.land_parquet(spark.range(3), lake.zone, "things", DAY)
        bronze_df = landfall.promote(spark, lake, "things", "2024-01-05")
        assert rows(bronze_df) == sort_rows((0, DAY), (1, DAY), (2, DAY))
        assert get_table_state(spark, lake, "things") == (DAY, 3 * batch_count, 3)
    (table,) = spark.catalog.listTables(f"{lake.bronze_namespace}_versions")
    columns = spark.catalog.listColumns(f"{table.database}.{table.name}")
    assert [column.name for column in columns if column.isPartition] == [
        "ingestion_date"
    ]


def test_promoting_any_date_replaces_tables_and_preserves_landing_files(spark, lake):
    landfall.land_parquet(spark.range(1), lake.zone, "things", DAY)
    landfall.land_parquet(
        spark.range(5, 7).toDF("renamed"), lake.zone, "things", NEXT_DAY
    )
    files_before = read_parquet_files(lake.zone.root)
    assert landfall.promote(spark, lake, "things", NEXT_DAY).columns[0] == "renamed"
    assert rows(landfall.promote(spark, lake, "things", DAY)) == [(0, DAY)]
    raw_df = spark.table(lake.raw_table("things"))
    assert rows(raw_df) == [(0,)]
    assert all(
        "/landing/geo/things/year=2024/month=01/day=05/" in f
        for f in raw_df.inputFiles()
    )
    assert read_parquet_files(lake.zone.root) == files_before


def test_lake_accepts_relative_path(spark, tmp_path):
    lake = landfall.Lake.under(
        os.path.relpath(tmp_path / "it's a lake"), prefix="relative"
    )
    landfall.land_parquet(spark.range(2), lake.zone, "things", DAY)
    landfall.promote(spark, lake, "things", DAY)
    assert get_table_state(spark, lake, "things") == (DAY, 2, 2)


def test_rejected_partition_leaves_raw_and_bronze_unchanged(spark, lake):
    landfall.land_parquet(spark.range(2), lake.zone, "things", DAY)
    landfall.promote(spark, lake, "things", DAY)
    for step in (landfall.promote, landfall.register_raw_table):
        with pytest.raises(landfall.MissingDayError):
            step(spark, lake, "things", NEXT_DAY)
    landfall.land_parquet(
        spark.range(9).toDF("ingestion_date"), lake.zone, "things", NEXT_DAY
    )
    with pytest.raises(landfall.ReservedColumnError):
        landfall.promote(spark, lake, "things", NEXT_DAY)
    assert get_table_state(spark, lake, "things") == (DAY, 2, 2)


def test_promote_handles_type_drift_within_partition(spark, lake):
    base_record = {"n": 1, "m": 1}
    for body in (
        {**base_record, "late": None},
        {"n": 1.5, "m": "x", "late": [7]},
        base_record,
    ):
        landfall.ingest(payloads(spark, body), lake)
    assert landfall.read_landed_day(spark, lake.zone, "things", DAY).count() == 3
    bronze_df = landfall.promote(spark, lake, "things", DAY)
    assert rows(bronze_df.select("n", "m", "late")) == sort_rows(
        (1.0, "1", None), (1.5, "x", [7])
    )
    assert get_table_state(spark, lake, "things") == (DAY, 3, 2)


def test_failed_write_leaves_previous_snapshot_readable(spark, lake):
    snapshot_df = landfall.with_ingestion_date(spark.range(1), DAY)
    landfall.replace_snapshot(snapshot_df, lake, "things")
    with pytest.raises(PySparkException, match="simulated"):
        landfall.replace_snapshot(make_failing_df(snapshot_df), lake, "things")
    assert rows(spark.table(lake.bronze_table("things"))) == [(0, DAY)]
    assert rows(landfall.read_snapshot(spark, lake, "things")) == [(0, DAY)]


def test_managed_table_is_never_replaced(spark, lake):
    ensure_namespaces(spark, lake)
    spark.range(4).write.saveAsTable(lake.raw_table("things"))
    landfall.land_parquet(spark.range(1), lake.zone, "things", DAY)
    with pytest.raises(landfall.LandfallError, match="not an external table"):
        landfall.register_raw_table(spark, lake, "things", DAY)
    assert spark.table(lake.raw_table("things")).count() == 4


def test_backfill_overwrites_only_partitions_in_range(spark, lake):
    for day in (DAY, NEXT_DAY):
        landfall.land_parquet(spark.range(1), lake.zone, "things", day)
    backfill_history(spark, lake, "things")
    for day in (DAY, NEXT_DAY):
        landfall.land_parquet(spark.range(2), lake.zone, "things", day)
    history_df = backfill_history(spark, lake, "things", first=NEXT_DAY)
    assert rows(history_df) == sort_rows((0, DAY), (0, NEXT_DAY), (1, NEXT_DAY))


def test_incomplete_partition_is_not_promoted_or_used_as_baseline(spark, lake):
    sizes = [100, 89, 85, 90, 81, 72]
    landed_rows = [
        (DAY + timedelta(day), i) for day, size in enumerate(sizes) for i in range(size)
    ]
    df = create_small_df(spark, landed_rows * 2, "landing_date date, id bigint")
    decisions = (
        promote_latest_complete_day(df, lake, "things")
        .orderBy("landing_date")
        .collect()
    )
    assert [row.promoted for row in decisions] == [
        True,
        False,
        False,
        True,
        True,
        False,
    ]
    assert [row.baseline_ids for row in decisions] == [None, 100, 100, 100, 90, 81]
    bronze_df = spark.table(lake.bronze_table("things"))
    assert rows(bronze_df.groupBy("ingestion_date").count()) == [
        (DAY + timedelta(4), 81)
    ]


def test_upsert_result_is_independent_of_batching(spark, awkward_dir, tmp_path):
    landed_df = read_landed(spark, awkward_dir)
    for batch_id in (2, 0, 2, 1):
        CurrentTable(spark, str(tmp_path)).upsert(
            landed_df.filter(F.col("row_id") % 3 == batch_id)
        )
    table = CurrentTable(spark, str(tmp_path))
    assert_matches_sql(
        table.read(),
        sql.load_statements()["upsert_current_municipalities"],
        awkward_dir,
    )
    assert table.set_aside().count() == landed_df.filter("id IS NULL").count()


def test_date_with_only_null_keys_marks_earlier_records_inactive(spark, tmp_path):
    landed_at = datetime(2024, 1, 6)
    landed_rows = [(1, DAY, landed_at, 7), (2, NEXT_DAY, landed_at, None)]
    schema = "row_id bigint, landing_date date, landed_at timestamp_ntz, id bigint"
    table = CurrentTable(spark, str(tmp_path))
    table.upsert(create_small_df(spark, landed_rows, schema))
    assert rows(table.read()) == [(7, DAY, DAY, False)]


def test_merge_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    schema = "id bigint, name string"
    table.replace(create_small_df(spark, [(1, "a"), (2, "b"), (3, None)], schema))
    source_df = create_small_df(spark, [(2, None), (3, None), (4, "d")], schema)
    first_result = rows(merge_into(table, source_df))
    assert first_result == [
        (1, "a", "kept"),
        (2, None, "updated"),
        (3, None, "unchanged"),
        (4, "d", "inserted"),
    ]
    stored_rows = rows(table.read())
    assert {row.action for row in merge_into(table, source_df).collect()} == {
        "kept",
        "unchanged",
    }
    assert rows(table.read()) == stored_rows == [row[:2] for row in first_result]


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(PySparkException, match="simulated"):
        table.replace(make_failing_df(table.read()))
    assert rows(VersionedTable(spark, str(tmp_path)).read()) == [(0,)]


def test_writer_removes_only_its_own_old_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    table = VersionedTable(spark, str(tmp_path))
    for _ in range(4):
        table.replace(table.read().union(spark.range(1)))
    assert [version.number for version in table.versions()] == [0, 3, 4]
    assert table.read().count() == 5
