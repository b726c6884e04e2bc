"""Tests for landing zone appends, reads, compaction and schema harmonisation."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import landfall
from landfall import LandingZone
from landfall.functions.dates import DATE_PARTS
from landfall.plans import compaction
from landfall.plans.harmonise import harmonise_landing
from landfall.sinks.landing import append_day_folders
from landfall.sinks.staged import StagedAppender
from landfall.sources import footers
from landfall.sources.landing import list_landed_days
from landfall.storage import Storage
from tests.helpers import (
    DAY,
    NEXT_DAY,
    sort_rows,
    inject_failures,
    read_parquet_files,
    rows,
)


@pytest.fixture
def zone(tmp_path):
    return LandingZone(str(tmp_path / "landing zone"))


@pytest.fixture
def target(tmp_path):
    return LandingZone(str(tmp_path / "target"))


@pytest.fixture
def two_days(spark):
    landing_date = F.when(F.col("id") % 2 == 0, F.lit(DAY)).otherwise(F.lit(NEXT_DAY))
    return spark.range(0, 40, 1, 4).select(landing_date.alias("landing_date"), "id")


def test_reruns_append_snappy_files_to_zero_padded_partition(spark, zone):
    partition_dir = landfall.land_parquet(spark.range(3), zone, "things", "2024-01-05")
    assert partition_dir == f"{zone.root}/geo/things/year=2024/month=01/day=05"
    files_before = read_parquet_files(partition_dir)
    landfall.land_parquet(spark.range(3), zone, "things", DAY)
    assert files_before.items() < read_parquet_files(partition_dir).items()
    assert landfall.read_landed_day(spark, zone, "things", DAY).count() == 6
    footer = pq.read_metadata(f"{partition_dir}/{max(files_before)}")
    assert footer.row_group(0).column(0).compression == "SNAPPY"


def test_empty_batch_is_rejected(spark, zone):
    with pytest.raises(landfall.InvalidBatchError):
        landfall.land_parquet(spark.range(0), zone, "things", DAY)
    assert not Path(zone.root).exists()


def test_read_merges_schemas_only_within_partition(spark, zone):
    landfall.land_parquet(spark.range(1), zone, "things", DAY)
    landfall.land_parquet(
        spark.range(1).withColumn("year", F.lit(1999)), zone, "things", DAY
    )
    landfall.land_parquet(spark.range(1).toDF("later"), zone, "things", NEXT_DAY)
    partition_df = landfall.read_landed_day(spark, zone, "things", DAY)
    assert partition_df.columns == ["id", "year"]
    assert rows(partition_df) == sort_rows((0, None), (0, 1999))


def test_rows_partitioned_by_date_column_round_trip(spark, zone, two_days):
    partition_dirs = landfall.land_by_day(two_days, zone, "things", "landing_date")
    assert partition_dirs == {
        day: zone.day_folder("things", day) for day in (DAY, NEXT_DAY)
    }
    assert rows(landfall.read_landed_days(spark, zone, "things")) == rows(two_days)


def test_null_partition_date_is_rejected(spark, zone):
    null_date_df = spark.range(1).withColumn("landing_date", F.lit(None).cast("date"))
    with pytest.raises(landfall.InvalidBatchError):
        landfall.land_by_day(null_date_df, zone, "things", "landing_date")


def test_partition_discovery_requires_valid_zero_padded_dates(spark, zone):
    for suffix in (
        "2024/month=01/day=05",
        "2024/month=1/day=6",
        "2024/month=02/day=30",
    ):
        Path(f"{zone.table_folder('things')}/year={suffix}").mkdir(parents=True)
    assert list_landed_days(spark, zone, "things") == [DAY]
    with pytest.raises(landfall.MissingDayError):
        landfall.read_landed_day(spark, zone, "things", DAY)


@pytest.mark.parametrize(("step", "call"), [("touch", 1), ("move", 3)])
def test_staged_append_is_idempotent_after_failure(
    spark, zone, two_days, monkeypatch, step, call
):
    def make_appender():
        return StagedAppender(
            spark, zone.table_folder("t"), zone.staging_folder("t"), DATE_PARTS
        )

    def write(folder):
        append_day_folders(two_days, folder, "landing_date")

    monkeypatch.setattr(Storage, step, inject_failures(getattr(Storage, step), {call}))
    with pytest.raises(OSError, match="simulated"):
        make_appender().append("batch", write)
    for _ in range(2):
        make_appender().append("batch", write)
        assert rows(landfall.read_landed_days(spark, zone, "t")) == rows(two_days)


def test_staging_folders_do_not_accumulate_across_batches(spark, tmp_path, two_days):
    appender = StagedAppender(
        spark, f"{tmp_path}/t", f"{tmp_path}/staging", ["landing_date"]
    )
    for name in ("batch-10", "batch-1", "batch-2"):
        appender.append(
            name, two_days.write.mode("append").partitionBy("landing_date").parquet
        )
    assert spark.read.parquet(f"{tmp_path}/t").count() == 3 * two_days.count()
    assert len(list((tmp_path / "staging").iterdir())) == 1


@pytest.mark.parametrize(("crashing_move", "days_done"), [(2, 0), (3, 1), (6, 2)])
def test_restarted_compaction_writes_each_row_exactly_once(
    spark, zone, target, two_days, monkeypatch, crashing_move, days_done
):
    landfall.land_by_day(two_days.union(two_days), zone, "things", "landing_date")
    files_before = read_parquet_files(zone.root)
    monkeypatch.setattr(Storage, "move", inject_failures(Storage.move, {crashing_move}))
    with pytest.raises(OSError, match="simulated"):
        compaction.compact_landing(spark, zone, target, "things")
    assert len(list_landed_days(spark, target, "things")) == days_done

    partition_stats = compaction.compact_landing(spark, zone, target, "things")
    assert partition_stats == [(DAY, 8, 1), (NEXT_DAY, 8, 1)]
    report_df = compaction.describe_compaction(spark, target, "things", partition_stats)
    assert rows(report_df) == sort_rows((DAY, 40, 20, 8, 1), (NEXT_DAY, 40, 20, 8, 1))
    assert read_parquet_files(zone.root) == files_before


def test_compaction_appends_late_arriving_files(spark, zone, target):
    for batch_count in (1, 2):
        landfall.land_parquet(spark.range(0, 6, 1, 3), zone, "things", DAY)
        for _ in range(2):
            partition_stats = compaction.compact_landing(spark, zone, target, "things")
            assert partition_stats == [(DAY, 3 * batch_count, batch_count)]
        assert (
            landfall.read_landed_day(spark, target, "things", DAY).count()
            == 6 * batch_count
        )


def test_compaction_rejects_target_with_untracked_files(spark, zone, target):
    for landing_zone in (zone, target):
        landfall.land_parquet(spark.range(2), landing_zone, "things", DAY)
    with pytest.raises(landfall.LandfallError, match="unknown origin"):
        compaction.compact_landing(spark, zone, target, "things")


def test_compaction_uses_target_file_size(spark, zone, target):
    landfall.land_parquet(
        spark.range(0, 60_000, 1, 12).select(F.xxhash64("id")), zone, "t", DAY
    )
    size = sum(map(len, read_parquet_files(zone.root).values())) // 3 + 1
    assert compaction.compact_landing(spark, zone, target, "t", file_bytes=size) == [
        (DAY, 12, 3)
    ]


def test_compacted_partition_with_missing_rows_is_not_published(
    spark, zone, target, monkeypatch
):
    landfall.land_parquet(spark.range(5), zone, "things", DAY)
    appender = compaction.snappy_appender
    monkeypatch.setattr(
        compaction, "snappy_appender", lambda df: appender(df.filter("id > 0"))
    )
    with pytest.raises(landfall.LandfallError, match="holds 4 rows"):
        compaction.compact_landing(spark, zone, target, "things")
    assert not list_landed_days(spark, target, "things")


def test_distributed_footer_read_returns_one_row_per_schema(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(footers, "MAX_FOOTERS_READ_DIRECTLY", 3)
    files = [str(tmp_path / f"{index}.parquet") for index in range(20)]
    for index, file in enumerate(files):
        pq.write_table(pa.table({"n": [1.5 if index % 4 else 1]}), file)
    assert sorted(
        len(indices) for _, indices in footers._read_footers(spark, files)
    ) == [5, 15]


def test_files_with_conflicting_types_are_harmonised(spark, zone, target):
    later_date = date(2024, 11, 20)
    files = [
        (DAY, {"people": [2**53 + 1], "area": [1], "code": [7], "note": [None]}),
        (
            DAY,
            {"people": [2.0**53, None, 2.0**63], "area": [1.5] * 3, "note": ["a"] * 3},
        ),
        (later_date, {"people": [-5], "code": ["x"]}),
    ]
    for index, (day, columns) in enumerate(files):
        partition_dir = Path(zone.day_folder("things", day))
        partition_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), partition_dir / f"part [{index}].parquet")
    files_before = read_parquet_files(zone.root)

    result_df = harmonise_landing(
        spark, zone, target, "things", ["people"], float_flag="was_float"
    )
    assert rows(
        result_df.select("landing_date", "people", "area", "code", "note", "was_float")
    ) == sort_rows(
        (DAY, 2**53 + 1, 1.0, "7", None, False),
        (DAY, 2**53, 1.5, None, "a", True),
        (DAY, None, 1.5, None, "a", True),
        (DAY, None, 1.5, None, "a", True),
        (later_date, -5, None, "x", None, False),
    )
    assert read_parquet_files(zone.root) == files_before
    with pytest.raises(landfall.LandfallError, match="exists already"):
        harmonise_landing(spark, zone, target, "things")
