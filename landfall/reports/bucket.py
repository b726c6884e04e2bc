"""Maintenance reports for a landing bucket, built from its listing without opening any files.

A listing has ``object_key``, ``size_bytes`` and ``created_at`` (UTC), and may contain duplicates.
Objects are aggregated by day before any window function, so each window has one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.execution import checkpoint_to_storage
from landfall.functions.dates import LANDING_DATE, to_local_date, date_from_parts
from landfall.operators.joins import prepare_lookup

RETENTION_DAYS = 14
VOLUME_HISTORY_DAYS = 7
MIN_VOLUME_HISTORY_DAYS = 3
VOLUME_ALERT_FACTOR = 2

_TABLE_KEYS = ("system_name", "table_name")
_DAY_KEYS = (*_TABLE_KEYS, LANDING_DATE)
_VALID_KEY_PATTERN = (
    r"\A[^/]+/[^/]+/year=[0-9]{4}/month=[0-9]{2}/day=[0-9]{2}/[^/]*\.parquet\z"
)
_KEY_LAYOUT_PATTERN = (
    r"\A[^/]*/[^/]*/year=[0-9]+/month=[0-9]+/day=[0-9]+/[^/]*\.parquet\z"
)


def audit_objects(listing: DataFrame) -> DataFrame:
    """Classify every object, flagging those that a partition read would skip or fail on.

    ``verdict`` is the first match among hidden, bad_layout, bad_table, bad_date, unpadded,
    empty_file and ok. The last three also have a ``landing_date`` and a zero-padded ``proper_key``.
    """
    object_key = F.col("object_key")
    landing_date = F.col(LANDING_DATE)
    system, table, year, month, day, file_name = _parse_key_segments()
    has_date_format = (
        (F.length(year) == 4) & (F.length(month) <= 2) & (F.length(day) <= 2)
    )
    path_error = (
        F.when(object_key.rlike(r"(\A|/)[._]"), "hidden")
        .when(~object_key.rlike(_KEY_LAYOUT_PATTERN), "bad_layout")
        .when((system == "") | (table == "") | table.contains("?"), "bad_table")
    )
    has_valid_path = F.col("misplaced").isNull()
    verdict = (
        F.when(~has_valid_path, F.col("misplaced"))
        .when(landing_date.isNull(), "bad_date")
        .when(object_key != F.col("proper_key"), "unpadded")
        .when(F.col("size_bytes") == 0, "empty_file")
        .otherwise("ok")
    )
    padded_parts = (F.lpad(part, 2, "0") for part in (month, day))
    canonical_key = F.format_string(
        "%s/%s/year=%s/month=%s/day=%s/%s",
        system,
        table,
        year,
        *padded_parts,
        file_name,
    )
    return (
        _with_segments(listing.dropDuplicates(["object_key"]))
        .withColumn("misplaced", path_error)
        .withColumn(
            LANDING_DATE,
            F.when(has_valid_path & has_date_format, date_from_parts(year, month, day)),
        )
        .withColumn("proper_key", F.when(landing_date.isNotNull(), canonical_key))
        .select(object_key, verdict.alias("verdict"), landing_date, "proper_key")
    )


def get_landed_objects(listing: DataFrame) -> DataFrame:
    """Return the objects in valid date partitions, with their system, table and landing date."""
    system, table, year, month, day, _ = _parse_key_segments()
    # Wrap the date in a generator to stop its filter from being pushed down below the parsing.
    landing_date = F.explode(F.array(date_from_parts(year, month, day))).alias(
        LANDING_DATE
    )
    return (
        _with_segments(listing.filter(F.col("object_key").rlike(_VALID_KEY_PATTERN)))
        .withColumns({"system_name": system, "table_name": table})
        .select(*_TABLE_KEYS, landing_date, *listing.columns)
        .filter(F.col(LANDING_DATE).isNotNull())
    )


def summarize_landing_partitions(listing: DataFrame) -> DataFrame:
    """Summarize each partition's file count, size, first and last write, and late-arriving files."""
    return (
        get_landed_objects(listing.dropDuplicates(["object_key"]))
        .groupBy(*_DAY_KEYS)
        .agg(
            F.count("*").alias("files"),
            _total_bytes().alias("total_bytes"),
            F.min("created_at").alias("first_created"),
            F.max("created_at").alias("last_created"),
            F.count_if(to_local_date(F.col("created_at")) > F.col(LANDING_DATE)).alias(
                "late_files"
            ),
        )
    )


def find_missing_landing_days(listing: DataFrame) -> DataFrame:
    """Find date ranges with no files, from each table's first day through the bucket's latest."""
    partitions = checkpoint_to_storage(
        get_landed_objects(listing).select(*_DAY_KEYS).distinct()
    )
    landing_date = F.col(LANDING_DATE)
    bounds = {
        "next_date": F.lead(landing_date).over(
            Window.partitionBy(*_TABLE_KEYS).orderBy(landing_date)
        ),
        "latest_date": partitions.agg(F.max(landing_date)).scalar(),
    }
    gap_end = F.coalesce(F.date_sub("next_date", 1), "latest_date")
    partitions_before_gaps = partitions.withColumns(bounds).filter(
        gap_end > landing_date
    )
    return partitions_before_gaps.select(
        *_TABLE_KEYS,
        F.date_add(landing_date, 1).alias("gap_start"),
        gap_end.alias("gap_end"),
        F.datediff(gap_end, landing_date).alias("days"),
        F.col("next_date").isNull().alias("is_open"),
    )


def find_expired_objects(
    listing: DataFrame, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Find objects in partitions at least ``retention_days`` older than the bucket's latest day.

    A table's latest partition never expires, since its raw table points to it. Nothing is deleted.
    """
    objects = get_landed_objects(listing)
    landing_date = F.col(LANDING_DATE)
    latest_dates = prepare_lookup(
        objects.groupBy(*_TABLE_KEYS).agg(F.max(landing_date).alias("last_day"))
    )
    return (
        objects.join(latest_dates, list(_TABLE_KEYS))
        .withColumn(
            "age_days",
            F.datediff(latest_dates.agg(F.max("last_day")).scalar(), landing_date),
        )
        .filter(
            (F.col("age_days") >= retention_days) & (landing_date < F.col("last_day"))
        )
        .drop("last_day")
        .distinct()
    )


def summarize_reclaimable_space(expired_objects: DataFrame) -> DataFrame:
    """Count reclaimable files and bytes per partition from :func:`find_expired_objects` output."""
    return expired_objects.groupBy(*_DAY_KEYS, "age_days").agg(
        F.count("*").alias("files"), _total_bytes().alias("freed_bytes")
    )


def detect_volume_anomalies(
    listing: DataFrame, alert_factor: float = VOLUME_ALERT_FACTOR
) -> DataFrame:
    """Flag daily volumes as ``low`` or ``high`` relative to the table's trailing median.

    A day's volume is the size of its largest file, so that reruns do not inflate it.
    """
    trailing_window = (
        Window.partitionBy(*_TABLE_KEYS)
        .orderBy(LANDING_DATE)
        .rowsBetween(-VOLUME_HISTORY_DAYS, -1)
    )
    snapshot_bytes = F.col("snapshot_bytes")
    baseline_bytes = F.col("usual_bytes")
    has_history = F.size("recent") >= MIN_VOLUME_HISTORY_DAYS
    verdict = (
        F.when(baseline_bytes.isNull(), "no_history")
        .when(snapshot_bytes < baseline_bytes / alert_factor, "low")
        .when(snapshot_bytes > baseline_bytes * alert_factor, "high")
        .otherwise("ok")
    )
    return (
        get_landed_objects(listing.filter(F.col("size_bytes").isNotNull()))
        .groupBy(*_DAY_KEYS)
        .agg(F.max("size_bytes").alias("snapshot_bytes"))
        .withColumn(
            "recent",
            F.sort_array(
                F.collect_list(snapshot_bytes.cast("double")).over(trailing_window)
            ),
        )
        .withColumn("usual_bytes", F.when(has_history, _median(F.col("recent"))))
        .select(*_DAY_KEYS, snapshot_bytes, baseline_bytes, verdict.alias("verdict"))
    )


def _with_segments(listing: DataFrame) -> DataFrame:
    return listing.withColumn("segments", F.split("object_key", "/"))


def _parse_key_segments() -> tuple[Column, ...]:
    """Extract the system, table, year, month, day and file name as string columns."""
    system, table, *partition_dirs, file_name = (
        F.get("segments", index) for index in range(6)
    )
    return (
        system,
        table,
        *(F.substring_index(segment, "=", -1) for segment in partition_dirs),
        file_name,
    )


def _total_bytes() -> Column:
    return F.coalesce(F.sum("size_bytes"), F.lit(0))


def _median(sorted_values: Column) -> Column:
    count = F.size(sorted_values)
    low, high = (
        F.get(sorted_values, F.shiftright(index, 1)) for index in (count - 1, count)
    )
    return (low + high) / 2
