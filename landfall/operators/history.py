"""Track entity changes across daily snapshots.

The input is landed rows: record columns plus ``landing_date``, ``landed_at`` and ``row_id``. Each
operator first deduplicates reruns by aggregation, so its windows hold at most one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.dates import LANDING_DATE
from landfall.functions.values import names_where
from landfall.operators.latest import get_latest_rows

# Recency order of landed rows. The date comes first so a backfill never supersedes a newer day.
LANDING_ORDER = (LANDING_DATE, "landed_at", "row_id")


def get_record_columns(landed_df: DataFrame) -> list[str]:
    """Return the source column names, excluding landing metadata."""
    return [name for name in landed_df.columns if name not in LANDING_ORDER]


def select_dated_records(landed_df: DataFrame) -> DataFrame:
    """Select ``landing_date`` and the record columns, as stored in the daily partitions."""
    return landed_df.select(LANDING_DATE, *get_record_columns(landed_df))


def get_latest_daily_rows(landed_df: DataFrame, key: str = "id") -> DataFrame:
    """Return the latest record per key and day, ignoring rows with a null key."""
    keyed_df = landed_df.filter(F.col(key).isNotNull())
    return select_dated_records(
        get_latest_rows(keyed_df, [key, LANDING_DATE], LANDING_ORDER[1:])
    )


def get_current_rows(landed_df: DataFrame, key: str = "id") -> DataFrame:
    """Return the latest record per key across all days, ignoring rows with a null key."""
    keyed_df = landed_df.filter(F.col(key).isNotNull())
    return get_latest_rows(keyed_df, [key], LANDING_ORDER).drop(*LANDING_ORDER)


def build_scd2_history(
    landed_df: DataFrame, tracked_columns: Sequence[str], key: str = "id"
) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and version of ``tracked_columns``.

    ``valid_to`` is exclusive, and null for the current version. Days on which the key is absent
    neither close nor open a version. Reverting to earlier values starts a new version.
    """
    key_window = Window.partitionBy(key).orderBy(LANDING_DATE)
    values = F.struct(*tracked_columns)
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy(key).orderBy("version_no")
    )
    return (
        get_latest_daily_rows(
            landed_df.select(key, *tracked_columns, *LANDING_ORDER), key
        )
        .withColumn("starts", ~values.eqNullSafe(F.lag(values).over(key_window)))
        .withColumn("version_no", F.count_if("starts").over(key_window).cast("int"))
        .groupBy(key, "version_no", *tracked_columns)
        .agg(F.min(LANDING_DATE).alias("valid_from"), F.count("*").alias("days_seen"))
        .withColumn("valid_to", next_valid_from)
        .select(
            key, "version_no", *tracked_columns, "valid_from", "valid_to", "days_seen"
        )
    )


def diff_snapshots(landed_df: DataFrame, key: str = "id") -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``changed`` since the previous landing date.

    Additions and changes are detected with ``lag`` and removals with ``lead``, which avoids a
    self-join of the snapshots.
    """
    value_columns = sorted(
        name for name in get_record_columns(landed_df) if name != key
    )
    key_window = Window.partitionBy(key).orderBy(LANDING_DATE)
    windowed_df = get_latest_daily_rows(landed_df, key).select(
        key,
        LANDING_DATE,
        F.struct(*value_columns).alias("now"),
        F.lag(F.struct(*value_columns)).over(key_window).alias("before"),
        F.lag(LANDING_DATE).over(key_window).alias("seen_before"),
        F.lead(LANDING_DATE).over(key_window).alias("seen_next"),
    )

    def build_event(
        date_column: str,
        previous_date_column: str,
        change_type: str,
        columns: Column | None = None,
    ) -> Column:
        return F.struct(
            F.col(date_column).alias(LANDING_DATE),
            F.col(key),
            F.col(previous_date_column).alias("previous_date"),
            F.lit(change_type).alias("change"),
            (names_where({}) if columns is None else columns).alias("changed_columns"),
        )

    def is_absent(seen_date_column: str, calendar_date_column: str) -> Column:
        return ~F.col(seen_date_column).eqNullSafe(F.col(calendar_date_column))

    current, previous = F.col("now"), F.col("before")
    changed_columns = names_where(
        {name: ~current[name].eqNullSafe(previous[name]) for name in value_columns}
    )
    added = build_event(LANDING_DATE, "previous_date", "added")
    changed = build_event(LANDING_DATE, "previous_date", "changed", changed_columns)
    upsert = F.when(is_absent("seen_before", "previous_date"), added).when(
        current != previous, changed
    )
    removal = F.when(
        is_absent("seen_next", "next_date"),
        build_event("next_date", LANDING_DATE, "removed"),
    )
    return (
        windowed_df.join(F.broadcast(_build_landing_calendar(landed_df)), LANDING_DATE)
        .select(F.inline(F.array(upsert, removal)))
        .filter(F.col("change").isNotNull())
    )


def conflicting_versions(landed_df: DataFrame, key: str = "id") -> DataFrame:
    """Find (day, key) pairs with multiple distinct records, all of which would reach bronze."""

    def has_multiple_values(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    value_columns = sorted(
        name for name in get_record_columns(landed_df) if name != key
    )
    group_keys = [LANDING_DATE, key]
    records_df = select_dated_records(landed_df.filter(F.col(key).isNotNull()))
    return (
        records_df.groupBy(*group_keys, *value_columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(group_keys)
        .agg(
            F.sum("_copies").alias("raw_rows"),
            F.count("*").alias("versions"),
            names_where(
                {name: has_multiple_values(name) for name in value_columns}
            ).alias("differing_columns"),
        )
        .filter(F.col("versions") > 1)
    )


def _build_landing_calendar(landed_df: DataFrame) -> DataFrame:
    """Return each landing date with the previous and next landing dates.

    The result size is bounded by the number of days, regardless of data volume.
    """
    date_window = Window.orderBy(LANDING_DATE)
    return (
        landed_df.select(LANDING_DATE)
        .distinct()
        .withColumn("previous_date", F.lag(LANDING_DATE).over(date_window))
        .withColumn("next_date", F.lead(LANDING_DATE).over(date_window))
    )
