"""Change detection over per-key sequences that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.execution import checkpoint_to_storage
from landfall.operators.joins import prepare_lookup

RANGE_SIZE_LOG2 = 13


def track_changes(
    df: DataFrame, key: str, order: Sequence[str], value_column: str
) -> DataFrame:
    """Compare each row's ``value_column`` with that of the previous row for the same key.

    ``key`` must be non-null and ``order`` must be unique within a key. Adds ``changed`` (also true
    for a key's first row) and two structs of the ``order`` columns: ``previous``, the preceding
    row, and ``changed_at``, the latest change at or before the current row.

    A window partitioned only by key would send a hot key to a single task. Instead, the sorted
    rows are split into ranges of bounded size, windows run within each range, and one summary row
    per key and range propagates state across range boundaries.
    """
    partitioned_df = _range_partition(df, [key, *order])
    position = F.struct(*order)
    range_window = Window.partitionBy(key, "_range").orderBy(*order)
    has_changed = ~F.col(value_column).eqNullSafe(
        F.lag(value_column).over(range_window)
    )
    range_changes_df = checkpoint_to_storage(
        partitioned_df.withColumn("previous", F.lag(position).over(range_window))
        .withColumn("_opening", F.first(position).over(range_window))
        .withColumn(
            "_change", F.when(F.col("previous").isNotNull() & has_changed, position)
        )
        .withColumn("changed_at", F.max("_change").over(range_window))
    )
    boundary_state_df = prepare_lookup(
        _get_boundary_state(range_changes_df, key, order, value_column)
    )
    changed_at = F.coalesce("changed_at", "_carried_change", "_opening")
    return range_changes_df.join(boundary_state_df, [key, "_range"], "left").select(
        *df.columns,
        (changed_at == position).alias("changed"),
        F.coalesce("previous", "_carried_previous").alias("previous"),
        changed_at.alias("changed_at"),
    )


def _range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a ``_range`` ID that increases with ``order``.

    The input is checkpointed because a global sort reads it twice.
    """
    sorted_df = checkpoint_to_storage(df).orderBy(*order)
    range_id = F.shiftright(F.monotonically_increasing_id(), RANGE_SIZE_LOG2)
    return sorted_df.withColumn("_range", range_id)


def _get_boundary_state(
    range_changes_df: DataFrame, key: str, order: Sequence[str], value_column: str
) -> DataFrame:
    """Return the previous row and latest change at each range boundary that a key crosses."""
    row = F.struct(
        F.struct(*order).alias("position"), F.col(value_column).alias("value")
    )
    summaries_df = range_changes_df.groupBy(key, "_range").agg(
        F.min(row).alias("first"),
        F.max(row).alias("last"),
        F.max("_change").alias("inner_change"),
    )
    key_window = Window.partitionBy(key).orderBy("_range")
    previous_row = F.lag("last").over(key_window)
    is_unchanged = previous_row.isNotNull() & previous_row["value"].eqNullSafe(
        F.col("first.value")
    )
    previous_change = F.max(F.coalesce("inner_change", "opening_change")).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        summaries_df.withColumn(
            "opening_change", F.when(~is_unchanged, F.col("first.position"))
        )
        .withColumn("_carried_previous", previous_row["position"])
        .withColumn("_carried_change", F.coalesce("opening_change", previous_change))
        .filter(F.col("_carried_previous").isNotNull())
        .select(key, "_range", "_carried_previous", "_carried_change")
    )
