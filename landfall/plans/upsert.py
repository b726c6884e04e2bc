"""Tables with one current row per entity, maintained by batch upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.execution import run_in_parallel, written
from landfall.functions.dates import LANDING_DATE
from landfall.operators.history import LANDING_ORDER, get_record_columns
from landfall.operators.latest import get_latest_rows
from landfall.sinks.versioned import MergedTable, VersionedTable


class _LatestRows(MergedTable):
    def __init__(self, spark: SparkSession, folder: str, key: str) -> None:
        super().__init__(spark, folder)
        self._key = key

    def combine(self, rows: DataFrame) -> DataFrame:
        aggregations = {
            "first_seen": F.min("first_seen"),
            "last_seen": F.max("last_seen"),
        }
        return get_latest_rows(rows, [self._key], LANDING_ORDER, **aggregations)


class _DistinctRows(MergedTable):
    def combine(self, rows: DataFrame) -> DataFrame:
        return rows.distinct()


class CurrentTable:
    """A table of the latest landed row per key. Rows with a null key go to a separate table.

    Existing and incoming rows are deduplicated together by landing order, so late, duplicate
    and out-of-order batches all produce the same table.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str = "id") -> None:
        self._key = key
        self._current = _LatestRows(spark, f"{folder}/current", key)
        self._unkeyed = _DistinctRows(spark, f"{folder}/unkeyed")

    def upsert(self, batch: DataFrame) -> None:
        """Insert the batch's new keys and update existing ones."""
        has_key = F.col(self._key).isNotNull()
        day = F.col(LANDING_DATE)
        keyed_rows = batch.filter(has_key).withColumns(
            {"first_seen": day, "last_seen": day}
        )
        run_in_parallel(
            batch.sparkSession,
            lambda: self._current.merge(keyed_rows),
            lambda: self._unkeyed.merge(batch.filter(~has_key)),
        )

    def read(self) -> DataFrame:
        """Return the current records with ``first_seen``, ``last_seen`` and ``is_active``.

        A record is active if it was seen on the latest landing date.
        """
        current = self._current.read()
        landing_dates = current.select(LANDING_DATE).union(
            self.set_aside().select(LANDING_DATE)
        )
        is_active = (
            F.col("last_seen") == landing_dates.agg(F.max(LANDING_DATE)).scalar()
        )
        return current.select(
            *get_record_columns(current), is_active.alias("is_active")
        )

    def set_aside(self) -> DataFrame:
        return self._unkeyed.read()


def merge_rows(target: DataFrame, source: DataFrame, key: str = "id") -> DataFrame:
    """Merge two DataFrames that have the same columns and one row per key.

    Source values, including nulls, overwrite target values. ``action`` records the result for
    each key: ``inserted``, ``kept`` (target only), ``updated`` or ``unchanged``.
    """
    values = F.struct(*target.drop(key).columns)
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        target.select(key, values.alias("old"))
        .join(source.select(key, values.alias("new")), key, "full")
        .select(key, F.coalesce(new, old).alias("merged"), action.alias("action"))
        .select(key, "merged.*", "action")
    )


def merge_into(table: VersionedTable, source: DataFrame, key: str = "id") -> DataFrame:
    """Write the merged rows as the table's next version and return the :func:`merge_rows` result.

    The ``action`` column applies only to this merge, so it is returned but not stored in the table.
    """
    merged = written(merge_rows(table.read(source.schema), source, key))
    table.replace(merged.drop("action"))
    return merged
