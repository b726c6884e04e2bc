"""Maintenance reports based on the landing bucket's object listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.queries.tables import read_table
from landfall.reports import bucket
from landfall.sinks.versioned import overwrite_versioned_table
from landfall.storage import create_workspace


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit result for every object in the bucket."""
    return bucket.audit_objects(read_table(spark, data_dir, "landing_files"))


def landing_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the files, size and arrival delay of each landing partition."""
    return bucket.summarize_landing_partitions(
        read_table(spark, data_dir, "landing_files")
    )


def missing_landing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges for which a table has no files."""
    return bucket.find_missing_landing_days(
        read_table(spark, data_dir, "landing_files")
    )


def landing_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keys of expired objects and summarize the reclaimable space per day."""
    expired = bucket.find_expired_objects(read_table(spark, data_dir, "landing_files"))
    return bucket.summarize_reclaimable_space(
        overwrite_versioned_table(expired, create_workspace(spark, "expiry"))
    )


def landing_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily snapshots that are abnormally small or large."""
    return bucket.detect_volume_anomalies(read_table(spark, data_dir, "landing_files"))
