"""Queries on the structure, history, data quality and hierarchy of municipality records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landfall.execution import run_in_parallel
from landfall.functions.dates import LANDING_DATE
from landfall.operators import flatten, history, quality
from landfall.operators.snapshot import build_bronze_snapshot
from landfall.queries.tables import NESTED_EXPORT_DATE, read_landed, read_table
from landfall.sinks.versioned import overwrite_versioned_table
from landfall.storage import create_workspace
from landfall.territory import hierarchy, matching
from landfall.territory.resources import (
    STATES,
    TRACKED_COLUMNS,
    get_municipality_validation_rules,
)


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the struct columns of the nested export."""
    return flatten.flatten_structs(read_table(spark, data_dir, "nested_municipalities"))


def distinct_nested_rows(
    spark: SparkSession, data_dir: str, run_date: date = NESTED_EXPORT_DATE
) -> DataFrame:
    """Deduplicate the nested export and add its run date."""
    return build_bronze_snapshot(
        read_table(spark, data_dir, "nested_municipalities"), run_date
    )


def district_child_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the district arrays and write them as a child table linked by municipality ID."""
    nested = read_table(spark, data_dir, "nested_municipalities")
    parents = nested.withColumnRenamed("id", "municipality_id")
    districts = flatten.build_child_table(
        parents, "municipality_id", "districts", "district"
    )
    return overwrite_versioned_table(districts, create_workspace(spark, "districts"))


def municipality_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each municipality, with validity dates for each version."""
    versions = history.build_scd2_history(read_landed(spark, data_dir), TRACKED_COLUMNS)
    return overwrite_versioned_table(versions, create_workspace(spark, "versions"))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipalities added, removed or changed between consecutive snapshots."""
    return history.diff_snapshots(read_landed(spark, data_dir))


def conflicting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipalities that would appear more than once in a daily bronze snapshot."""
    return history.conflicting_versions(read_landed(spark, data_dir))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, ranges and lengths per column and day."""
    return quality.profile_columns(read_landed(spark, data_dir))


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's valid and invalid records separately and return the invalid ones."""
    valid_rows, invalid_rows = quality.split_by_rules(
        read_landed(spark, data_dir), get_municipality_validation_rules()
    )
    folder = create_workspace(spark, "checked")
    _, quarantined = run_in_parallel(
        spark,
        lambda: overwrite_versioned_table(
            valid_rows, f"{folder}/passed", [LANDING_DATE]
        ),
        lambda: overwrite_versioned_table(invalid_rows, f"{folder}/quarantine"),
    )
    return quarantined.select(
        LANDING_DATE, "id", "name", "population", "microregion_state_id", "reasons"
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct municipalities and records, per day and overall."""
    return quality.approx_distinct_counts(read_landed(spark, data_dir))


def municipalities_with_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each day's municipalities to their state as of that day and check for consistency."""
    states = read_landed(spark, data_dir, STATES)
    return hierarchy.municipalities_with_states(read_landed(spark, data_dir), states)


def territory_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension table of territorial units."""
    units = hierarchy.build_territory_dimension(read_landed(spark, data_dir))
    return overwrite_versioned_table(units, create_workspace(spark, "units"))


def territory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily totals at every territorial level."""
    return hierarchy.territory_rollup(read_landed(spark, data_dir))


def duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipalities in the same state whose names are minor spelling variants."""
    return matching.find_duplicate_names(read_landed(spark, data_dir))


def comparable_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area of each municipality that no micro-region or urban area ever crosses."""
    return matching.comparable_areas(read_landed(spark, data_dir))
