"""Reports on source payload fields: data types, column names and schema drift.

Each function takes successful payloads with ``table_name`` and ``body``. Bodies are reduced to
field profiles on the map side, so only per-field summaries are shuffled. A payload that is too
deeply nested to decode is reported as the field ``(unreadable)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.execution import checkpoint_to_storage
from landfall.functions.kinds import Kind, has_kind, has_only
from landfall.operators.discovery import profile_payload, extract_payload_values
from landfall.operators.joins import prepare_lookup
from landfall.operators.snapshot import INGESTION_DATE

# Payloads sampled per table. Keeps the standard error of a coverage estimate below 0.008.
COVERAGE_SAMPLE_SIZE = 4000

_DRIFT_KINDS = {
    "boolean": Kind.BOOLEAN,
    "fraction": Kind.FRACTION,
    "integer": Kind.INTEGER,
    "list": Kind.LIST,
    "text": Kind.TEXT,
}


def explode_payload_fields(payloads: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per payload and distinct field, using ``profile_payload``."""
    return payloads.select("*", F.inline(profile_payload("body")["fields"])).drop(
        "body"
    )


def flatten_json_fields(payloads: DataFrame) -> DataFrame:
    """Flatten ``body`` into a schema-agnostic long format with one row per record and field."""
    return payloads.select("*", F.inline(extract_payload_values("body"))).drop("body")


def infer_payload_schema(payloads: DataFrame) -> DataFrame:
    """Infer the narrowest ``data_type``, ``filled`` count and ``nullable`` per table and field.

    An always-null field that has child fields is just a null parent object and is excluded.
    """
    field_stats = _aggregate_field_stats(payloads, "table_name")
    path, kinds = F.col("field_path"), F.col("kinds")
    record_counts = field_stats.filter(path == "").select(
        "table_name", F.col("filled").alias("records")
    )
    fields = field_stats.filter(path != "")
    # Pair each proper prefix of a JSON pointer with Kind.NULL so the anti join drops null parents.
    depth = F.explode(F.sequence(F.lit(1), F.regexp_count(path, F.lit("/"))))
    null_parents = fields.withColumn("depth", depth).select(
        "table_name",
        F.expr("substring_index(field_path, '/', depth)").alias("field_path"),
        F.lit(Kind.NULL).alias("kinds"),
    )
    data_type = (
        F.when(has_only(kinds, Kind.BIGINT), "bigint")
        .when(has_only(kinds, Kind.INTEGER), "decimal")
        .when(has_only(kinds, Kind.NUMBER), "double")
        .when(has_only(kinds, Kind.BOOLEAN), "boolean")
        .when(has_only(kinds, Kind.LIST), "array")
        .otherwise("string")
    )
    return (
        fields.join(null_parents.distinct(), null_parents.columns, "left_anti")
        .join(record_counts, "table_name")
        .withColumns(
            {"data_type": data_type, "nullable": F.col("filled") < F.col("records")}
        )
        .select("table_name", "field_path", "data_type", "filled", "nullable")
    )


def audit_column_names(payloads: DataFrame) -> DataFrame:
    """Return each field's ``column_name`` with a ``verdict``: empty, reserved, clash or ok."""
    name_mappings = explode_payload_fields(payloads).select(
        "table_name", "field_path", "column_name"
    )
    name_mappings = checkpoint_to_storage(name_mappings.distinct())
    verdict = (
        F.when(F.col("column_name") == "", "empty")
        .when(F.col("column_name") == INGESTION_DATE, "reserved")
        .when(F.col("count") > 1, "clash")
        .otherwise("ok")
    )
    join_keys = ["table_name", "column_name"]
    mappings_with_counts = name_mappings.join(
        name_mappings.groupBy(join_keys).count(), join_keys
    )
    return mappings_with_counts.select(*name_mappings.columns, verdict.alias("verdict"))


def detect_schema_drift(payloads: DataFrame) -> DataFrame:
    """Find fields ``added``, ``removed`` or ``retyped`` since a table's previous non-empty run."""
    field_stats = _aggregate_field_stats(payloads, "table_name", "run_date")
    previous_date = F.lag("run_date").over(
        Window.partitionBy("table_name").orderBy("run_date")
    )
    run_pairs = (
        field_stats.filter(F.col("field_path") == "")
        .select("table_name", "run_date", previous_date.alias("previous_date"))
        .filter(F.col("previous_date").isNotNull())
        .withColumn("seen_on", F.explode(F.array("run_date", "previous_date")))
    )
    kind_names = (
        F.when(has_kind(F.col("kinds"), mask), name)
        for name, mask in _DRIFT_KINDS.items()
    )
    observed_fields = field_stats.filter(
        (F.col("field_path") != "") & (F.col("filled") > 0)
    ).select(
        "table_name",
        F.col("run_date").alias("seen_on"),
        "field_path",
        F.concat_ws(",", *kind_names).alias("kinds"),
    )
    is_current_run = F.col("seen_on") == F.col("run_date")
    old_kinds = F.col("old_kinds")
    new_kinds = F.col("new_kinds")
    change_type = (
        F.when(old_kinds.isNull(), "added")
        .when(new_kinds.isNull(), "removed")
        .otherwise("retyped")
    )
    group_keys = ["table_name", "run_date", "field_path", "previous_date"]
    return (
        observed_fields.join(run_pairs, ["table_name", "seen_on"])
        .groupBy(group_keys)
        .agg(
            F.max(F.when(~is_current_run, F.col("kinds"))).alias("old_kinds"),
            F.max(F.when(is_current_run, F.col("kinds"))).alias("new_kinds"),
        )
        .filter(~old_kinds.eqNullSafe(new_kinds))
        .select(*group_keys, change_type.alias("change"), old_kinds, new_kinds)
    )


def approx_field_coverage(
    payloads: DataFrame, sample_size: int = COVERAGE_SAMPLE_SIZE
) -> DataFrame:
    """Estimate the fraction of a table's payloads in which each field is populated.

    About ``sample_size`` payloads per table are parsed, regardless of table size. Sampling uses a
    hash of ``response_id``, so it is deterministic. Results for smaller tables are exact.
    """
    payload_counts = prepare_lookup(payloads.groupBy("table_name").count())
    hash_bucket = F.pmod(F.xxhash64("response_id"), F.col("count"))
    sample = payloads.join(payload_counts, "table_name").filter(
        hash_bucket < sample_size
    )
    populated_paths = F.filter("fields", lambda field: field["filled"] > 0)[
        "field_path"
    ]
    field_counts = checkpoint_to_storage(
        sample.withColumn("fields", profile_payload("body")["fields"])
        .select(
            "table_name",
            F.explode(F.array_append(populated_paths, "")).alias("field_path"),
        )
        .groupBy("table_name", "field_path")
        .count()
    )
    is_total = F.col("field_path") == ""
    sample_counts = field_counts.filter(is_total).select(
        "table_name", F.col("count").alias("sampled")
    )
    coverage = (F.col("count") / F.col("sampled")).alias("approx_share")
    counts_with_totals = field_counts.filter(~is_total).join(
        sample_counts, "table_name"
    )
    return counts_with_totals.select("table_name", "field_path", coverage)


def _aggregate_field_stats(payloads: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate ``kinds`` and ``filled`` per group and field, checkpointed to avoid reparsing.

    The empty JSON pointer refers to the whole record, so its row holds the group's record count.
    """
    root_field = F.struct(
        F.lit("").alias("field_path"),
        F.lit("").alias("column_name"),
        F.lit(Kind.OBJECT).alias("kinds"),
        F.col("profile.records").alias("filled"),
    )
    return checkpoint_to_storage(
        payloads.select(*group_keys, profile_payload("body").alias("profile"))
        .filter((F.col("profile.records") > 0) | (F.size("profile.fields") > 0))
        .select(*group_keys, F.inline(F.concat("profile.fields", F.array(root_field))))
        .groupBy(*group_keys, "field_path")
        .agg(F.bit_or("kinds").alias("kinds"), F.sum("filled").alias("filled"))
    )
