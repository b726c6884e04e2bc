"""Record extraction, schema analysis and validation of the logged payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.execution import checkpoint_to_storage, written
from landfall.operators import records
from landfall.operators.validation import validate_payloads
from landfall.queries.tables import create_lake, read_responses
from landfall.reports import fields
from landfall.sinks.quarantine import quarantine_payloads
from landfall.sources.payloads import responses_to_payloads, get_successful_payloads
from landfall.territory.resources import INDICATORS


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every payload into records, quarantining empty and invalid payloads."""
    is_valid = F.col("verdict") == "ok"
    parsed = written(
        records.split_payloads(get_successful_payloads(read_responses(spark, data_dir)))
        .withColumn("body", F.when(~is_valid, F.col("body")))
        .select(
            "response_id",
            "table_name",
            "run_date",
            "origin",
            "verdict",
            "body",
            "records",
        )
    )
    quarantine_payloads(parsed.filter(~is_valid), create_lake(spark))
    return parsed.select("response_id", F.posexplode("records")).select(
        "response_id",
        (F.col("pos") + 1).alias("record_no"),
        "col.key_count",
        "col.id",
        "col.record_json",
    )


def validate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every response and quarantine those that cannot be landed and promoted."""
    paths = F.col("profile.fields.field_path")
    is_valid = F.col("verdict") == "ok"
    metrics = {
        "row_count": F.col("profile.records"),
        "field_count": F.size(paths).cast("bigint"),
        "dotted_fields": F.size(F.filter(paths, lambda path: path.contains("."))).cast(
            "bigint"
        ),
    }
    validated = checkpoint_to_storage(
        validate_payloads(responses_to_payloads(read_responses(spark, data_dir)))
        .withColumns({**metrics, "body": F.when(~is_valid, F.col("body"))})
        .drop("profile")
    )
    quarantine_payloads(validated.filter(~is_valid), create_lake(spark))
    return validated.select("response_id", "verdict", *metrics)


def infer_payload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each table's fields, with their data types and counts of populated values."""
    return fields.infer_payload_schema(
        get_successful_payloads(read_responses(spark, data_dir))
    )


def flatten_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the indicators, which have no fixed schema, into one row per record and field."""
    payloads = get_successful_payloads(read_responses(spark, data_dir), INDICATORS)
    return fields.flatten_json_fields(payloads.select("response_id", "body"))


def clean_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source field to a column name, flagging empty, reserved and colliding names."""
    return fields.audit_column_names(
        get_successful_payloads(read_responses(spark, data_dir))
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added fields, removed fields and type changes between runs."""
    return fields.detect_schema_drift(
        get_successful_payloads(read_responses(spark, data_dir))
    )


def approx_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how often each field is present from a sample of each table's payloads."""
    return fields.approx_field_coverage(
        get_successful_payloads(read_responses(spark, data_dir))
    )
