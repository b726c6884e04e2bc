"""Read payloads into a flat DataFrame without landing them, for exploration or other sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.errors import InvalidBatchError
from landfall.execution import checkpoint_to_storage
from landfall.functions.dates import resolve_run_date
from landfall.operators.inference import infer_layouts
from landfall.operators.records import RecordLayout, parse_flat_records
from landfall.operators.validation import is_landable, validate_payloads
from landfall.sources.payloads import ApiSource
from landfall.sources.transports import HttpTransport, Transport


def read_records(payloads: DataFrame) -> DataFrame:
    """Return all records flattened under one inferred schema, with normalized column names.

    Empty payloads produce no rows. Any other invalid payload raises, as there is no quarantine
    here. The payloads are checkpointed, so reusing the result does not recompute them.
    """
    validated_df = checkpoint_to_storage(validate_payloads(payloads))
    invalid_df = validated_df.filter(~is_landable() & (F.col("verdict") != "empty"))
    if example := invalid_df.select("verdict", "origin").first():
        raise InvalidBatchError(
            f"Unusable payload ({example.verdict}) from {example.origin}"
        )
    accepted_df = validated_df.filter(is_landable())
    layout = infer_layouts(accepted_df.withColumn("table_name", F.lit(""))).get(
        "", RecordLayout([])
    )
    return parse_flat_records(accepted_df.select("body"), layout).select(
        layout.columns(F.col("record"))
    )


def read_resource(
    spark: SparkSession, base_url: str, path: str, transport: Transport | None = None
) -> DataFrame:
    """Fetch one resource and parse it with :func:`read_records`."""
    source = ApiSource.of_paths(
        spark, base_url, [path], transport=transport or HttpTransport()
    )
    return read_records(source.payloads(spark, resolve_run_date(None)))
