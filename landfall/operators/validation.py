"""Batch and payload validation that runs before any write."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.errors import InvalidBatchError
from landfall.operators.discovery import profile_payload
from landfall.operators.snapshot import INGESTION_DATE


def validate_batch(df: DataFrame | None) -> DataFrame:
    """Return a flat batch unchanged, or raise if it has no columns, dotted names or no rows."""
    validate_columns([] if df is None else df.columns)
    if df.isEmpty():
        raise InvalidBatchError("The batch has no rows")
    return df


def validate_columns(names: Sequence[str]) -> None:
    if not names:
        raise InvalidBatchError("The batch has no columns")
    if dotted_names := [name for name in names if "." in name]:
        raise InvalidBatchError(f"Column names must not contain dots: {dotted_names}")


def validate_payloads(
    payloads: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Add ``profile`` and ``verdict`` columns to each payload row, without a shuffle.

    The verdict is the first that applies: the ``failure`` from the fetch; ``malformed``,
    ``unreadable``, ``empty`` or ``not_records``; ``no_columns``; ``empty_name``; ``name_clash``
    if two fields map to the same column name; ``reserved_name`` for ``ingestion_date``;
    otherwise ``ok``.
    """
    body, failure = F.col("body"), F.col("failure")
    column_names = F.col("profile.fields.column_name")
    verdict = (
        F.when(failure.isNotNull(), failure)
        .when(F.col("profile.records") == 0, F.col("profile.verdict"))
        .when(F.size(column_names) == 0, "no_columns")
        .when(F.array_contains(column_names, ""), "empty_name")
        .when(
            F.size(F.array_distinct(column_names)) < F.size(column_names), "name_clash"
        )
        .when(F.array_contains(column_names, INGESTION_DATE), "reserved_name")
        .otherwise("ok")
    )
    profile = profile_payload(F.when(failure.isNull(), body), renames)
    return payloads.withColumn("profile", profile).withColumn("verdict", verdict)


def is_landable(reject_reserved: bool = False) -> Column:
    """Check if a validated payload can land. By default, a reserved name only blocks promotion."""
    return F.col("verdict").isin(["ok"] if reject_reserved else ["ok", "reserved_name"])
