"""Replay quarantined payloads after a fix, landing each exactly once.

A replay ingests into a staging zone and then commits with a single rename. After the commit, the
payloads it read are considered removed from the quarantine, and its records are moved into their
date partitions by the same call or, if that is interrupted, by the next one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.dates import DATE_PARTS
from landfall.functions.decoding import decode_records, decode_value_at
from landfall.functions.values import make_arrow_udf
from landfall.lake import Lake, LandingZone
from landfall.plans.ingest import IngestRules, ingest
from landfall.sinks import quarantine
from landfall.sinks.staged import publish_files
from landfall.storage import Storage

_JSON_START_PATTERN = re.compile(r"[\[{]")


@dataclass(frozen=True)
class Fix:
    """Corrections to apply when reprocessing rejected payloads."""

    repair: Callable[[Column], Column] | None = None
    """Transformation applied to each payload body before it is parsed again."""
    renames: Mapping[str, str] = field(default_factory=dict)
    """Mapping from exact top-level field keys to column names."""


class ReplayReport(NamedTuple):
    days_to_promote: list[tuple[str, date]]
    """The (table, date) pairs that received new rows."""
    still_rejected: DataFrame


def first_json_value(body: Column) -> Column:
    """Repair a malformed body by extracting the JSON at its first bracket or brace, if complete."""
    return make_arrow_udf(_extract_first_json_values, pa.string())(body)


def replay_quarantine(
    spark: SparkSession, lake: Lake, fix: Fix, rules: IngestRules = IngestRules()
) -> ReplayReport:
    """Reingest all quarantined payloads with ``fix`` applied, using their original run dates.

    Nothing is refetched. Payloads that are rejected again remain quarantined with their original
    body and their new verdict.
    """
    storage = Storage(spark)
    batches = quarantine.list_active_batches(spark, lake)
    body = F.col("body")
    quarantined = quarantine.read_batches(spark, batches)
    payloads = quarantined.select(
        "table_name",
        "run_date",
        "origin",
        # Preserve fetch failures: an error response is not a valid payload, even after repair.
        F.when(
            F.col("verdict").isin("http_error", "exhausted"), F.col("verdict")
        ).alias("failure"),
        (fix.repair(body) if fix.repair else body).alias("body"),
        body.alias("sent_body"),
    )
    staging_lake = Lake.under(
        storage.new_folder(f"{lake.zone.root}/_staging", "replay").path
    )
    rules = replace(rules, renames={**rules.renames, **fix.renames})
    report = ingest(payloads, staging_lake, rules=rules).raise_failures()
    affected_partitions = [(landed.table, str(landed.day)) for landed in report.landed]
    metadata = {
        "zone": storage.qualified(staging_lake.zone.root),
        "gained": affected_partitions,
    }
    quarantine.replace_batches(report.rejected, lake, batches, metadata)
    return ReplayReport(
        _publish_pending_replays(spark, lake), quarantine.read_quarantine(spark, lake)
    )


def _publish_pending_replays(spark: SparkSession, lake: Lake) -> list[tuple[str, date]]:
    """Publish the staged records of every committed replay that has not been reported yet."""
    pending_replays = quarantine.get_pending_replacements(spark, lake)
    affected_partitions = set()
    for metadata in pending_replays.values():
        staging_zone = LandingZone(metadata["zone"])
        for table in {table for table, _ in metadata["gained"]}:
            folders = staging_zone.table_folder(table), lake.zone.table_folder(table)
            publish_files(spark, *folders, DATE_PARTS)
        affected_partitions |= {
            (table, date.fromisoformat(day)) for table, day in metadata["gained"]
        }
    for batch in pending_replays:
        quarantine.finish_replacement(spark, batch)
    return sorted(affected_partitions)


def _extract_first_json_values(bodies: pa.Array) -> pa.Array:
    def extract_first_value(body: str | None) -> str | None:
        start_match = _JSON_START_PATTERN.search(body or "")
        if not start_match or decode_records(body)[1] != "malformed":
            return body
        try:
            return body[
                start_match.start() : decode_value_at(body, start_match.start())[1]
            ]
        except (ValueError, RecursionError):
            return body

    return pa.array(map(extract_first_value, bodies.to_pylist()), pa.string())
