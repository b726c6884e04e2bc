"""Ingest payloads into the landing zone: parse, flatten, normalize names, validate and append."""

from __future__ import annotations

import hashlib
import logging
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.errors import InvalidBatchError
from landfall.execution import cached, parallel_map, run_in_parallel, with_retries
from landfall.functions.dates import (
    DATE_PARTS,
    ROUTING_DAY,
    date_parts,
    resolve_run_date,
)
from landfall.lake import Lake
from landfall.operators.inference import infer_layouts
from landfall.operators.records import (
    RecordLayout,
    parse_flat_records,
    parse_and_validate_records,
)
from landfall.operators.validation import is_landable, validate_payloads
from landfall.sinks.landing import land_by_day, snappy_appender
from landfall.sinks.quarantine import quarantine_payloads
from landfall.sinks.staged import publish_files
from landfall.sources.payloads import PAYLOAD_COLUMNS, ApiSource
from landfall.sources.transports import HttpTransport, Transport
from landfall.storage import Storage, scratch_folder

# Prevents a small table from being written as many small files.
_MIN_BYTES_PER_TASK = 1024 * 1024
# Partitions staged data by table. Hashed because not every name round-trips as a partition value.
_TABLE_HASH_COLUMN = "table hash"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestRules:
    """Options that override the default payload handling."""

    reject_reserved: bool = False
    """Quarantine payloads with an ``ingestion_date`` column, which blocks their day's promotion."""
    renames: Mapping[str, str] = field(default_factory=dict)
    """Mapping from exact top-level field keys to output column names."""
    origin_column: str | None = None
    """Name of an optional column that stores the origin of each record's payload."""


class LandedDay(NamedTuple):
    """Metrics for the data that one run appended to one day folder."""

    table: str
    day: date
    location: str
    payloads: int
    rows: int
    payload_bytes: int


@dataclass(frozen=True)
class IngestReport:
    """The result of an ingest run: landed days, quarantined payloads and failed tables."""

    tables: Sequence[str]
    landed: Sequence[LandedDay]
    rejected: DataFrame
    failures: Mapping[str, Exception]

    def raise_failures(self) -> IngestReport:
        for table, error in self.failures.items():
            error.add_note(
                f"Landing {table!r} failed; all failed tables: {list(self.failures)}"
            )
            raise error
        return self


def ingest(
    payloads: DataFrame,
    lake: Lake,
    pinned: Mapping[str, StructType] | None = None,
    retries: int = 0,
    rules: IngestRules = IngestRules(),
) -> IngestReport:
    """Land payloads for any number of tables and days, inferring each table's schema.

    Payloads are validated once and staged by table in the shared folder, so inference and landing
    read the same data. One aggregation infers all schemas, and tables with the same schema are
    written in one job. Failures are isolated per table. ``pinned`` maps each table to the flattened
    columns whose types override inference. If present, ``sent_body`` is quarantined instead of
    ``body``.
    """
    spark = payloads.sparkSession
    is_accepted = is_landable(rules.reject_reserved)
    with scratch_folder(spark, "payloads") as folder:
        staged_df = with_retries(partial(_stage, payloads, folder, rules), retries)
        invalid_df = staged_df.filter(~is_accepted).withColumn(
            "body", F.coalesce("sent_body", "body")
        )
        steps = (
            partial(
                _compute_daily_totals,
                staged_df,
                lake,
                is_accepted,
                F.lit(True),
                rows=F.col("profile.records"),
            ),
            partial(infer_layouts, staged_df.filter(is_accepted), pinned),
            partial(quarantine_payloads, invalid_df, lake),
        )
        retrying_steps = (partial(with_retries, step, retries) for step in steps)
        totals, layouts, rejected = run_in_parallel(spark, *retrying_steps)
        tables_by_layout, failures = defaultdict(list), {}
        for table, layout in sorted(layouts.items()):
            # Shared writes partition by year, month and day, overwriting columns with those names.
            can_share_write = set(layout.schema.names).isdisjoint(DATE_PARTS)
            tables_by_layout[layout.signature if can_share_write else table].append(
                table
            )

        def land_group(tables: list[str]) -> None:
            days = [day for table in tables for day in totals[table]]
            step = partial(
                _land_tables,
                staged_df.filter(is_accepted),
                lake,
                days,
                layouts[tables[0]],
                rules,
            )
            try:
                failures.update(with_retries(partial(step, retries), retries))
            except Exception as error:
                log.exception("Landing %r failed", tables)
                if len(tables) == 1:
                    failures[tables[0]] = error
                else:
                    parallel_map(spark, land_group, [[table] for table in tables])

        parallel_map(spark, land_group, tables_by_layout.values())
    return _build_report(totals, rejected, failures)


def ingest_declared(
    payloads: DataFrame, lake: Lake, table: str, schema: StructType | str
) -> IngestReport:
    """Land one table's payloads using a declared nested schema, ignoring undeclared keys.

    This skips schema inference, parses each payload in one pass and runs entirely in the JVM.
    """
    table_payloads = _prepare_payloads(payloads.filter(F.col("table_name") == table))
    layout = RecordLayout.declared(schema)
    with cached(parse_and_validate_records(table_payloads, layout)) as validated_df:
        totals = _compute_daily_totals(
            validated_df, lake, is_landable(), F.col("record_no") == 1, rows=F.lit(1)
        )
        records = route_records(validated_df.filter(is_landable()), layout)
        days = [total.day for total in totals.get(table, ())]
        land_by_day(records, lake.zone, table, ROUTING_DAY, days)
        return _build_report(
            totals, quarantine_payloads(validated_df.filter(~is_landable()), lake), {}
        )


def ingest_resource(
    spark: SparkSession,
    lake: Lake,
    base_url: str,
    path: str,
    run_date: date | str | None = None,
    table: str | None = None,
    transport: Transport | None = None,
) -> str:
    """Fetch one resource, land it for the run date (default today) and return its day folder.

    Raises without landing anything if the fetch fails or the payload has no usable records.
    """
    source = ApiSource.of_paths(
        spark, base_url, {path: table}, transport=transport or HttpTransport()
    )
    report = ingest(
        source.payloads(spark, resolve_run_date(run_date)), lake
    ).raise_failures()
    if not report.landed:
        origin, verdict = report.rejected.select("origin", "verdict").first()
        raise InvalidBatchError(f"Nothing to land ({verdict}) from {origin}")
    return report.landed[0].location


def route_records(
    records: DataFrame, layout: RecordLayout, *kept: Column | str
) -> DataFrame:
    """Select the ``kept`` passthrough columns, the flattened ``record`` and its routing day."""
    day = F.col("run_date").alias(ROUTING_DAY)
    return records.select(*kept, *layout.columns(F.col("record")), day)


def _prepare_payloads(payloads: DataFrame, *kept: Column) -> DataFrame:
    """Add each payload's size in bytes, and set ``failure`` if its table or run date is missing."""
    bad_date = F.when(F.col("run_date").isNull(), "bad_date")
    bad_path = F.when(F.coalesce("table_name", F.lit("")) == "", "bad_path")
    return payloads.select(*PAYLOAD_COLUMNS, *kept).withColumns(
        {
            "failure": F.coalesce("failure", bad_date, bad_path),
            "bytes": F.octet_length("body"),
        }
    )


def _stage(payloads: DataFrame, folder: str, rules: IngestRules) -> DataFrame:
    sent_body = (
        F.nullif("sent_body", "body")
        if "sent_body" in payloads.columns
        else F.lit(None)
    )
    prepared_df = _prepare_payloads(
        payloads, sent_body.cast("string").alias("sent_body")
    )
    validated_df = validate_payloads(prepared_df, rules.renames).withColumn(
        _TABLE_HASH_COLUMN, F.md5("table_name")
    )
    sorted_df = validated_df.sortWithinPartitions(_TABLE_HASH_COLUMN, "run_date")
    sorted_df.write.mode("overwrite").partitionBy(_TABLE_HASH_COLUMN).parquet(folder)
    return payloads.sparkSession.read.schema(validated_df.schema).parquet(folder)


def _compute_daily_totals(
    judged: DataFrame,
    lake: Lake,
    accepted: Column,
    is_new_payload: Column,
    rows: Column,
) -> dict[str, list[LandedDay]]:
    """Return daily payload, row and byte totals for every table, omitting days with nothing to land.

    Each row of ``judged`` represents ``rows`` records. It counts toward the payload and byte totals
    only where ``is_new_payload`` is true.
    """
    measures = (F.when(is_new_payload, 1), rows, F.when(is_new_payload, F.col("bytes")))
    totals_df = (
        judged.filter(F.col("table_name") != "")
        .groupBy("table_name", "run_date")
        .agg(*(F.sum(F.when(accepted, measure)) for measure in measures))
    )
    totals = {}
    for table, day, *metrics in totals_df.collect():
        days = totals.setdefault(table, [])
        if any(metrics):
            days.append(
                LandedDay(table, day, lake.zone.day_folder(table, day), *metrics)
            )
    return totals


def _land_tables(
    accepted: DataFrame,
    lake: Lake,
    days: Sequence[LandedDay],
    layout: RecordLayout,
    rules: IngestRules,
    retries: int,
) -> dict[str, Exception]:
    """Land tables that share a layout in one job, and return any publish errors by table."""
    spark = accepted.sparkSession
    first_table = days[0].table
    hashes = {
        total.table: hashlib.md5(total.table.encode()).hexdigest() for total in days
    }
    num_tasks = math.ceil(
        sum(total.payload_bytes for total in days) / _MIN_BYTES_PER_TASK
    )
    payloads = accepted.filter(
        F.col(_TABLE_HASH_COLUMN).isin(*hashes.values())
    ).coalesce(num_tasks)
    records = parse_flat_records(
        payloads.select(_TABLE_HASH_COLUMN, "run_date", "origin", "body"), layout
    )
    origin_cols = (
        [F.col("origin").alias(rules.origin_column)] if rules.origin_column else []
    )
    if len(hashes) == 1:
        routed_df = route_records(records, layout, *origin_cols)
        land_by_day(
            routed_df,
            lake.zone,
            first_table,
            ROUTING_DAY,
            [total.day for total in days],
        )
        return {}

    routed_df = route_records(records, layout, _TABLE_HASH_COLUMN, *origin_cols)
    routed_df = routed_df.withColumns(date_parts(F.col(ROUTING_DAY))).drop(ROUTING_DAY)
    staging = Storage(spark).new_folder(lake.zone.staging_folder(first_table), "shared")
    failures = {}
    try:
        snappy_appender(routed_df).partitionBy(_TABLE_HASH_COLUMN, *DATE_PARTS).parquet(
            staging.path
        )
        for table, table_hash in hashes.items():
            folders = (
                f"{staging.path}/{_TABLE_HASH_COLUMN}={table_hash}",
                lake.zone.table_folder(table),
            )
            try:
                with_retries(
                    partial(publish_files, spark, *folders, DATE_PARTS), retries
                )
            except Exception as error:
                failures[table] = error
    finally:
        staging.remove()
    return failures


def _build_report(
    totals: Mapping[str, list[LandedDay]],
    rejected: DataFrame,
    failures: Mapping[str, Exception],
) -> IngestReport:
    landed_days = sorted(
        day for table in totals.keys() - failures.keys() for day in totals[table]
    )
    for day in landed_days:
        log.info(
            "Landed %d rows from %d payloads in %s",
            day.rows,
            day.payloads,
            day.location,
        )
    return IngestReport(sorted(totals), landed_days, rejected, failures)
