"""Daily refresh: ingest and promote any number of independent tables for one run date."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.errors import LandfallError, ReservedColumnError
from landfall.execution import parallel_map, with_retries
from landfall.functions.dates import resolve_run_date
from landfall.lake import Lake
from landfall.plans.ingest import IngestReport, IngestRules, ingest
from landfall.plans.promote import promote_with_report
from landfall.session import create_small_df
from landfall.sinks.catalog import ensure_namespaces
from landfall.sources.payloads import PAYLOAD_COLUMNS, PayloadSource

STEP_RETRIES = 2

log = logging.getLogger(__name__)


class TableOutcome(NamedTuple):
    """The result of refreshing one table. Only ``promoted`` changes its raw and bronze tables.

    The other outcomes are ``empty`` (nothing to land), ``refused`` (a landed column uses the
    reserved name ingestion_date) and ``failed``; for those, ``raw_rows`` is the number of rows
    landed by this run.
    """

    table_name: str
    run_date: date
    outcome: str
    raw_rows: int = 0
    bronze_rows: int | None = None
    error: str | None = None


@dataclass(frozen=True)
class RefreshReport:
    outcomes: Sequence[TableOutcome]
    ingested: IngestReport

    def raise_failures(self) -> RefreshReport:
        failures = {
            result.table_name: result.error
            for result in self.outcomes
            if result.outcome == "failed"
        }
        if failures:
            raise LandfallError(f"Some tables could not be refreshed: {failures}")
        return self

    def summary(self) -> DataFrame:
        """Return the outcomes as a DataFrame with one row per table."""
        return build_outcomes_df(self.ingested.rejected.sparkSession, self.outcomes)


def build_outcomes_df(
    spark: SparkSession, outcomes: Sequence[TableOutcome]
) -> DataFrame:
    return create_small_df(
        spark,
        outcomes,
        "table_name string, run_date date, outcome string, raw_rows bigint, "
        "bronze_rows bigint, error string",
    )


def refresh(
    spark: SparkSession,
    lake: Lake,
    sources: Sequence[PayloadSource],
    run_date: date | str | None = None,
    pinned: Mapping[str, StructType] | None = None,
    retries: int = STEP_RETRIES,
    rename_reserved: bool = False,
    rules: IngestRules = IngestRules(),
) -> RefreshReport:
    """Ingest the sources' payloads for the run date, then promote each table that received records.

    Failed steps are retried, and a table that exhausts its retries does not block the others. To
    recover from an interruption, rerun for the same date: landing is append-only, and bronze is
    deduplicated. ``pinned`` and ``rules`` are passed to :func:`ingest`, and ``rename_reserved``
    to :func:`promote`.
    """
    day = resolve_run_date(run_date)
    with_retries(partial(ensure_namespaces, spark, lake), retries)
    payloads = (
        source.payloads(spark, day).select(*PAYLOAD_COLUMNS) for source in sources
    )
    ingest_report = ingest(
        reduce(DataFrame.union, payloads), lake, pinned, retries, rules
    )
    landed_row_counts = {landed.table: landed.rows for landed in ingest_report.landed}

    def promote_table(table: str) -> TableOutcome:
        make_outcome = partial(
            TableOutcome, table, day, raw_rows=landed_row_counts.get(table, 0)
        )
        if table in ingest_report.failures:
            return make_outcome("failed", error=str(ingest_report.failures[table]))
        if table not in landed_row_counts:
            return make_outcome("empty")
        promote_step = partial(
            promote_with_report, spark, lake, table, day, rename_reserved
        )
        try:
            state = with_retries(promote_step, retries).state
        except ReservedColumnError as error:
            return make_outcome("refused", error=str(error))
        except Exception as error:
            log.exception("Promoting %r failed", table)
            return make_outcome("failed", error=str(error))
        return make_outcome(
            "promoted", raw_rows=state.raw_rows, bronze_rows=state.bronze_rows
        )

    tables = {
        *ingest_report.tables,
        *(table for source in sources for table in source.tables),
    }
    return RefreshReport(
        parallel_map(spark, promote_table, sorted(tables)), ingest_report
    )
