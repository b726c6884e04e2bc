"""Streaming monitors for the source's payload fields, fetch errors and overdue requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from landfall.execution import repartition_small_scan
from landfall.functions.paths import table_name_from_path
from landfall.functions.statuses import is_transient_failure, is_success, is_throttled
from landfall.operators.joins import salted_left_join
from landfall.reports.fields import explode_payload_fields
from landfall.sinks.versioned import MergedTable
from landfall.sources.payloads import get_successful_payloads
from landfall.streaming.runner import each_batch

RESPONSE_DEADLINE = timedelta(minutes=10)

_REQUEST_COLUMNS = ("request_id", "path", "requested_at")
_RESPONSE_COLUMNS = ("response_id", "fetched_at")


class FieldRegistry(MergedTable):
    """Every field observed per table, with its first and last seen times and response count."""

    def follow(self, responses: DataFrame) -> DataStreamWriter:
        def register_fields(payloads: DataFrame, batch_id: int) -> None:
            observed_fields = explode_payload_fields(
                repartition_small_scan(payloads, "response_id")
            ).select(
                "table_name",
                "field_path",
                F.col("fetched_at").alias("first_seen"),
                F.col("fetched_at").alias("last_seen"),
                F.lit(1).cast("bigint").alias("responses"),
            )
            self.merge(observed_fields, batch_id)

        required_columns = ("response_id", "table_name", "fetched_at", "body")
        return each_batch(
            get_successful_payloads(responses).select(*required_columns),
            self.folder,
            register_fields,
        )

    def combine(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("table_name", "field_path").agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("responses").alias("responses"),
        )


class HourlyFetchErrors(MergedTable):
    """Attempts, transient failures, throttling and maximum latency per table and UTC hour."""

    def follow(self, responses: DataFrame) -> DataStreamWriter:
        attempts = responses.select(
            table_name_from_path().alias("table_name"),
            F.window("fetched_at", "1 hour")["start"].alias("hour_start"),
            F.lit(1).cast("bigint").alias("attempts"),
            is_transient_failure().cast("bigint").alias("transient_failures"),
            is_throttled().cast("bigint").alias("throttled"),
            F.col("elapsed_ms").alias("max_elapsed_ms"),
        )
        return each_batch(attempts, self.folder, self.merge)

    def combine(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("table_name", "hour_start").agg(
            *(
                F.sum(name).alias(name)
                for name in ("attempts", "transient_failures", "throttled")
            ),
            F.max("max_elapsed_ms").alias("max_elapsed_ms"),
        )


class RequestStatusTable(MergedTable):
    """Requests joined to the responses that started within the deadline, in any arrival order.

    A request's row counts its on-time ``attempts``, and ``served`` is true if any succeeded. An
    unmatched response is buffered as a separate row until its request arrives.
    """

    def __init__(
        self, spark: SparkSession, folder: str, deadline: timedelta = RESPONSE_DEADLINE
    ) -> None:
        super().__init__(spark, folder)
        self._deadline = deadline

    def follow(self, requests: DataFrame, responses: DataFrame) -> DataStreamWriter:
        request_events = requests.select(
            "request_id",
            "path",
            "requested_at",
            F.lit(0).cast("bigint").alias("attempts"),
            F.lit(False).alias("served"),
        )
        response_events = responses.select(
            "request_id",
            *_RESPONSE_COLUMNS,
            F.lit(1).alias("attempts"),
            is_success().alias("served"),
        )
        events = request_events.unionByName(response_events, allowMissingColumns=True)
        return each_batch(events, self.folder, self.merge)

    def overdue(self) -> DataFrame:
        """Return requests that so far have no successful response within the deadline."""
        overdue_requests = self.read().filter(
            F.col("requested_at").isNotNull() & ~F.col("served")
        )
        return overdue_requests.select(*_REQUEST_COLUMNS, "attempts")

    def combine(self, rows: DataFrame) -> DataFrame:
        requested_at = F.col("requested_at")
        is_on_time = F.col("fetched_at").between(
            requested_at, requested_at + F.lit(self._deadline)
        )
        requests = rows.filter(requested_at.isNotNull())
        responses = rows.filter(requested_at.isNull()).drop("path", "requested_at")
        on_time_or_unmatched = (
            salted_left_join(
                responses,
                requests.select(*_REQUEST_COLUMNS),
                "request_id",
                "response_id",
            )
            .filter(requested_at.isNull() | is_on_time)
            .withColumns(
                {
                    name: F.when(requested_at.isNull(), F.col(name))
                    for name in _RESPONSE_COLUMNS
                }
            )
        )
        return (
            requests.unionByName(on_time_or_unmatched)
            .groupBy(*_REQUEST_COLUMNS, *_RESPONSE_COLUMNS)
            .agg(
                F.sum("attempts").alias("attempts"), F.bool_or("served").alias("served")
            )
        )
