"""Payload sources. Each returns a DataFrame with the schema that ingestion expects.

The columns are ``table_name``, ``run_date``, ``origin`` (a URL, file or logged response, recorded
in the quarantine), ``failure`` (the failure reason, or null on success) and ``body``.

A leading byte-order mark (BOM) in a file or HTTP response is part of the encoding and is stripped
during decoding. A BOM that remains in a body is not valid JSON and makes the body malformed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.paths import table_name_from_path
from landfall.functions.statuses import is_success
from landfall.session import create_small_df
from landfall.sources.rest import fetch_and_store
from landfall.sources.transports import HttpTransport, Transport
from landfall.storage import create_workspace

PAYLOAD_COLUMNS = ("table_name", "run_date", "origin", "failure", "body")


def responses_to_payloads(responses: DataFrame) -> DataFrame:
    """Convert each response log row to a payload, keeping the original columns."""
    return responses.withColumns(
        {
            "table_name": table_name_from_path(),
            "origin": F.concat(
                F.lit("response "), "response_id", F.lit(" to "), "path"
            ),
            "failure": F.when(~is_success(), "http_error"),
        }
    )


def get_successful_payloads(responses: DataFrame, *tables: str) -> DataFrame:
    """Return successful responses as payloads, filtered to ``tables`` if any are given."""
    successful_df = responses_to_payloads(responses.filter(is_success()))
    return (
        successful_df.filter(F.col("table_name").isin(*tables))
        if tables
        else successful_df
    )


def read_json_documents(
    spark: SparkSession,
    location: str,
    table: str,
    run_date: date | None = None,
    one_per_line: bool = False,
) -> DataFrame:
    """Read the JSON documents under ``location``, either one per file or one per line (JSON Lines).

    Without a ``run_date``, files must be in ``run_date=YYYY-MM-DD`` partitions. Only JSON Lines
    files can be split across tasks, so use that format for large extracts. Spark skips empty files
    and files whose names start with a dot or an underscore. The origin of a line is its file path
    and the MD5 hash of its text.
    """
    raw_df = spark.read.text(
        location, wholetext=not one_per_line, recursiveFileLookup=run_date is not None
    )
    run_date_expr = (
        raw_df["run_date"] if "run_date" in raw_df.columns else F.lit(run_date)
    )
    origin = F.col("_metadata.file_path")
    body = F.col("value")
    if one_per_line:
        origin = F.concat(origin, F.lit("#md5="), F.md5(body))
    else:
        body = F.when(body.startswith("\ufeff"), F.substr(body, F.lit(2))).otherwise(
            body
        )
    return raw_df.select(
        F.lit(table).alias("table_name"),
        run_date_expr.try_cast("date").alias("run_date"),
        origin.alias("origin"),
        F.lit(None).cast("string").alias("failure"),
        body.alias("body"),
    )


class PayloadSource(Protocol):
    """Interface for sources that supply a refresh with the payloads for a run date."""

    @property
    def tables(self) -> Sequence[str]:
        """The tables to report on, even if they receive no payloads."""

    def payloads(self, spark: SparkSession, run_date: date) -> DataFrame: ...


@dataclass(frozen=True)
class ApiSource:
    """Payload source that fetches a DataFrame of requests, optionally filtered to ``tables``.

    Responses are persisted before they are read. Set ``folder`` to make an interrupted run
    resumable; otherwise they are written to a new shared folder.
    """

    requests: DataFrame
    tables: Sequence[str] = ()
    transport: Transport = field(default_factory=HttpTransport)
    strict: bool = False
    folder: str | None = None

    @classmethod
    def of_paths(
        cls,
        spark: SparkSession,
        base_url: str,
        paths: Sequence[str] | Mapping[str, str],
        **options,
    ) -> ApiSource:
        """Create a source for a few paths under one base URL. A mapping also sets table names."""
        table_names = paths if isinstance(paths, Mapping) else {}
        rows = [
            (index, base_url, path, table_names.get(path))
            for index, path in enumerate(paths)
        ]
        schema = "request_id bigint, base_url string, path string, table_name string"
        return cls(create_small_df(spark, rows, schema), **options)

    def payloads(self, spark: SparkSession, run_date: date) -> DataFrame:
        override_columns = (
            ["table_name"] if "table_name" in self.requests.columns else []
        )
        requests = self.requests.select(
            "request_id",
            "base_url",
            "path",
            F.coalesce(*override_columns, table_name_from_path()).alias("table_name"),
        )
        if self.tables:
            requests = requests.filter(F.col("table_name").isin(*self.tables))
        origin = F.format_string(
            "GET %s: status %s on attempt %s", "url", "status", "attempts"
        )
        folder = (
            f"{self.folder}/{run_date}"
            if self.folder
            else create_workspace(spark, "responses")
        )
        return fetch_and_store(requests, self.transport, folder, self.strict).select(
            "table_name",
            F.lit(run_date).alias("run_date"),
            origin.alias("origin"),
            F.nullif("outcome", F.lit("ok")).alias("failure"),
            "body",
        )


@dataclass(frozen=True)
class FileSource:
    """Payload source that reads a folder of JSON documents for one table."""

    table: str
    location: str
    one_per_line: bool = False

    @property
    def tables(self) -> Sequence[str]:
        return (self.table,)

    def payloads(self, spark: SparkSession, run_date: date) -> DataFrame:
        return read_json_documents(
            spark, self.location, self.table, run_date, self.one_per_line
        )


@dataclass(frozen=True)
class LogSource:
    """Payload source that reads a run date's successful responses from an existing log."""

    responses: DataFrame
    tables: Sequence[str] = ()

    def payloads(self, spark: SparkSession, run_date: date) -> DataFrame:
        daily_responses = self.responses.filter(F.col("run_date") == run_date)
        return get_successful_payloads(daily_responses, *self.tables)
