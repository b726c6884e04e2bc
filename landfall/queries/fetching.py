"""Queries on source API requests and responses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.routing import with_landing_keys
from landfall.queries.tables import read_responses, read_table
from landfall.reports import fetch_models, fetching
from landfall.sinks.versioned import overwrite_versioned_table
from landfall.sources import rest
from landfall.sources.transports import RecordedTransport
from landfall.storage import create_workspace

log = logging.getLogger(__name__)


def fetch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every request with retries, using the response log to simulate the server."""
    transport = RecordedTransport(read_table(spark, data_dir, "api_responses"))
    requests = read_table(spark, data_dir, "api_requests").select(
        "request_id", "base_url", "path"
    )
    return rest.fetch_responses(requests, transport).drop("base_url", "path")


def landing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target table and date partition of each request."""
    return with_landing_keys(read_table(spark, data_dir, "api_requests")).select(
        "request_id",
        "table_name",
        "landing_date",
        "year",
        "month",
        "day",
        "verdict",
        "location",
    )


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize requests, failures, volume and speed per table and run."""
    return fetching.summarize_fetch_health(read_table(spark, data_dir, "api_responses"))


def refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the requests that a rerun must still make, with the reason for each."""
    requests = read_table(spark, data_dir, "api_requests")
    unfulfilled = fetching.find_unfulfilled_requests(
        requests, read_responses(spark, data_dir)
    )
    return overwrite_versioned_table(
        unfulfilled, create_workspace(spark, "refetch")
    ).select("path", "dt", "requests", "attempts", "last_status", "reason")


def api_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the periods in which most calls to the source API failed."""
    return fetching.api_outages(read_table(spark, data_dir, "api_responses"))


def unchanged_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fetches whose payload is identical to that of the previous fetch."""
    return fetching.unchanged_payloads(read_table(spark, data_dir, "api_responses"))


def approx_fetch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of response time and payload size per table."""
    return fetching.approx_fetch_quantiles(read_table(spark, data_dir, "api_responses"))


def fetch_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model response time as a function of payload size for each table."""
    return fetch_models.fit_fetch_time_model(
        read_table(spark, data_dir, "api_responses")
    )


def fetch_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the failure model, write its holdout error, and score every attempt."""
    folder = create_workspace(spark, "failure-risk")
    attempts = fetch_models.label_attempts(read_table(spark, data_dir, "api_responses"))
    counts = fetch_models.count_failures(attempts)
    model = fetch_models.FailureRiskModel.fit(counts.filter("is_training")).save(
        f"{folder}/model"
    )
    metrics = overwrite_versioned_table(
        fetch_models.evaluate_risk_model(model, counts), f"{folder}/errors"
    )
    log.info(
        "Saved the model in %s; held out: %s",
        folder,
        metrics.filter("NOT is_training").first(),
    )
    return model.score(attempts, counts).select(
        "response_id", "is_training", "failed", "risk"
    )
