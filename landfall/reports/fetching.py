"""Reports on source API behaviour, built from the request log and the HTTP attempt log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.paths import table_name_from_path
from landfall.functions.payloads import is_json
from landfall.functions.statuses import is_transient_failure, is_success, is_throttled
from landfall.operators.routing import resolve_run_date
from landfall.operators.sequences import track_changes

OUTAGE_SLOT = "10 minutes"
MIN_FAILURES_PER_SLOT = 2
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# A quantile's rank error is at most the sample count divided by this value.
QUANTILE_ACCURACY = 10_000


def summarize_fetch_health(responses: DataFrame) -> DataFrame:
    """Summarize requests, attempts, failures, volume and latency per table and run date."""
    body_bytes = F.sum(F.when(is_success(), F.octet_length("body")))
    metrics = {
        "attempts": F.count("*"),
        "transient_failures": F.count_if(is_transient_failure()),
        "throttled": F.count_if(is_throttled()),
        "permanent_failures": F.count_if(~is_success() & ~is_transient_failure()),
        "body_bytes": F.coalesce(body_bytes, F.lit(0)),
    }
    return (
        responses.groupBy(
            table_name_from_path().alias("table_name"), "run_date", "request_id"
        )
        .agg(
            F.bool_or(is_success()).alias("served"),
            F.sum("elapsed_ms").alias("elapsed_ms"),
            F.count("elapsed_ms").alias("timed"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .groupBy("table_name", "run_date")
        .agg(
            F.count("*").alias("requests"),
            F.count_if("served").alias("served_requests"),
            *(F.sum(name).alias(name) for name in metrics),
            F.try_divide(F.sum("elapsed_ms"), F.sum("timed")).alias("mean_elapsed_ms"),
        )
    )


def find_unfulfilled_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Find the paths and run dates that never received valid JSON, with a failure ``reason``.

    Each row also has the ``request_id``, ``base_url`` and ``requested_at`` of its latest request,
    so the result can be refetched directly. Responses are aggregated per request first, so the
    join is one-to-one and does not shuffle response bodies.
    """
    response_stats = responses.groupBy("request_id").agg(
        F.count("*").alias("attempts"),
        F.bool_or(is_success() & is_json(F.col("body"))).alias("served"),
        F.max("response_id").alias("response_id"),
        F.max_by("status", "response_id").alias("status"),
    )
    reason = (
        F.when(F.col("attempts") == 0, "unanswered")
        .when(is_transient_failure("last_status"), "transient")
        .when(is_success("last_status"), "malformed")
        .otherwise("permanent")
    )
    return (
        requests.join(response_stats, "request_id", "left")
        .fillna({"attempts": 0, "served": False})
        .groupBy("path", resolve_run_date().alias("dt"))
        .agg(
            F.count("*").alias("requests"),
            F.sum("attempts").alias("attempts"),
            F.max_by("status", "response_id").alias("last_status"),
            F.bool_or("served").alias("served"),
            F.max(F.struct("requested_at", "request_id", "base_url")).alias("latest"),
        )
        .filter(~F.col("served"))
        .withColumn("reason", reason)
        .select(
            "path", "dt", "requests", "attempts", "last_status", "reason", "latest.*"
        )
    )


def api_outages(
    responses: DataFrame,
    slot_duration: str = OUTAGE_SLOT,
    min_failures: int = MIN_FAILURES_PER_SLOT,
) -> DataFrame:
    """Find consecutive time slots in which most attempts, and at least ``min_failures``, failed.

    Only failing slots are sorted and broadcast; their count is bounded by time span, not traffic.
    """
    attempts = responses.withColumn(
        "slot", F.window("fetched_at", slot_duration)
    ).select(
        "slot.start", "slot.end", "request_id", is_transient_failure().alias("failed")
    )
    ordered_window = Window.orderBy("start")
    outage_slots = (
        attempts.groupBy("start", "end")
        .agg(F.count("*").alias("attempts"), F.count_if("failed").alias("failures"))
        .filter(
            (F.col("failures") >= min_failures)
            & (2 * F.col("failures") > F.col("attempts"))
        )
        .withColumn(
            "opens", ~F.col("start").eqNullSafe(F.lag("end").over(ordered_window))
        )
        .withColumn(
            "started_at",
            F.max(F.when(F.col("opens"), F.col("start"))).over(ordered_window),
        )
    )
    return (
        attempts.join(F.broadcast(outage_slots.select("start", "started_at")), "start")
        .groupBy("started_at")
        .agg(
            F.max("end").alias("ended_at"),
            F.count("*").alias("attempts"),
            F.count_if("failed").alias("failures"),
            F.count_distinct(F.when(F.col("failed"), F.col("request_id"))).alias(
                "requests_hit"
            ),
        )
    )


def unchanged_payloads(responses: DataFrame) -> DataFrame:
    """Label each path's bodies ``first``, ``unchanged`` or ``changed``, with the last change time.

    Bodies are compared by SHA-256 hash to avoid shuffling them.
    """
    fingerprints = responses.filter(is_success() & F.col("body").isNotNull()).select(
        "response_id",
        "path",
        "fetched_at",
        F.unhex(F.sha2("body", 256)).alias("fingerprint"),
    )
    verdict = (
        F.when(F.col("previous").isNull(), "first")
        .when(F.col("changed"), "changed")
        .otherwise("unchanged")
    )
    return track_changes(
        fingerprints, "path", ["fetched_at", "response_id"], "fingerprint"
    ).select(
        "response_id",
        "path",
        F.col("previous.response_id").alias("previous_response_id"),
        verdict.alias("verdict"),
        F.col("changed_at.fetched_at").alias("same_since"),
    )


def approx_fetch_quantiles(responses: DataFrame) -> DataFrame:
    """Estimate per-table quantiles of ``elapsed_ms`` and ``body_bytes`` for successful responses."""
    approx_percentiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = (
        approx_percentiles[index].cast("bigint").alias(name)
        for index, name in enumerate(QUANTILES)
    )
    return (
        responses.filter(is_success())
        .withColumns(
            {"table_name": table_name_from_path(), "body_bytes": F.octet_length("body")}
        )
        .unpivot("table_name", ["elapsed_ms", "body_bytes"], "measure", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("table_name", "measure")
        .agg(F.count("*").alias("samples"), *quantile_columns)
    )
