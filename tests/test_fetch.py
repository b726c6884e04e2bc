"""Tests for HTTP fetching on executors: retries, backoff, concurrency limits and strict mode."""

import json
import socket
import time

import pytest
import requests
from pyspark.errors import PythonException

from landfall import ApiSource, UnknownHostError, fetch_responses
from landfall.session import create_small_df
from landfall.sources.rest import fetch_and_store
from landfall.storage import Storage
from tests.fake_service import BASE_URL, make_logging_reply, make_scripted_transport
from tests.helpers import DAY, sort_rows, inject_failures, rows

ZERO_RETRY_DELAYS = (0, 0, 0)


def create_requests_df(spark, paths):
    request_rows = [(i, f"{BASE_URL}//", f"/{path}") for i, path in enumerate(paths)]
    return create_small_df(
        spark, request_rows, "request_id bigint, base_url string, path string"
    )


def test_only_transient_failures_are_retried(spark):
    script = {
        "fine": [(200, "região")],
        "busy": [(503, ""), (429, ""), (200, "third")],
        "cut": [requests.ConnectionError(), requests.ReadTimeout(), (200, "third")],
        "down": [(500, "")] * 4,
        "gone": [(404, "missing")],
        "unimplemented": [(502, ""), (501, "")],
    }
    responses = fetch_responses(
        create_requests_df(spark, script),
        make_scripted_transport(script),
        ZERO_RETRY_DELAYS,
    )
    assert rows(
        responses.select("path", "attempts", "status", "outcome", "body")
    ) == sort_rows(
        ("/fine", 1, 200, "ok", "região"),
        ("/busy", 3, 200, "ok", "third"),
        ("/cut", 3, 200, "ok", "third"),
        ("/down", 4, 500, "exhausted", None),
        ("/gone", 1, 404, "http_error", None),
        ("/unimplemented", 2, 501, "http_error", None),
    )


def test_respects_retry_after_header(spark):
    script = {
        "a": [
            (429, "", {"Retry-After": "2"}),
            (503, "", {"Retry-After": "soon"}),
            (200, ""),
        ]
    }
    start_time = time.monotonic()
    responses = fetch_responses(
        create_requests_df(spark, script), make_scripted_transport(script)
    )
    assert rows(responses.select("wait_seconds")) == [(2 + 1,)]
    assert time.monotonic() - start_time >= 3


def test_requests_set_user_agent_and_timeouts(spark):
    def echo(request, timeout):
        return 200, json.dumps(
            [request.method, request.headers["User-Agent"], *timeout]
        )

    responses = fetch_responses(
        create_requests_df(spark, "a"), make_scripted_transport({"a": [echo]})
    )
    assert json.loads(responses.collect()[0].body) == ["GET", "landfall/1.0", 5, 30]


def test_concurrent_calls_are_limited(spark):
    def reply_with_timestamps(request, timeout):
        start_time = time.time()
        time.sleep(0.05)
        return 200, json.dumps([start_time, time.time()])

    script = {str(i): [reply_with_timestamps] for i in range(24)}
    transport = make_scripted_transport(script, max_concurrent_calls=2)
    responses = fetch_responses(create_requests_df(spark, script), transport)
    intervals = [json.loads(row.body) for row in responses.collect()]
    assert len(intervals) == len(script)
    assert (
        max(sum(start <= ts < end for start, end in intervals) for ts, _ in intervals)
        <= 2
    )


def test_strict_mode_raises_on_failed_request(spark):
    script = {"a": [(200, "")], "b": [(404, "")]}
    with pytest.raises(PythonException, match="v1/b ended as http_error, status 404"):
        fetch_responses(
            create_requests_df(spark, script),
            make_scripted_transport(script),
            strict=True,
        ).collect()


def test_timeouts_do_not_block_subsequent_requests(spark):
    script = {"slow": [requests.Timeout()] * 4} | dict.fromkeys("abc", [(200, "")])
    transport = make_scripted_transport(script, max_concurrent_calls=1)
    responses = fetch_responses(
        create_requests_df(spark, script).coalesce(1), transport, ZERO_RETRY_DELAYS
    )
    outcomes = [(row.attempts, row.outcome) for row in responses.collect()]
    assert outcomes == [(4, "exhausted"), (1, "ok"), (1, "ok"), (1, "ok")]


def test_unresolvable_host_fails_before_any_request(spark, monkeypatch):
    original_getaddrinfo = socket.getaddrinfo

    def fake_getaddrinfo(host, *args):
        if host.endswith(".test"):
            raise socket.gaierror("unknown")
        return original_getaddrinfo(host, *args)

    monkeypatch.setattr(socket, "getaddrinfo", fake_getaddrinfo)
    source = ApiSource(
        create_requests_df(spark, "a"),
        transport=make_scripted_transport({}, check_hosts=True),
    )
    with pytest.raises(UnknownHostError, match="api.example.test"):
        source.payloads(spark, DAY)


def test_interrupted_fetch_resumes_after_last_stored_chunk(
    spark, tmp_path, monkeypatch
):
    call_log = tmp_path / "calls"
    script = dict.fromkeys("abcdefgh", [make_logging_reply(call_log, "{}")])
    transport = make_scripted_transport(
        script, max_concurrent_calls=1, requests_per_task=4
    )
    fetch_args = create_requests_df(spark, script), transport, str(tmp_path)
    # Storage.exists is called for the requests first, then for each of the two chunks.
    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated"):
        patch.setattr(Storage, "exists", inject_failures(Storage.exists, {3, 4, 5}))
        fetch_and_store(*fetch_args)
    assert 0 < len(call_log.read_text().split()) < len(script)

    stored_df = fetch_and_store(*fetch_args)
    assert len(call_log.read_text().split()) == stored_df.count() == len(script)
    assert 2 * stored_df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
