"""Transports for fetching responses: a live HTTP client and a replay of recorded responses."""

from __future__ import annotations

import socket
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple, Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.errors import UnknownHostError
from landfall.functions.statuses import is_success

try:
    import requests as http_client
    import urllib3
except ImportError:
    http_client = urllib3 = None

USER_AGENT = "landfall/1.0"
CONNECT_TIMEOUT_SECONDS = 5
READ_TIMEOUT_SECONDS = 30


class TransportResponse(NamedTuple):
    """The response to one attempt. ``status`` is None after a connection failure or timeout."""

    status: int | None = None
    retry_after: int | None = None
    body: str | None = None


class Connection(Protocol):
    """A per-task connection to the source that sends one request at a time."""

    def get(self, request: Mapping[str, Any], attempt: int) -> TransportResponse:
        """Send ``request``, which holds the ``url`` and any columns added by the transport."""

    def wait(self, seconds: int) -> None: ...

    def close(self) -> None: ...


class Transport(Protocol):
    """A pluggable backend for fetching responses."""

    @property
    def chunk_size(self) -> int | None:
        """Number of requests to fetch before writing their responses; None for all at once."""

    def check(self, requests: DataFrame) -> None:
        """Run preflight checks and raise if no request can be sent."""

    def prepare(self, requests: DataFrame, max_attempts: int) -> DataFrame:
        """Partition the requests and add any columns that the connection needs."""

    def connector(self) -> Callable[[], Connection]:
        """Return a picklable factory that opens a connection inside a task."""


@dataclass(frozen=True)
class HttpTransport:
    """Sends HTTP GET requests from the executors, at most ``max_concurrent_calls`` at a time.

    Every request gets its full retry budget. With ``check_hosts``, a run first verifies that at
    least one request host resolves, so that a wrong address makes the whole run fail fast.
    """

    max_concurrent_calls: int = 8
    user_agent: str = USER_AGENT
    connect_timeout: float = CONNECT_TIMEOUT_SECONDS
    read_timeout: float = READ_TIMEOUT_SECONDS
    requests_per_task: int = 500
    """Approximate number of requests that are resent if an executor is lost."""
    check_hosts: bool = False
    new_session: Callable[[], Any] | None = None

    @property
    def chunk_size(self) -> int:
        return self.max_concurrent_calls * self.requests_per_task

    def check(self, requests: DataFrame) -> None:
        if not self.check_hosts:
            return
        hosts = requests.select(F.try_parse_url("base_url", F.lit("HOST")))
        last_error = None
        for (host,) in hosts.dropna().distinct().toLocalIterator():
            try:
                socket.getaddrinfo(host, None)
                return
            except (OSError, UnicodeError) as error:
                last_error = f"{host}: {error}"
        if last_error:
            raise UnknownHostError(
                f"No request was sent, as no host resolves ({last_error})"
            )

    def prepare(self, requests: DataFrame, max_attempts: int) -> DataFrame:
        return requests.repartition(self.max_concurrent_calls, "request_id")

    def connector(self) -> Callable[[], Connection]:
        if http_client is None:
            raise ImportError("Fetching over HTTP needs the 'requests' package")
        return partial(_HttpConnection, self)


class _HttpConnection:
    def __init__(self, settings: HttpTransport) -> None:
        self._settings = settings
        self._session = (settings.new_session or http_client.Session)()
        self._session.headers["User-Agent"] = settings.user_agent

    def get(self, request: Mapping[str, Any], attempt: int) -> TransportResponse:
        timeouts = (self._settings.connect_timeout, self._settings.read_timeout)
        try:
            response = self._session.get(request["url"], timeout=timeouts)
        except http_client.RequestException:
            return TransportResponse()
        if "charset" not in response.headers.get("Content-Type", "").lower():
            response.encoding = "utf-8"
        retry_after = _parse_retry_after(response.headers.get("Retry-After"))
        return TransportResponse(
            response.status_code, retry_after, response.text.removeprefix("\ufeff")
        )

    def wait(self, seconds: int) -> None:
        time.sleep(seconds)

    def close(self) -> None:
        self._session.close()


def _parse_retry_after(retry_after: str | None) -> int | None:
    """Parse a ``Retry-After`` header, given as seconds or an HTTP date, into seconds."""
    try:
        return int(urllib3.Retry().parse_retry_after(retry_after or ""))
    except urllib3.exceptions.InvalidHeader:
        return None


@dataclass(frozen=True)
class RecordedTransport:
    """Replays a response log, mapping each request's rows to attempts in ``response_id`` order.

    Any further attempts get an empty response. Retry delays are reported without sleeping.
    """

    responses: DataFrame
    chunk_size = None

    def check(self, requests: DataFrame) -> None:
        """Do nothing: replaying a log needs no connectivity check."""

    def prepare(self, requests: DataFrame, max_attempts: int) -> DataFrame:
        attempt = F.row_number().over(
            Window.partitionBy("request_id").orderBy("response_id")
        )
        attempt_columns = (
            F.max(F.when(F.col("attempt") == attempt_no, F.col(field))).alias(
                f"{field}_{attempt_no}"
            )
            for attempt_no in range(1, max_attempts + 1)
            for field in TransportResponse._fields
        )
        min_id, max_id = requests.agg(F.min("request_id"), F.max("request_id")).first()
        pivoted_responses = (
            # Filter by id range so that replaying one run skips most of a large log.
            self.responses.filter(
                F.col("request_id").between(F.lit(min_id), F.lit(max_id))
            )
            .withColumn("body", F.when(is_success(), F.col("body")))
            # Spark also applies this limit map-side, which mitigates skew from a hot request_id.
            .withColumn("attempt", attempt)
            .filter(F.col("attempt") <= max_attempts)
            .groupBy("request_id")
            .agg(*attempt_columns)
        )
        return requests.join(pivoted_responses.hint("merge"), "request_id", "left")

    def connector(self) -> Callable[[], Connection]:
        return _ReplayConnection


class _ReplayConnection:
    def get(self, request: Mapping[str, Any], attempt: int) -> TransportResponse:
        return TransportResponse(
            *(request[f"{field}_{attempt}"] for field in TransportResponse._fields)
        )

    def wait(self, seconds: int) -> None:
        pass

    def close(self) -> None:
        pass
