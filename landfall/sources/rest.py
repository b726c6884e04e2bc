"""Fetch a DataFrame of REST requests on the executors, with retries."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from functools import partial
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from landfall.execution import repartition_small_scan, with_retries
from landfall.functions.paths import join_url
from landfall.functions.statuses import FIRST_ERROR_STATUS, TRANSIENT_STATUSES
from landfall.sources.transports import (
    Connection,
    HttpTransport,
    TransportResponse,
    Transport,
)
from landfall.storage import Storage

# Seconds to wait before each retry, unless the response specifies a Retry-After delay.
BACKOFF_SECONDS = (0, 1, 2)
_CHUNK_RETRIES = 2

# Response bodies can be large, so each task yields them to Spark in small batches.
_RESPONSES_PER_BATCH = 256
_CHARACTERS_PER_BATCH = 1024 * 1024
_RESULT_SCHEMA = pa.schema(
    {
        "attempts": pa.int32(),
        "status": pa.int32(),
        "outcome": pa.string(),
        "wait_seconds": pa.int64(),
        "body": pa.string(),
    }
)


def fetch_responses(
    requests: DataFrame,
    transport: Transport | None = None,
    backoff_seconds: Sequence[int] = BACKOFF_SECONDS,
    strict: bool = False,
) -> DataFrame:
    """GET every request (``request_id``, ``base_url``, ``path``), retrying transient failures.

    Adds ``url``, ``attempts``, the final ``status``, ``outcome`` (``ok``, ``http_error`` or
    ``exhausted``), the total ``wait_seconds`` and, on success, ``body``. With ``strict``, any
    outcome other than ``ok`` fails the job. Every action on the result resends the requests; use
    :func:`fetch_and_store` to avoid this.
    """
    transport = transport or HttpTransport()
    url = join_url(F.col("base_url"), F.col("path"))
    requests_with_url = requests.drop(*_RESULT_SCHEMA.names).withColumn("url", url)
    fetch = partial(_fetch_one, backoff_seconds=tuple(backoff_seconds), strict=strict)
    return transport.prepare(requests_with_url, len(backoff_seconds) + 1).mapInArrow(
        partial(
            _fetch_partition, transport.connector(), fetch, requests_with_url.columns
        ),
        StructType([*requests_with_url.schema, *from_arrow_schema(_RESULT_SCHEMA)]),
    )


def fetch_and_store(
    requests: DataFrame, transport: Transport, folder: str, strict: bool = False
) -> DataFrame:
    """Checkpoint :func:`fetch_responses` output to ``folder`` in chunks, and read it back.

    Downstream retries read the checkpoint on all available cores without resending requests. A
    failed task refetches only its part of one chunk. After an interruption, calling again with the
    same requests and folder skips the completed chunks.
    """
    spark = requests.sparkSession
    storage = Storage(requests.sparkSession)
    transport.check(requests)

    def checkpoint(name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        if not storage.exists(f"{folder}/{name}"):
            staging_folder = storage.new_folder(folder, "pending").path
            df.write.mode("append").partitionBy(*partition_by).parquet(staging_folder)
            storage.move(staging_folder, f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    chunks = [requests]
    if (
        transport.chunk_size
        and (num_chunks := math.ceil(requests.count() / transport.chunk_size)) > 1
    ):
        chunked_df = requests.withColumn(
            "chunk", F.pmod(F.xxhash64("request_id"), F.lit(num_chunks))
        )
        chunked_df = checkpoint("requests", chunked_df.repartition("chunk"), "chunk")
        chunks = (
            chunked_df.where(F.col("chunk") == chunk_id).drop("chunk")
            for chunk_id in range(num_chunks)
        )
    for chunk_id, chunk in enumerate(chunks):
        responses = fetch_responses(chunk, transport, strict=strict)
        with_retries(
            partial(checkpoint, f"replies/{chunk_id}", responses),
            0 if strict else _CHUNK_RETRIES,
        )
    reader = spark.read.schema(responses.schema).option("recursiveFileLookup", True)
    return repartition_small_scan(reader.parquet(f"{folder}/replies"), "request_id")


def _fetch_partition(
    connect: Callable[[], Connection],
    fetch: Callable[[Connection, Mapping[str, Any]], dict],
    kept_columns: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    passthrough_columns = [name for name in kept_columns if name != "url"]
    with closing(connect()) as connection:
        for batch in batches:
            requests, passthrough_batch, offset = (
                batch.drop_columns(passthrough_columns),
                batch.select(kept_columns),
                0,
            )
            results = (
                fetch(connection, request.as_py())
                for request in requests.to_struct_array()
            )
            while offset < batch.num_rows:
                responses = _next_response_batch(results)
                columns = [
                    *passthrough_batch.slice(offset, responses.num_rows).columns,
                    *responses.columns,
                ]
                offset += responses.num_rows
                yield pa.record_batch(columns, [*kept_columns, *_RESULT_SCHEMA.names])


def _next_response_batch(results: Iterator[dict]) -> pa.RecordBatch:
    buffer, total_chars = [], 0
    for result in islice(results, _RESPONSES_PER_BATCH):
        buffer.append(result)
        total_chars += len(result["body"] or "")
        if total_chars >= _CHARACTERS_PER_BATCH:
            break
    return pa.RecordBatch.from_pylist(buffer, _RESULT_SCHEMA)


def _fetch_one(
    connection: Connection,
    request: Mapping[str, Any],
    backoff_seconds: Sequence[int],
    strict: bool,
) -> dict:
    response, delays = connection.get(request, 1), []
    while _is_transient(response) and len(delays) < len(backoff_seconds):
        delays.append(max(response.retry_after or 0, 0) or backoff_seconds[len(delays)])
        connection.wait(delays[-1])
        response = connection.get(request, len(delays) + 1)

    outcome = _classify_outcome(response)
    if strict and outcome != "ok":
        raise ConnectionError(
            f"GET {request['url']} ended as {outcome}, status {response.status}"
        )
    return {
        "attempts": len(delays) + 1,
        "status": response.status,
        "outcome": outcome,
        "wait_seconds": sum(delays),
        "body": response.body if outcome == "ok" else None,
    }


def _is_transient(response: TransportResponse) -> bool:
    return response.status is None or response.status in TRANSIENT_STATUSES


def _classify_outcome(last_response: TransportResponse) -> str:
    if _is_transient(last_response):
        return "exhausted"
    return "ok" if last_response.status < FIRST_ERROR_STATUS else "http_error"
