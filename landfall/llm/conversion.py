"""Convert legacy ARC archives to WARC, deduplicating identical payloads."""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.execution import written
from landfall.llm.arc import read_arc
from landfall.llm.archive_files import gzip_member, write_members
from landfall.llm.frames import join_group_totals
from landfall.llm.warc import PAYLOAD_LENGTH, format_record

# WARC profile URI for revisit records that refer to an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20<>\x7f]")


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
    compression_level: int = 1,
) -> DataFrame:
    """Convert the ARC records at ``source`` and append them to ``target`` as ``.warc.gz`` files.

    Version blocks become ``warcinfo`` records, HTTP responses become ``response`` records, and
    everything else becomes a ``resource``. Responses with at least ``min_revisit_bytes`` of payload
    are deduplicated by digest: the one with the lowest ``precedence`` is kept, and the rest become
    ``revisit`` records with only their HTTP headers. ``precedence`` is an expression over the
    columns of :func:`read_arc` and defaults to the date. Nulls sort last, and record ids break
    ties. Empty payloads get no special treatment.

    Returns the ``file``, ``offset`` and ``error`` of every parse error. A record with an incorrect
    length is converted as far as it was read and marked as truncated. With no input files, no files
    are written and the result is empty.
    """
    # Key ineligible records by their own id to avoid skew from null join keys.
    can_deduplicate = (
        (F.col("record_type") == "response")
        & (F.col("payload_bytes") >= min_revisit_bytes)
        & F.col("error").isNull()
    )
    dedup_key = (
        F.when(can_deduplicate, F.col("payload_digest"))
        .otherwise(F.col("record_id"))
        .alias("key")
    )
    rank = F.col("date") if precedence is None else precedence
    index = written(
        read_arc(spark, source, with_content=False).select(
            "file",
            "offset",
            "error",
            dedup_key,
            rank.alias("rank"),
            "record_id",
            "url",
            "date",
        )
    )
    original = F.min(
        F.struct(F.col("rank").isNull(), "rank", "record_id", "url", "date")
    )
    duplicate_groups = (
        index.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count("*").alias("n"), original.alias("original"))
        .filter(F.col("n") > 1)
    )

    def to_gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [
                gzip_member(_to_warc_record(row), compression_level)
                for row in batch.to_pylist()
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    records = (
        read_arc(spark, source)
        .filter(F.col("record_id").isNotNull())
        .select("*", dedup_key)
    )
    joined = join_group_totals(
        records, duplicate_groups, "key", "record_id", "left"
    ).drop("file", "key", "n")
    write_members(
        joined.mapInArrow(to_gzip_members, "member binary"), target, ".warc.gz"
    )
    return index.filter(F.col("error").isNotNull()).select("file", "offset", "error")


def escape_uri(url: str) -> str:
    """Percent-encode characters that are unsafe in a header line."""
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url)


def _to_warc_record(record: dict) -> bytes:
    block = record["content"]
    original = record["original"]
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": record["date"],
        "WARC-Truncated": "unspecified" if record["error"] else None,
        "Content-Type": record["content_type"],
    }
    if record["record_type"] == "warcinfo":
        return format_record(fields, block)
    fields |= {
        "WARC-Target-URI": escape_uri(record["url"]),
        "WARC-IP-Address": record["ip_address"],
        "WARC-Payload-Digest": f"sha1:{record['payload_digest']}",
    }
    if record["record_type"] == "response":
        fields["Content-Type"] = "application/http; msgtype=response"
    if original and original["record_id"] != record["record_id"]:
        block = block[: len(block) - record["payload_bytes"]]
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": escape_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            PAYLOAD_LENGTH: record["payload_bytes"],
        }
    return format_record(fields, block)
