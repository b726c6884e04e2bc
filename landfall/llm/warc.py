"""Serialize WARC records (ISO 28500) and read WARC files."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from landfall.llm.archive_files import RecordStream, read_archives, sha1_base32

# Extension field: the size of the payload omitted from a revisit record.
PAYLOAD_LENGTH = "Payload-Length"

_END_OF_HTTP_HEADERS = re.compile(rb"\n\r?\n")
_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "ip_address": "warc-ip-address",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "refers_to_url": "warc-refers-to-target-uri",
    "truncated": "warc-truncated",
}
_SCHEMA = pa.schema(
    dict.fromkeys(["file", "error", *_COLUMNS, "payload_digest"], pa.string())
    | {"offset": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
)


def find_payload_offset(http_message: bytes) -> int:
    """Return the offset of the HTTP body, or the message length if the headers are unterminated."""
    terminator = _END_OF_HTTP_HEADERS.search(http_message)
    return terminator.end() if terminator else len(http_message)


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and adding the block's digest and length."""
    fields = {**fields, "WARC-Block-Digest": f"sha1:{sha1_base32(block)}"}
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([header.encode(), block, b"\r\n\r\n"])


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path``, with one row per record.

    ``payload`` is the block without any HTTP headers. ``payload_bytes`` and ``payload_digest``
    (base32 SHA-1) are computed from it; revisit records have no payload and use their declared
    values. ``error`` reports a length or SHA-1 digest mismatch. Each malformed section yields one
    row with only ``file``, ``offset`` and ``error``, and parsing resumes at the next record.
    """
    schema = (
        _SCHEMA if with_payload else _SCHEMA.remove(_SCHEMA.get_field_index("payload"))
    )
    return read_archives(spark, path, lambda stream, _: parse_warc(stream), schema)


def parse_warc(stream: RecordStream) -> Iterator[dict]:
    is_resyncing = False
    while line := stream.line():
        offset = stream.offset - len(line)
        if line.isspace():
            continue
        fields = _fields(stream) if line.startswith(b"WARC/") else {}
        if fields.get("content-length", "").isdecimal():
            is_resyncing = False
            yield _parse_record(fields, stream.block(int(fields["content-length"]))) | {
                "offset": offset
            }
        elif not is_resyncing:
            is_resyncing = True
            yield {"offset": offset, "error": "not a record header"}


def _fields(stream: RecordStream) -> dict[str, str]:
    fields, name = {"": ""}, ""
    while (line := stream.line()).strip():
        if line[:1].isspace():
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            key, _, value = line.partition(b":")
            name = key.decode(errors="replace").lower()
            fields[name] = value.strip().decode(errors="replace")
    return fields


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    row = {
        column: fields[name].strip("<>")
        for column, name in _COLUMNS.items()
        if name in fields
    }
    digests = {"warc-block-digest": sha1_base32(block)}
    if row.get("record_type") == "revisit":
        length = fields.get(PAYLOAD_LENGTH.lower(), "")
        row["payload_bytes"] = int(length) if length.isdecimal() else None
        row["payload_digest"] = (
            fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
    else:
        is_http = row.get("content_type", "").startswith("application/http")
        row["payload"] = block[find_payload_offset(block) :] if is_http else block
        row["payload_bytes"] = len(row["payload"])
        row["payload_digest"] = digests["warc-payload-digest"] = sha1_base32(
            row["payload"]
        )

    for name, digest in digests.items():
        if (
            fields.get(name, "").startswith("sha1:")
            and fields[name][5:].upper() != digest
        ):
            row["error"] = f"{name} does not match"
    if len(block) < int(fields["content-length"]):
        row["error"] = f"{fields['content-length']} bytes declared, {len(block)} found"
    return row
