"""Reader for ARC versions 1 and 2, the web archive format that preceded WARC."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from landfall.llm.archive_files import RecordStream, read_archives, sha1_base32
from landfall.llm.warc import find_payload_offset

# Header line patterns by ARC version. Old crawlers left spaces in URLs and content types, so the
# patterns anchor on the date field instead of splitting on whitespace.
_FIELDS = r"(?P<url>.*?) (?P<ip_address>\S+) (?P<date>\d{12,17}) (?P<content_type>.*)"
_ADDED_FIELDS = r"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+"
_HEADER_LINES = {
    2: re.compile(rf"{_FIELDS} {_ADDED_FIELDS} (?P<length>\d{{1,18}})\r?\n", re.ASCII),
    1: re.compile(rf"{_FIELDS} (?P<length>\d{{1,18}})\r?\n", re.ASCII),
}
_VERSION_BLOCK = "filedesc:"

_STRING_FIELDS = (
    "file",
    "error",
    "url",
    "ip_address",
    "date",
    "content_type",
    "status",
    "checksum",
)
_SCHEMA = pa.schema(
    dict.fromkeys(
        [*_STRING_FIELDS, "location", "record_id", "record_type", "payload_digest"],
        pa.string(),
    )
    | dict.fromkeys(["offset", "version", "payload_bytes"], pa.int64())
    | {"content": pa.binary()}
)


def read_arc(spark: SparkSession, path: str, with_content: bool = True) -> DataFrame:
    """Read the plain or gzipped ARC files at ``path`` into a DataFrame with one row per record.

    Each row has ``file``, ``offset`` (in the decompressed file), ``version``, the header fields
    (``-`` becomes null) and ``content``. It also has the derived fields needed for WARC: a
    deterministic ``record_id``, ``date`` in ISO format, ``record_type``, ``payload_bytes`` and
    ``payload_digest``.

    Corrupt data is reported in ``error`` instead of raising. An unparseable byte range produces one
    row with only ``file``, ``offset`` and ``error``, and parsing resumes at the next header line.
    A record that is shorter or longer than declared also has an ``error``, and keeps the bytes read.
    """
    schema = (
        _SCHEMA if with_content else _SCHEMA.remove(_SCHEMA.get_field_index("content"))
    )
    return read_archives(spark, path, parse_arc, schema)


def parse_arc(stream: RecordStream, file: str) -> Iterator[dict]:
    """Yield the records of an ARC file. Each version block sets the header format until the next."""
    version, resyncing = None, False
    while line := stream.line():
        offset = stream.offset - len(line)
        if line.isspace():
            continue
        header = _parse_header(line, version)
        if header is None:
            if not resyncing:
                yield {"offset": offset, "error": "not a header line"}
            resyncing = True
            continue
        resyncing = False
        length = int(header.pop("length"))
        content = stream.block(length)
        if len(content) < length:
            header["error"] = f"{length} bytes declared, {len(content)} found"
        elif stream.line().strip():
            header["error"], resyncing = f"more than the {length} bytes declared", True
        if header["url"].startswith(_VERSION_BLOCK):
            version = header["version"] = {b"1 ": 1, b"2 ": 2}.get(
                content[:2], header["version"]
            )
        yield header | _derive_warc_fields(
            header, content, f"{file.rpartition('/')[2]} {offset}"
        ) | {
            "offset": offset,
            "content": content,
        }


def _parse_header(line: bytes, version: int | None) -> dict | None:
    try:
        text = line.decode()
    except UnicodeDecodeError:
        text = line.decode("latin-1")
    for candidate in (
        _HEADER_LINES if not version or text.startswith(_VERSION_BLOCK) else [version]
    ):
        if match := _HEADER_LINES[candidate].fullmatch(text):
            digits = match["date"].ljust(14, "0")
            try:
                date = datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}")
            except ValueError:
                return None
            fields = {
                name: value for name, value in match.groupdict().items() if value != "-"
            }
            fields |= {"url": match["url"], "date": f"{date.isoformat()}Z"}
            return fields | {"version": candidate}
    return None


def _derive_warc_fields(header: dict, content: bytes, record_location: str) -> dict:
    if header["url"].startswith(_VERSION_BLOCK):
        record_type, payload_offset = "warcinfo", 0
    elif content.startswith(b"HTTP/"):
        record_type = "response"
        payload_offset = find_payload_offset(content)
    else:
        record_type, payload_offset = "resource", 0
    digest = sha1_base32(memoryview(content)[payload_offset:])
    record_key = f"{record_location} {header['url']} {header['date']} {digest}"
    return {
        "record_id": uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn,
        "record_type": record_type,
        "payload_bytes": len(content) - payload_offset,
        "payload_digest": digest,
    }
