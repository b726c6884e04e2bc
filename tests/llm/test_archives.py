"""Test ARC-to-WARC conversion on synthetic captures, some deliberately corrupted."""

import base64
import gzip
import hashlib
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from landfall.llm import archive_files
from landfall.llm.arc import parse_arc, read_arc
from landfall.llm.archive_files import RecordStream
from landfall.llm.conversion import convert_arc_to_warc
from landfall.llm.warc import format_record, parse_warc, read_warc
from tests.helpers import sort_rows, rows

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# This payload mimics both ARC and WARC record framing and is not valid UTF-8.
EDGE_CASE_PAYLOAD = b"\nhttp://x.test/ 192.0.2.1 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n\xff\x00"


def record(version, url, content, year=2001, content_type="text/html"):
    v2_fields = " 200 - - 0 old.arc" if version == 2 else ""
    header = (
        f"{url} 192.0.2.7 {year}0203040506 {content_type}{v2_fields} {len(content)}\n"
    )
    return header.encode() + content + b"\n"


def build_archive(version, *captures):
    file_header = record(
        version, "filedesc://old.arc", b"%d 0 test\nURL and so on\n" % version
    )
    return file_header + b"".join(record(version, *capture) for capture in captures)


def make_record_stream(data):
    return RecordStream(pa.py_buffer(data))


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("plan", [None, "no_broadcasts"])
def test_arc_v1_and_v2_records_round_trip(spark, tmp_path, request, plan):
    if plan:
        request.getfixturevalue(plan)
    large_payload = bytes(range(256)) * 40_000
    v1_captures = [
        ("http://a.test/", HTTP_HEADERS + EDGE_CASE_PAYLOAD, 2003),
        ("http://empty.test/", HTTP_HEADERS, 2001),
    ]
    v1_captures += [
        ("dns:a.test", b"192.0.2.7", 2001, "text/dns"),
        ("http://long.test/", HTTP_HEADERS + large_payload),
    ]
    v2_captures = [
        (
            "http://b.test/a é",
            HTTP_HEADERS + EDGE_CASE_PAYLOAD,
            2002,
            "text/html; charset=utf-8",
        )
    ]
    v2_captures += [("http://again.test/", HTTP_HEADERS, 2004)] * 2
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/one.arc").write_bytes(build_archive(1, *v1_captures))
    (tmp_path / "arc/two.arc.gz").write_bytes(
        gzip.compress(build_archive(2, *v2_captures))
    )

    assert not rows(convert_arc_to_warc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc"))
    records = read_warc(spark, f"{tmp_path}/warc").collect()
    urls = {row.record_id: row.url for row in records}
    original_url = "http://b.test/a%20é"
    assert len(urls) == 9 and not any(row.error for row in records)
    assert urls.keys() == {
        row.record_id for row in read_arc(spark, f"{tmp_path}/arc").collect()
    }
    captures = [row for row in records if row.record_type != "warcinfo"]
    assert sort_rows(
        *((r.url, r.record_type, urls.get(r.refers_to)) for r in captures)
    ) == sort_rows(
        (original_url, "response", None),
        ("http://a.test/", "revisit", original_url),
        ("http://empty.test/", "response", None),
        *[("http://again.test/", "revisit", "http://empty.test/")] * 2,
        ("dns:a.test", "resource", None),
        ("http://long.test/", "response", None),
    )
    payloads = {
        url.replace(" ", "%20"): data.removeprefix(HTTP_HEADERS)
        for url, data, *_ in v1_captures + v2_captures
    }
    for row in captures:
        assert row.payload_bytes == len(payloads[row.url])
        assert row.payload_digest == digest(payloads[row.url])
        assert row.payload == (
            None if row.record_type == "revisit" else payloads[row.url]
        )
        assert (row.date[4:], row.ip_address) == ("-02-03T04:05:06Z", "192.0.2.7")


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    captures = [
        (f"http://{name}.test/", HTTP_HEADERS + b"x" * size)
        for size in (1, 2)
        for name in "ba"
    ]
    (tmp_path / "old.arc").write_bytes(
        build_archive(1, *captures[:2]) + build_archive(2, *captures[2:])
    )
    convert_arc_to_warc(
        spark, f"{tmp_path}/old.arc", f"{tmp_path}/new", F.col("url"), 2
    )
    (file,) = (tmp_path / "new").glob("[!.]*")
    data, record_types = file.read_bytes(), []
    while data:
        decompressor = zlib.decompressobj(31)
        member = decompressor.decompress(data)
        data = decompressor.unused_data
        assert member.startswith(b"WARC/1.1\r\nWARC-Type: ") and member.endswith(
            b"\r\n\r\n"
        )
        record_types.append(member.split()[2].decode())
    assert record_types == [
        "warcinfo",
        "response",
        "response",
        "warcinfo",
        "revisit",
        "response",
    ]
    assert file.name.endswith(".warc.gz")


def test_large_gzip_member_ends_with_separator():
    large_record = bytes(2**24 + 5)
    member = archive_files.gzip_member(large_record, 1)
    assert member.endswith(b"\0") and gzip.decompress(member) == large_record


def test_header_fields_depend_on_arc_version():
    line = b"http://a.test/\xe9 - 200102030405 no-type 301 abc http://b.test/ 77 x.arc 0\n\n"
    (_, v1), (_, v2) = (
        parse_arc(make_record_stream(build_archive(version) + line), "f")
        for version in (1, 2)
    )
    assert (v2["url"], v2["date"]) == ("http://a.test/é", "2001-02-03T04:05:00Z")
    assert (v2["status"], v2["checksum"], v2["location"]) == (
        "301",
        "abc",
        "http://b.test/",
    )
    assert "ip_address" not in v2 and "status" not in v1


def test_reports_corrupt_records_and_continues_conversion(spark, tmp_path):
    valid_record = record(1, "http://good.test/", HTTP_HEADERS + b"fine")
    overlong_record = valid_record.replace(b"fine", b"fine and more").replace(
        b"good", b"more"
    )
    truncated_record = valid_record.replace(b"good", b"cut")[:-3]
    corrupt_archive = (
        build_archive(1)
        + b"noise\nmore noise\n"
        + overlong_record
        + valid_record
        + truncated_record
    )
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/damaged.arc").write_bytes(corrupt_archive)
    (tmp_path / "arc/cut.arc.gz").write_bytes(gzip.compress(build_archive(1))[:20])
    errors_df = convert_arc_to_warc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc")
    assert rows(
        errors_df.groupBy(F.substring_index("file", "/", -1)).count()
    ) == sort_rows(("damaged.arc", 3), ("cut.arc.gz", 1))
    responses_df = read_warc(spark, f"{tmp_path}/warc").filter(
        "record_type = 'response'"
    )
    assert rows(
        responses_df.select("url", F.col("payload").cast("string"), "truncated")
    ) == sort_rows(
        ("http://good.test/", "fine", None),
        ("http://more.test/", "fine", "unspecified"),
        ("http://cut.test/", "fi", "unspecified"),
    )


def test_detects_warc_block_digest_mismatch():
    valid_record = format_record({"WARC-Type": "resource"}, b"payload")
    records = parse_warc(
        make_record_stream(
            valid_record.replace(b"payload", b"PAYLOAD") + b"noise\n" + valid_record
        )
    )
    errors = [row.get("error") for row in records]
    assert errors == ["warc-block-digest does not match", "not a record header", None]


def test_empty_directory_produces_no_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert not rows(convert_arc_to_warc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc"))
    assert not rows(read_warc(spark, f"{tmp_path}/warc"))
