"""Read and write web archive files using Spark's built-in connectors and output committer."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from landfall.storage import Storage

MAX_MEMBER_BYTES = 2**24 - 1
_BATCH_BYTES = 4 * 1024 * 1024
_GZIP_MAGIC = b"\x1f\x8b"

Parser = Callable[["RecordStream", str], Iterable[dict]]


class RecordStream:
    """Line and block reader for a plain or gzipped file that tracks the decompressed offset."""

    def __init__(self, content: pa.Buffer) -> None:
        stream = pa.BufferReader(content)
        if content[:2].to_pybytes() == _GZIP_MAGIC:
            stream = pa.CompressedInputStream(stream, "gzip")
        self._stream = io.BufferedReader(stream)
        self.offset = 0

    def line(self) -> bytes:
        return self._counted(self._stream.readline())

    def block(self, size: int) -> bytes:
        """Read up to ``size`` bytes, in chunks so that a corrupt size cannot exhaust memory."""
        chunks = []
        while size and (chunk := self._stream.read(min(size, _BATCH_BYTES))):
            chunks.append(chunk)
            size -= len(chunk)
        return self._counted(b"".join(chunks))

    def _counted(self, data: bytes) -> bytes:
        self.offset += len(data)
        return data


def sha1_base32(data: bytes | memoryview) -> str:
    """Return the Base32-encoded SHA-1 digest, as used in web archives."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_archives(
    spark: SparkSession, path: str, parser: Parser, schema: pa.Schema
) -> DataFrame:
    """Parse each file into records with ``parser``, adding an error row if decompression fails.

    Each task loads a whole file as stored, so files must stay under Spark's 2 GB limit.
    """

    def parse_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for file, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            stream = RecordStream(content.as_buffer())
            rows = []
            flushed_offset = 0
            try:
                for record in parser(stream, file):
                    rows.append(record | {"file": file})
                    if stream.offset - flushed_offset > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, flushed_offset = [], stream.offset
            except OSError as error:
                rows.append(
                    {"file": file, "offset": stream.offset, "error": str(error)}
                )
            yield pa.RecordBatch.from_pylist(rows, schema)

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(
        lambda batches: (parsed for batch in batches for parsed in parse_batch(batch)),
        from_arrow_schema(schema),
    )


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into one gzip member, or several if it is 16 MiB or larger."""
    starts = range(0, len(record) or 1, MAX_MEMBER_BYTES)
    return b"".join(
        zlib.compress(record[i : i + MAX_MEMBER_BYTES], level, 31) for i in starts
    )


def write_members(members_df: DataFrame, output_dir: str, extension: str) -> None:
    """Append a binary column of :func:`gzip_member` values to ``output_dir``, one file per partition.

    Spark's text writer copies bytes unchanged but appends a line separator to each row. A member
    under 16 MiB always ends in a zero byte (the high byte of its size field), so that byte is
    stripped and written back as the separator.
    """
    storage = Storage(members_df.sparkSession)
    member = members_df[0]
    staging = storage.new_folder(output_dir, "_staging")
    try:
        trimmed_df = members_df.select(
            F.substring(member, 1, F.length(member) - 1).cast("string")
        )
        trimmed_df.write.mode("append").text(
            staging.path, compression="none", lineSep="\0"
        )
        for file in storage.glob(f"{staging.path}/part-*"):
            if storage.size(file):
                name = file.rpartition("/")[2].removesuffix(".txt")
                storage.move(file, f"{output_dir}/{name}{extension}")
    finally:
        staging.remove()
