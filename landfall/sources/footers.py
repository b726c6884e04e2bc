"""Group Parquet files by schema so that each group can be scanned separately.

Spark cannot merge files with conflicting types for a column, and would silently mix plain text
with canonical text. All files from one Spark write share a schema and a write ID in their names,
so only one footer is read per write. Small sets of footers are read on the driver, without a Spark
job. Larger sets are read on the executors, which return each distinct schema once.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from landfall.execution import parallel_map
from landfall.functions.values import make_arrow_udf
from landfall.session import create_small_df
from landfall.storage import Storage, escape_glob

MAX_FOOTERS_READ_DIRECTLY = 64

_SPARK_FILE_PATTERN = re.compile(
    r"part-\d+-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})[-.]c\d+\."
)
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
# A Parquet file ends with its footer, a 4-byte footer length and a 4-byte magic number.
_TRAILER_BYTES = 8


def group_folders_by_schema(
    spark: SparkSession, folders: Iterable[str]
) -> list[tuple[StructType, list[str]]]:
    """Return ``(schema, paths)`` pairs, using the folder path when all its files share a schema."""
    storage = Storage(spark)
    files = [
        f"{folder}/{name}" for folder in folders for name in storage.data_files(folder)
    ]
    patterns_by_folder = defaultdict(lambda: defaultdict(set))
    groups = group_files_by_schema(spark, files)
    for schema_index, (_, group_files) in enumerate(groups):
        for folder, _, name in (file.rpartition("/") for file in group_files):
            match = _SPARK_FILE_PATTERN.match(name)
            pattern = f"part-*-{match[1]}*" if match else escape_glob(name)
            patterns_by_folder[folder][schema_index].add(f"{folder}/{pattern}")
    paths = defaultdict(list)
    for folder, patterns_by_schema in patterns_by_folder.items():
        for schema_index, patterns in patterns_by_schema.items():
            paths[schema_index] += (
                [folder] if len(patterns_by_schema) == 1 else sorted(patterns)
            )
    return [
        (schema, paths[schema_index]) for schema_index, (schema, _) in enumerate(groups)
    ]


def group_files_by_schema(
    spark: SparkSession, files: Iterable[str]
) -> list[tuple[StructType, list[str]]]:
    """Return a ``(schema, files)`` pair for each distinct schema."""
    files_by_write_id = defaultdict(list)
    for file in files:
        match = _SPARK_FILE_PATTERN.match(file.rpartition("/")[2])
        files_by_write_id[match[1] if match else file].append(file)
    write_groups = list(files_by_write_id.values())
    files_by_schema = defaultdict(list)
    for schema_json, indices in _read_footers(
        spark, [group[0] for group in write_groups]
    ):
        schema = StructType.fromJson(json.loads(schema_json)).toNullable()
        files_by_schema[schema.json()] += [
            file for index in indices for file in write_groups[index]
        ]
    return [
        (StructType.fromJson(json.loads(schema_json)), files_by_schema[schema_json])
        for schema_json in sorted(files_by_schema)
    ]


def _read_footers(
    spark: SparkSession, files: Sequence[str]
) -> list[tuple[str, list[int]]]:
    """Read Parquet footers and return ``(schema JSON, file indices)`` pairs."""
    storage = Storage(spark)
    if len(files) > MAX_FOOTERS_READ_DIRECTLY and _arrow_can_open(
        storage.qualified(files[0])
    ):
        split_paths = [file.rpartition("/") for file in files]
        uris = {
            folder: storage.qualified(folder)
            for folder in {parts[0] for parts in split_paths}
        }
        indexed_uris = enumerate(
            f"{uris[folder]}/{name}" for folder, _, name in split_paths
        )
        schema_expr = make_arrow_udf(_read_footer_schemas, pa.string())("uri").alias(
            "schema"
        )
        footers_df = create_small_df(
            spark, indexed_uris, "number int, uri string"
        ).select("number", schema_expr)
        return footers_df.groupBy("schema").agg(F.collect_list("number")).collect()

    def read_schema_on_driver(file: str) -> str:
        footer_length = int.from_bytes(
            storage.read_tail(file, _TRAILER_BYTES)[:4], "little"
        )
        footer = storage.read_tail(file, footer_length + _TRAILER_BYTES)
        return _to_spark_schema_json(pq.read_schema(pa.BufferReader(footer)))

    return [
        (schema_json, [index])
        for index, schema_json in enumerate(
            parallel_map(spark, read_schema_on_driver, files)
        )
    ]


def _arrow_can_open(uri: str) -> bool:
    """Check whether Arrow can read ``uri``.

    Arrow uses its own connectors and credentials; if they fail, the caller falls back to Spark's.
    """
    try:
        _read_footer_schemas(pa.array([uri]))
    except (OSError, pa.ArrowException):
        return False
    return True


def _read_footer_schemas(uris: pa.Array) -> pa.Array:
    def read_footer_schema(uri: str) -> str:
        filesystem, path = FileSystem.from_uri(
            quote(uri, safe=":/@").replace("s3a://", "s3://", 1)
        )
        return _to_spark_schema_json(pq.read_schema(path, filesystem=filesystem))

    return pa.array(map(read_footer_schema, uris.to_pylist()), pa.string())


def _to_spark_schema_json(schema: pa.Schema) -> str:
    spark_metadata = (schema.metadata or {}).get(_SPARK_SCHEMA_KEY)
    return (
        spark_metadata.decode()
        if spark_metadata
        else from_arrow_schema(schema, True).json()
    )
