"""Streaming updates to the landing zone, the bronze history and a current-state table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from landfall.execution import cached, repartition_small_scan
from landfall.functions.dates import DATE_PARTS, LANDING_DATE, ROUTING_DAY
from landfall.functions.names import exact_column
from landfall.lake import Lake
from landfall.operators.history import LANDING_ORDER, select_dated_records
from landfall.operators.latest import get_latest_rows
from landfall.operators.records import RecordLayout, parse_and_validate_records
from landfall.operators.snapshot import INGESTION_DATE, build_bronze_snapshots
from landfall.operators.validation import is_landable
from landfall.plans.ingest import route_records
from landfall.sinks.landing import append_day_folders, snappy_appender
from landfall.sinks.quarantine import quarantine_payloads
from landfall.sinks.staged import StagedAppender
from landfall.sinks.versioned import MergedTable
from landfall.sources.payloads import PAYLOAD_COLUMNS, get_successful_payloads
from landfall.storage import Storage
from landfall.streaming.runner import get_unique_batch_name, each_batch

# Batches of up to this many records use digest lookups instead of scanning their index partitions.
MAX_LOOKUP_DIGESTS = 1000
_DIGEST_COLUMN = "record digest"
_INDEX_SCHEMA = f"`{_DIGEST_COLUMN}` string, {INGESTION_DATE} date"


def ingest_stream(
    responses: DataFrame, lake: Lake, table: str, schema: StructType | str
) -> DataStreamWriter:
    """Ingest one table's records into the landing zone exactly once, as responses arrive.

    Records keep their ``response_id`` and ``record_no``; invalid payloads are quarantined.
    """
    spark = responses.sparkSession
    layout = RecordLayout.declared(schema)
    folder = lake.folder("streams", table)
    target = lake.zone.table_folder(table)
    staging = lake.zone.staging_folder(table)
    appender = StagedAppender(spark, target, staging, DATE_PARTS)

    def ingest_batch(payloads: DataFrame, batch_id: int) -> None:
        batch_name = get_unique_batch_name(spark, folder, batch_id)
        with cached(
            parse_and_validate_records(
                repartition_small_scan(payloads, "response_id"), layout
            )
        ) as validated:
            accepted = validated.filter(is_landable())
            records = route_records(accepted, layout, "response_id", "record_no")
            appender.append(
                batch_name, lambda path: append_day_folders(records, path, ROUTING_DAY)
            )
            rejected = validated.filter(~is_landable())
            if not rejected.isEmpty():
                quarantine_payloads(rejected, lake, batch_name)

    payload_stream = get_successful_payloads(responses, table).select(
        "response_id", *PAYLOAD_COLUMNS
    )
    return each_batch(payload_stream, folder, ingest_batch)


def build_bronze_stream_writer(landed: DataFrame, folder: str) -> DataStreamWriter:
    """Append each day's new distinct records to a table partitioned by ``ingestion_date``.

    A sorted index of SHA-256 record digests is stored alongside the table. Each batch is
    deduplicated against only the index partitions for its dates, which drops duplicates however
    late they arrive without rereading stored records.
    """
    spark = landed.sparkSession
    index_folder = f"{folder}/_digests/days"
    bronze_appender = StagedAppender(
        spark, folder, f"{folder}/_staging", [INGESTION_DATE]
    )
    index_appender = StagedAppender(
        spark, index_folder, f"{folder}/_digests/_staging", [INGESTION_DATE]
    )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch_name = get_unique_batch_name(spark, folder, batch_id)
        snapshots = build_bronze_snapshots(batch, LANDING_DATE)
        _ensure_index(spark, folder, index_folder, snapshots.schema)
        with cached(
            snapshots.withColumn(_DIGEST_COLUMN, _compute_record_digest(snapshots))
        ) as records:
            new_records = _filter_new_records(records, index_folder)
            # Write the index last, so a retry finds the same new records until both writes commit.
            bronze_appender.append(
                batch_name,
                _build_partitioned_writer(new_records.drop(_DIGEST_COLUMN)).parquet,
            )
            index_appender.append(
                batch_name,
                _build_partitioned_writer(_build_index_entries(new_records)).parquet,
            )

    return each_batch(select_dated_records(landed), folder, append_batch)


class CurrentRows(MergedTable):
    """The latest values per key, with a ``landings`` count that also includes stale rows."""

    def __init__(self, spark: SparkSession, folder: str, key: str = "id") -> None:
        super().__init__(spark, folder)
        self._key = key

    def follow(self, landed: DataFrame, columns: Sequence[str]) -> DataStreamWriter:
        updates = landed.filter(F.col(self._key).isNotNull()).select(
            self._key,
            *columns,
            *LANDING_ORDER,
            F.lit(1).cast("bigint").alias("landings"),
        )
        return each_batch(updates, self.folder, self.merge)

    def combine(self, rows: DataFrame) -> DataFrame:
        return get_latest_rows(
            rows, [self._key], LANDING_ORDER, landings=F.sum("landings")
        )


def _compute_record_digest(records: DataFrame) -> Column:
    """Hash each record independently of column order, null columns and the session time zone."""
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    options = {
        "timeZone": "UTC",
        "timestampFormat": timestamp_format,
        "timestampNTZFormat": timestamp_format,
    }
    record = F.struct(*map(exact_column, sorted(records.columns)))
    return F.sha2(F.to_json(record, options | {"ignoreNullFields": "true"}), 256)


def _build_partitioned_writer(rows: DataFrame) -> DataFrameWriter:
    return snappy_appender(rows).partitionBy(INGESTION_DATE)


def _build_index_entries(records: DataFrame) -> DataFrame:
    """Build index rows, sorted so Parquet page statistics limit a lookup to one page per file."""
    return records.select(_DIGEST_COLUMN, INGESTION_DATE).sortWithinPartitions(
        INGESTION_DATE, _DIGEST_COLUMN
    )


def _ensure_index(
    spark: SparkSession, folder: str, index_folder: str, schema: StructType
) -> None:
    """Create the index if it is missing, backfilling it from any existing records."""
    storage = Storage(spark)
    if storage.exists(index_folder):
        return
    staging_folder = storage.new_folder(f"{folder}/_staging", "index").path
    if partitions := storage.glob(f"{folder}/{INGESTION_DATE}=*"):
        existing = (
            spark.read.schema(schema).option("basePath", folder).parquet(*partitions)
        )
        _build_partitioned_writer(
            _build_index_entries(
                existing.withColumn(_DIGEST_COLUMN, _compute_record_digest(existing))
            )
        ).parquet(staging_folder)
    storage.move(staging_folder, index_folder)


def _filter_new_records(records: DataFrame, index_folder: str) -> DataFrame:
    spark = records.sparkSession
    partitions = Storage(spark).glob(f"{index_folder}/{INGESTION_DATE}=*")
    if not partitions:
        return records
    counts_by_date = {
        str(day): n for day, n in records.groupBy(INGESTION_DATE).count().collect()
    }
    batch_partitions = [
        path for path in partitions if path.rpartition("=")[2] in counts_by_date
    ]
    index = (
        spark.read.schema(_INDEX_SCHEMA)
        .option("basePath", index_folder)
        .parquet(*batch_partitions)
    )
    if sum(counts_by_date.values()) <= MAX_LOOKUP_DIGESTS:
        digests = [row[0] for row in records.select(_DIGEST_COLUMN).collect()]
        index = index.filter(F.col(_DIGEST_COLUMN).isin(digests))
    return records.join(index.select(_DIGEST_COLUMN), _DIGEST_COLUMN, "left_anti")
