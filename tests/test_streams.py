"""Tests that streams match batch results across arrival orders, batch boundaries and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from landfall import land_parquet, read_landed_days, read_quarantine
from landfall.queries import sql
from landfall.queries.tables import stream_table
from landfall.sinks.versioned import VersionedTable
from landfall.sources.landing import stream_landing_zone
from landfall.streaming import layers, monitoring, runner
from landfall.territory.resources import MUNICIPALITY_SCHEMA, TRACKED_COLUMNS
from tests.comparison import assert_matches_sql, run_sql
from tests.helpers import DAY, NEXT_DAY, sort_rows, rows

DELIVERIES = 3


@pytest.fixture
def feed(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a function that streams the edge-case tables in randomly ordered chunks.

    The query restarts for each chunk. The second micro-batch fails after writing its output
    but before Spark commits it to the checkpoint, so it is replayed.
    """
    each_batch = runner.each_batch
    failing_batch_ids = [1]

    def each_batch_with_failure(stream, folder, handler):
        def process_batch(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id in failing_batch_ids:
                failing_batch_ids.remove(batch_id)
                raise OSError("simulated crash")

        return each_batch(stream, folder, process_batch)

    for module in (layers, monitoring):
        monkeypatch.setattr(module, "each_batch", each_batch_with_failure)

    def run_stream(build_writer, *table_names):
        for chunk_index in range(DELIVERIES):
            for name in table_names:
                table = pq.read_table(f"{awkward_dir}/{name}.parquet")
                row_indices = random.Random(name).sample(
                    range(table.num_rows), table.num_rows
                )
                input_dir = Path(tmp_path, "inbox", f"{name}.parquet")
                input_dir.mkdir(parents=True, exist_ok=True)
                chunk = table.take(row_indices[chunk_index::DELIVERIES])
                pq.write_table(chunk, input_dir / f"{chunk_index}.parquet")
            streams = [
                stream_table(spark, f"{tmp_path}/inbox", name) for name in table_names
            ]
            if chunk_index in failing_batch_ids:
                with pytest.raises(StreamingQueryException, match="simulated"):
                    runner.run_available_now(build_writer(*streams))
            runner.run_available_now(build_writer(*streams))

    return run_stream


@pytest.fixture(params=["full", "delta"])
def new_table(request, spark, tmp_path):
    """Yield a factory for merged tables that write either a full version or a delta per batch."""

    def open_table(table_class):
        table = table_class(spark, str(tmp_path / "table"))
        if request.param == "delta":
            table.always_rewrite_below_bytes, table.max_delta_share = 0, 100
        return table

    yield open_table
    version_kinds = [
        version.kind
        for version in VersionedTable(spark, f"{tmp_path}/table").versions()
    ]
    assert version_kinds[-2:] == [request.param] * 2


@pytest.fixture
def check(awkward_dir):
    return lambda df, name: assert_matches_sql(
        df, sql.load_statements()[name], awkward_dir
    )


def test_ingest_lands_or_quarantines_each_response_exactly_once(
    spark, lake, awkward_dir, feed, check
):
    feed(
        lambda responses_df: layers.ingest_stream(
            responses_df, lake, "municipios", MUNICIPALITY_SCHEMA
        ),
        "api_responses",
    )
    landed_df = read_landed_days(spark, lake.zone, "municipios")
    key_columns = ["response_id", "record_no"]
    check(
        landed_df.select(*key_columns, *landed_df.drop(*key_columns).columns),
        "stream_ingest_municipalities",
    )
    successful_sql = sql.expand_subqueries(
        "FROM {{responses}} WHERE status < 400 AND table_name = 'municipios'"
    )
    accepted_count = landed_df.select("response_id").distinct().count()
    assert (
        accepted_count + read_quarantine(spark, lake).count()
        == run_sql(successful_sql, awkward_dir).num_rows
    )


def test_bronze_streams_directly_from_landing_zone(spark, lake, tmp_path):
    for row_count, day in ((1, NEXT_DAY), (1, DAY), (2, NEXT_DAY)):
        land_parquet(spark.range(row_count).toDF("year"), lake.zone, "things", day)
        landed_df = stream_landing_zone(spark, lake.zone, "things", "year bigint")
        runner.run_available_now(
            layers.build_bronze_stream_writer(landed_df, str(tmp_path))
        )
    assert rows(spark.read.parquet(str(tmp_path))) == sort_rows(
        (0, DAY), (0, NEXT_DAY), (1, NEXT_DAY)
    )


def test_bronze_batch_deduplicates_via_index_without_reading_data_files(
    spark, lake, tmp_path
):
    def land_and_process(row_count):
        land_parquet(spark.range(row_count), lake.zone, "things", DAY)
        landed_df = stream_landing_zone(spark, lake.zone, "things", "id bigint")
        runner.run_available_now(
            layers.build_bronze_stream_writer(landed_df, str(tmp_path))
        )

    partition_dir = tmp_path / f"ingestion_date={DAY}"
    spark.range(1).write.parquet(str(partition_dir))
    land_and_process(2)
    original_files = {
        file: file.read_bytes() for file in partition_dir.glob("*.parquet")
    }
    for file in original_files:
        file.write_bytes(b"made unreadable on purpose")
    land_and_process(3)
    for file, content in original_files.items():
        file.write_bytes(content)
    assert rows(spark.read.parquet(str(partition_dir))) == [(0,), (1,), (2,)]


def test_current_rows_ignore_stale_updates(new_table, feed, check):
    current_table = new_table(layers.CurrentRows)
    feed(
        lambda landed_df: current_table.follow(landed_df, TRACKED_COLUMNS),
        "landed_municipalities",
    )
    check(current_table.read().drop("row_id"), "stream_current_municipalities")


def test_field_registry_counts_replayed_batch_once(new_table, feed, check):
    registry = new_table(monitoring.FieldRegistry)
    feed(registry.follow, "api_responses")
    check(registry.read(), "stream_new_fields")


def test_late_attempts_are_counted_by_event_time_hour(new_table, feed, check):
    errors_table = new_table(monitoring.HourlyFetchErrors)
    feed(errors_table.follow, "api_responses")
    check(errors_table.read(), "stream_fetch_errors")


def test_request_status_handles_out_of_order_responses(new_table, feed, check):
    status_table = new_table(monitoring.RequestStatusTable)
    feed(status_table.follow, "api_requests", "api_responses")
    check(status_table.overdue(), "stream_overdue_requests")
