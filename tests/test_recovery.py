"""Tests for atomic table replacement, catalog restore, superseded data and quarantine replay."""

import json
import re
from collections import Counter
from decimal import Decimal
from itertools import count

import pytest
from pyspark.sql import SparkSession

import landfall
from landfall.functions.names import column_name
from landfall.plans.replay import Fix, first_json_value
from landfall.queries import recovery, sql
from landfall.queries.tables import read_responses
from landfall.sinks.versioned import VersionedTable
from landfall.storage import Storage
from landfall.territory.resources import CENSUS_COLUMNS, CENSUS_RENAMES
from tests.comparison import run_sql
from tests.helpers import (
    DAY,
    NEXT_DAY,
    sort_rows,
    inject_failures,
    read_parquet_files,
    payloads,
    rows,
)


def classify_and_flatten_body(body, renames=None):
    """Return a body's verdict and flattened records (pure Python reference implementation)."""

    def get_leaf_fields(value, path=()):
        if type(value) is not dict:
            return [(path, value)]
        return [
            leaf for key in value for leaf in get_leaf_fields(value[key], (*path, key))
        ]

    try:
        value = json.JSONDecoder(parse_constant=int).decode(body or "")
    except ValueError:
        return "malformed", []
    records = value if type(value) is list else [value]
    if not value or any(type(record) is not dict for record in records):
        return "no_records", []
    paths = {path for record in records for path, _ in get_leaf_fields(record)}
    renames_by_path = {(key,): name for key, name in (renames or {}).items()}
    names = {path: renames_by_path.get(path, column_name(path)) for path in paths}
    if len(set(names.values()) - {"", "ingestion_date"}) < len(names):
        return "bad_name", []
    flattened = [
        {names[path]: v for path, v in get_leaf_fields(record) if v is not None}
        for record in records
    ]
    return ("ok", flattened) if names else ("no_columns", [])


def test_promote_deduplicates_records_with_schema_drift(spark, data_dir):
    def canonicalize(value):
        if type(value) is list:
            return tuple(map(canonicalize, value))
        if type(value) is dict:
            return frozenset(
                (key, canonicalize(v)) for key, v in value.items() if v is not None
            )
        if type(value) is bool:
            return json.dumps(value).encode()
        return Decimal(repr(value)) if type(value) in (int, float) else value

    def to_string(value):
        if type(value) is Decimal:
            return str(int(value)) if value == int(value) else f"{value:f}"
        return (
            value.decode()
            if type(value) is bytes
            else value if type(value) is str else None
        )

    def to_bigint(value):
        is_bigint = (
            type(value) is Decimal and value == int(value) and -(2**63) <= value < 2**63
        )
        return int(value) if is_bigint else None

    latest_run_sql = "FROM rerun_payloads QUALIFY run_date = max(run_date) OVER ()"
    payload_rows = run_sql(latest_run_sql, data_dir).to_pylist()
    records = map(
        dict,
        {
            canonicalize(record)
            for row in payload_rows
            for record in classify_and_flatten_body(row["body"])[1]
        },
    )
    expected = [
        (
            to_bigint(record.get("id")),
            *map(to_string, map(record.get, CENSUS_COLUMNS)),
            payload_rows[0]["run_date"],
        )
        for record in records
    ]
    assert Counter(rows(recovery.promote_drifted_day(spark, data_dir))) == Counter(
        expected
    )


def test_replay_reports_outcome_per_payload(spark, data_dir):
    expected = []
    for row in run_sql("FROM rerun_payloads", data_dir).to_pylist():
        body = row["body"] or ""
        old_verdict = classify_and_flatten_body(row["body"])[0]
        if old_verdict == "malformed" and (
            opening_bracket := re.search(r"[\[{]", body)
        ):
            try:
                body = json.dumps(
                    json.JSONDecoder().raw_decode(body, opening_bracket.start())[0]
                )
            except ValueError:
                body = ""
        new_verdict, records = classify_and_flatten_body(body, CENSUS_RENAMES)
        if old_verdict != "ok":
            columns = sorted({name for record in records for name in record})
            expected.append(
                (
                    row["payload_id"],
                    row["run_date"],
                    old_verdict,
                    new_verdict,
                    len(records),
                    columns,
                )
            )
    assert rows(recovery.replay_quarantine(spark, data_dir)) == sort_rows(*expected)


@pytest.mark.parametrize("crashing_move", [3, 4, 5])
def test_interrupted_replay_lands_each_payload_exactly_once(
    spark, lake, monkeypatch, crashing_move
):
    # Include intentionally malformed payloads.
    first_day_df = payloads(spark, {"id": 0}, 'Warning: {"id": 1}', "noise [5]")
    landfall.ingest(
        first_day_df.union(payloads(spark, {"id": 2, "%%": 3}, day=NEXT_DAY)), lake
    )
    files_before = read_parquet_files(lake.zone.root)
    fix = Fix(first_json_value, {"%%": "percent"})
    monkeypatch.setattr(Storage, "move", inject_failures(Storage.move, {crashing_move}))
    with pytest.raises(OSError, match="simulated"):
        landfall.replay_quarantine(spark, lake, fix)

    for expected_days in ([("things", DAY), ("things", NEXT_DAY)], []):
        report = landfall.replay_quarantine(spark, lake, fix)
        assert report.days_to_promote == expected_days
        assert rows(report.still_rejected["body", "verdict"]) == [
            ("noise [5]", "not_records")
        ]
    landed_df = landfall.read_landed_days(spark, lake.zone, "things")
    assert rows(landed_df) == sort_rows(
        (DAY, 0, None), (DAY, 1, None), (NEXT_DAY, 2, 3)
    )
    assert files_before.items() < read_parquet_files(lake.zone.root).items()


def test_table_stays_readable_when_replace_fails_at_any_statement(
    spark, lake, monkeypatch
):
    old_df = landfall.with_ingestion_date(spark.range(1), DAY)
    new_df = landfall.with_ingestion_date(spark.sql("SELECT 'x' AS other"), NEXT_DAY)
    landfall.replace_snapshot(old_df, lake, "things")
    observed_rows = []
    for failing_call in count(1):
        with monkeypatch.context() as patch:
            patch.setattr(
                SparkSession, "sql", inject_failures(SparkSession.sql, {failing_call})
            )
            try:
                landfall.replace_snapshot(new_df, lake, "things")
                break
            except OSError:
                observed_rows += rows(spark.table(lake.bronze_table("things")))
    assert len(observed_rows) == failing_call - 1 and set(observed_rows) == {
        (0, DAY),
        ("x", NEXT_DAY),
    }
    assert len(spark.catalog.listTables(f"{lake.bronze_namespace}_versions")) == 1


def test_restore_catalog_and_stored_copies_ignore_unpublished_writes(spark, lake):
    for day, row_count in ((DAY, 1), (NEXT_DAY, 2)):
        landfall.land_parquet(spark.range(row_count), lake.zone, "Odd/name", day)
        landfall.promote(spark, lake, "Odd/name", day)
        landfall.backfill_history(spark, lake, "Odd/name")
    landfall.backfill_history(spark, lake, "Odd/name", first=NEXT_DAY)
    unpublished_df = landfall.with_ingestion_date(spark.range(9), DAY)
    VersionedTable(spark, lake.folder("bronze", "Odd/name")).replace(
        unpublished_df, ["ingestion_date"]
    )
    files_before = read_parquet_files(lake.warehouse)

    for namespace in (
        lake.raw_namespace,
        lake.bronze_namespace,
        lake.history_namespace,
    ):
        for name in (namespace, f"{namespace}_versions"):
            spark.sql(f"DROP NAMESPACE {name} CASCADE")
    for root in (lake.warehouse, lake.warehouse.removesuffix("/warehouse")):
        restored_tables = landfall.restore_catalog(spark.newSession(), root)
        counts = {
            table.layer: spark.table(table.name).count() for table in restored_tables
        }
        assert counts == {"raw": 2, "bronze": 2, "history": 3}
    assert read_parquet_files(lake.warehouse) == files_before

    assert rows(
        landfall.stored_copies(spark, lake).drop("table_name", "location")
    ) == sort_rows(
        ("bronze", 1, DAY, "superseded", 1),
        ("bronze", 2, NEXT_DAY, "live", 2),
        ("history", 1, DAY, "superseded", 1),
        ("history", 2, DAY, "live", 1),
        ("history", 2, NEXT_DAY, "superseded", 2),
        ("history", 3, NEXT_DAY, "live", 2),
    )


def test_live_partitions_are_not_marked_superseded(spark, data_dir):
    statement = "FROM {{landed_day_counts}} WHERE table_name = 'municipios' ORDER BY landing_date"
    daily_counts = run_sql(sql.expand_subqueries(statement), data_dir).to_pylist()
    *earlier, latest = [
        (row["landing_date"], row["bronze_rows"]) for row in daily_counts
    ]
    copies = rows(recovery.release_superseded_bronze(spark, data_dir))
    assert sort_rows(*(copy[:-1] for copy in copies)) == sort_rows(
        ("current", 1, *earlier[0], "superseded"),
        ("current", 2, *latest, "live"),
        *(("history", 1, *day, "live") for day in earlier),
        ("history", 1, *latest, "superseded"),
        ("history", 2, *latest, "live"),
    )
    assert sum(a[-1].startswith(b[-1]) for a in copies for b in copies) == len(copies)


def test_catch_up_is_idempotent(spark, lake, awkward_dir):
    responses_df = read_responses(spark, awkward_dir).filter("response_id < 60")
    (end_date,) = responses_df.selectExpr("min(run_date)").first()
    counts = rows(landfall.catch_up(responses_df, lake, ["municipios"], last=end_date))
    files_before = read_parquet_files(lake.zone.root)
    assert len(counts) == 1
    assert (
        rows(landfall.catch_up(responses_df, lake, ["municipios"], last=end_date))
        == counts
    )
    assert read_parquet_files(lake.zone.root) == files_before
