"""Tests that schema drift never loses or duplicates values and that large payloads are ingested."""

import json
import os
import random
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

import landfall
from landfall.functions.mixed import as_mixed, canonical_text, is_mixed
from landfall.functions.payloads import has_records, no_records_reason
from landfall.operators.records import split_payloads
from landfall.plans.backfill import reconcile_history
from landfall.plans.promote import promote_with_report
from landfall.queries.tables import read_responses
from landfall.reports.fields import flatten_json_fields, infer_payload_schema
from tests.helpers import DAY, sort_rows, read_parquet_files, payloads, rows

# Maps each column to its JSON values in the first and second ingestion runs.
RERUNS = {
    "small": (["0.00001", "1e-05", '"..."'], ["0.000010"]),
    "hundred": (["100", "1e2", '"..."'], ["100.0", "-0.0", "0"]),
    "digits": (['"123"', '"\\"123\\""'], ['"123"', "5", "123"]),
    "repeated": (
        ['[{"k": 1, "k": 2}]', '[{"k": 1, "k": 3}]', "true"],
        ['[{"k": 2, "n": null}]'],
    ),
    "vast": (["5"], ["1e30"]),
    "close": (["9007199254740993", "9007199254740992"], ["0.5"]),
    "marked": (["5", "1.5"], ["5", "1.5", '"..."']),
    "whole": (["5", "9007199254740993"], ["5.0"]),
    "wide": (["5"], ["5", str(10**30)]),
    "lists": (["[1, 2]", "[]"], ["[1.0, 2.0]", "[0.5]"]),
    "tags": (['[{"a": 1}]'], ['[{"a": 1.0}]', '[{"b": "x"}, null]']),
}


def collect_canonical_cells(df, column_names):
    cells = df.select(
        *(as_mixed(F.col(name), df.schema[name]).alias(name) for name in column_names)
    )
    return sort_rows(
        *(cell for row in cells.collect() for cell in row.asDict().items() if cell[1])
    )


def test_bronze_has_each_value_exactly_once_after_schema_drift(spark, lake):
    for run in (0, 1):
        records = [
            f'{{"{name}": {text}}}'
            for name, runs in RERUNS.items()
            for text in runs[run]
        ]
        landfall.ingest(payloads(spark, *records), lake).raise_failures()
    files_before = read_parquet_files(lake.zone.root)
    state, conflicts = promote_with_report(spark, lake, "things", DAY)

    expected = {
        "small": ["0.00001", "..."],
        "hundred": ["100", "...", "0"],
        "digits": ['"123"', '""123""', "5", "123"],
        "repeated": ['[{"k":2}]', '[{"k":3}]', "true"],
        "vast": ["5", str(10**30)],
        "close": ["9007199254740993", "9007199254740992", "0.5"],
        "marked": ["5", "1.5", "..."],
        "whole": ["5", "9007199254740993"],
        "wide": ["5", str(10**30)],
        "lists": ["[1,2]", "[]", "[0.5]"],
        "tags": ['[{"a":1}]', '[{"b":"x"},null]'],
    }
    cells = sort_rows(
        *((name, text) for name, texts in expected.items() for text in texts)
    )
    assert (
        collect_canonical_cells(spark.table(lake.bronze_table("things")), RERUNS)
        == cells
    )
    assert state == (
        DAY,
        sum(len(first + second) for first, second in RERUNS.values()),
        len(cells),
    )
    assert {
        conflict.column: conflict.chosen
        for conflict in conflicts
        if conflict.chosen != "mixed"
    } == {
        "vast": "double",
        "whole": "bigint",
        "wide": "decimal(38,0)",
        "lists": "array<double>",
        "tags": "array<struct<a:double,b:string>>",
    }
    assert read_parquet_files(lake.zone.root) == files_before


def test_canonical_texts_are_equal_iff_values_are_equal():
    rng = random.Random(1)
    scalars = [
        True,
        "true",
        1,
        1.0,
        "1",
        '"1"',
        1.5,
        "1.5",
        1e22,
        10**22,
        "",
        "[1]",
        "[]",
        "NaN",
    ]

    def generate_value(depth):
        if depth and rng.random() < 0.4:
            return [generate_value(depth - 1) for _ in range(rng.randrange(3))]
        return rng.choice(scalars)

    def normalize(value):
        if type(value) is list:
            return tuple(map(normalize, value))
        return Decimal(repr(value)) if type(value) in (int, float) else repr(value)

    pairs = {
        (normalize(x), canonical_text(x))
        for x in (generate_value(2) for _ in range(3000))
    }
    assert len(pairs) == len(dict(pairs)) == len({text for _, text in pairs})


def test_backfills_landing_zone_written_by_refresh(spark, lake):
    responses = read_responses(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    )
    source = landfall.LogSource(responses, ["municipios"])
    expected = []
    for (day,) in rows(responses.select("run_date").distinct()):
        (outcome,) = landfall.refresh(spark, lake, [source], day).outcomes
        expected.append((day, outcome.raw_rows, outcome.bronze_rows))
    assert is_mixed(
        landfall.backfill_history(spark, lake, "municipios").schema["population"]
    )
    assert rows(reconcile_history(spark, lake, "municipios")) == sort_rows(*expected)
    assert len(expected) == 5


def test_history_schema_evolves_across_daily_backfills(spark, lake):
    bodies = [
        {"id": 1},
        {"added": "7"},
        {"id": 1.5},
        {"id": "1", "added": 7},
        {"id": 2},
    ]
    for day_offset, body in enumerate(bodies):
        day = DAY + timedelta(day_offset)
        landfall.ingest(payloads(spark, body, day=day), lake)
        history = landfall.backfill_history(spark, lake, "things", day, day)
    assert [
        tuple(row) for row in history.orderBy("ingestion_date")["id", "added"].collect()
    ] == [
        ("1", None),
        (None, '"7"'),
        ("1.5", None),
        ('"1"', "7"),
        ("2", None),
    ]


def test_ingests_oversized_and_deeply_nested_payloads(spark, lake):
    wide = [{f"k{i}": i for i in range(12_000)}]
    bodies = [
        {"id": 1, "wide": wide},
        '{"id": 2, "long": ' + "7" * 1100 + "}",
        '{"id": 3, "long": -' + "7" * 4400 + "}",
        '[{"id": 4}, {"id": 5, "a": ' + '{"a": ' * 1200 + "1" + "}" * 1201 + "]",
        '{"id": 6, "nest": ' + "[" * 1500 + "]" * 1500 + "}",
    ]
    source = payloads(spark, *bodies).union(
        payloads(spark, {"id": 7, "k" * 60_000: 1}, table="t")
    )
    assert landfall.ingest(source, lake).raise_failures().rejected.isEmpty()
    landed = (
        landfall.read_landed_day(spark, lake.zone, "things", DAY)
        .orderBy("id")
        .collect()
    )
    assert json.loads(landed[0].wide) == wide
    assert [row.long for row in landed[1:4]] == ["7" * 1100, "-" + "7" * 4400, None]
    assert (landed[4]["a_" * 150], landed[5].nest) == (1, "[" * 1500 + "]" * 1500)
    assert rows(landfall.read_landed_day(spark, lake.zone, "t", DAY)) == [(7, 1)]

    body = F.col("body")
    jvm_status = F.when(has_records(body), "ok").otherwise(no_records_reason(body))
    status_df = (
        split_payloads(source).select("table_name", "verdict", jvm_status).distinct()
    )
    assert rows(status_df) == sort_rows(
        ("things", "ok", "ok"), ("t", "ok", "unreadable")
    )


def test_reports_payload_too_deep_to_decode_as_unreadable(spark, lake):
    source = payloads(spark, '{"a": ' + "[" * 200_000 + "]" * 200_000 + "}", {"id": 1})
    report = landfall.ingest(source, lake).raise_failures()
    assert rows(report.rejected.select("verdict")) == [("unreadable",)]
    assert report.landed[0].rows == 1
    for fields in (infer_payload_schema(source), flatten_json_fields(source)):
        assert rows(fields.select("field_path")) == sort_rows(
            ("(unreadable)",), ("/id",)
        )
