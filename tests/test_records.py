"""Tests for parsing records from JSON payloads."""

import json
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from landfall.functions.payloads import has_records, is_json
from landfall.operators.discovery import profile_payload
from landfall.operators.records import (
    RecordLayout,
    json_records,
    parse_and_validate_records,
    split_payloads,
)
from landfall.reports.fields import approx_field_coverage, flatten_json_fields
from tests.helpers import sort_rows, payloads, get_executed_plan, rows


def test_array_is_exploded_and_object_yields_one_record(spark):
    records_df = json_records(
        payloads(spark, [{"id": 1}, {}, {"id": 1}], {"x": 1.0}, [], {})
    )
    assert rows(records_df.select("record_no", "record_json")) == sort_rows(
        (1, '{"id": 1}'), (2, "{}"), (3, '{"id": 1}'), (1, '{"x": 1.0}')
    )


def test_split_preserves_raw_json_and_uses_last_value_of_duplicate_key(spark):
    texts = [
        '{"v":1e400}',
        '{"v": 0.1234567890123456789}',
        '{"id":1,"id":"x"}',
        '{"id":0,"id":2}',
    ]
    split_df = split_payloads(payloads(spark, f" [{' , '.join(texts)}]\n"))
    expected = list(zip(texts, [1] * 4, [None, None, None, 2]))
    assert [tuple(record) for record in split_df.first().records] == expected
    assert get_executed_plan(split_df).count("ArrowEvalPython") == 1


def test_explicit_schema_yields_typed_nested_columns(spark):
    source_df = payloads(
        spark, [{"id": 1, "r": {"n": "a"}}, {"id": 2}], {"id": 3}, "null"
    )
    records_df = json_records(
        source_df.select("body"), "id bigint, r struct<n: string>"
    )
    assert records_df.columns == ["record_no", "id", "r"]
    assert rows(records_df.select("id", "r.n")) == sort_rows(
        (1, "a"), (2, None), (3, None)
    )


def test_invalid_and_empty_bodies_are_reported_separately(spark):
    verdicts = {
        "[ ]": "empty",
        '""': "empty",
        "5": "not_records",
        '{"id":': "malformed",
    }
    report_df = split_payloads(payloads(spark, *verdicts, None, {"id": 1})).filter(
        "verdict != 'ok'"
    )
    assert rows(report_df.select("body", "verdict")) == sort_rows(
        *verdicts.items(), (None, "malformed")
    )


def test_strict_mode_allows_empty_payloads(spark):
    empty_bodies = ("[]", "{}", "null", "0", "false", '""')
    assert (
        len(
            json_records(
                payloads(spark, *empty_bodies, {"id": 1}), strict=True
            ).collect()
        )
        == 1
    )


@pytest.mark.parametrize("body", ['{"id":', "", None, "[1,2]", "5"])
def test_strict_mode_raises_on_invalid_body(spark, body):
    with pytest.raises(PySparkException, match="payload 1"):
        json_records(payloads(spark, {"id": 1}, body), strict=True).collect()


def test_json_validation_and_record_detection_match_in_jvm_and_python(spark):
    # Fuzz with random mutations of synthetic payloads; most are intentionally malformed.
    rng = random.Random(3)
    seeds = [
        '[{"a":1,"b":{"c":[1.5,null]}},{"_seal":"x\\n"}]',
        ' {"a":"]","a":-0e1} ',
        "[{}]",
        "1",
    ]
    bodies = set()
    for _ in range(6000):
        text = list(rng.choice(seeds))
        for _ in range(rng.randint(0, 2)):
            start = rng.randint(0, len(text))
            text[start : start + rng.randint(0, 2)] = rng.choice(
                [*"[]{},:\"\\ 01.'\n\x00", ""]
            )
        bodies.add("".join(text))

    def is_valid_json(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    body = F.col("body")
    checks = (
        body,
        is_json(body),
        has_records(body),
        profile_payload(body)["records"] > 0,
    )
    split_df = split_payloads(payloads(spark, *bodies)).select(
        *checks, F.col("verdict") == "ok"
    )
    for text, valid, in_jvm, in_python, was_split in split_df.collect():
        assert (valid, in_jvm, was_split) == (
            is_valid_json(text),
            in_python,
            in_python,
        ), text


def test_declared_columns_accept_only_matching_json_types(spark):
    layout = RecordLayout.declared(
        "n bigint, S string, x double, `P-1` struct<ok: boolean>"
    )
    source_df = payloads(
        spark,
        [
            {"n": 1, "S": "a", "x": 2, "P-1": {"ok": True}},
            {"n": "1", "S": 1, "x": "2", "P-1": 5},
        ],
        {"s": "the key differs in case"},
        '{"n": 1, "n": 2}',
    )
    validated_df = parse_and_validate_records(source_df, layout).select(
        "verdict", "record.*"
    )
    assert validated_df.columns == ["verdict", "n", "s", "x", "p1_ok"]
    assert rows(validated_df) == sort_rows(
        ("ok", 1, "a", 2.0, True),
        ("ok", None, None, None, None),
        ("all_null", None, None, None, None),
        ("ok", 2, None, None, None),
    )


def test_type_mismatch_does_not_affect_other_values(spark):
    rng = random.Random(5)
    values = [
        None,
        True,
        7,
        2.5,
        2**63,
        "",
        "7",
        [],
        ["x", None],
        [7],
        [{"n": 1}],
        {},
        {"n": 1},
    ]

    def random_record(depth=2):
        fields = {key: rng.choice(values) for key in rng.sample("nbsxlp", 5)}
        return (
            {**fields, "p": random_record(depth - 1)}
            if depth and rng.random() < 0.6
            else fields
        )

    type_checks = {
        "n": lambda value: type(value) is int and value < 2**63,
        "b": lambda value: type(value) is bool,
        "s": lambda value: type(value) is str,
        "x": lambda value: type(value) in (int, float),
        "l": lambda value: value in ([], ["x", None]),
    }

    def expected_row(value, depth=2):
        fields = value if isinstance(value, dict) else {}
        row = [
            fields[key] if check(fields.get(key)) else None
            for key, check in type_checks.items()
        ]
        return (*row, *expected_row(fields.get("p"), depth - 1)) if depth else row

    ddl = "n: bigint, b: boolean, s: string, x: double, l: array<string>"
    layout = RecordLayout.declared(f"struct<{ddl}, p: struct<{ddl}, p: struct<{ddl}>>>")
    bodies = [
        [{"n": 1}, random_record(), random_record()][::step] for step in (1, -1) * 500
    ]
    actual = (
        parse_and_validate_records(payloads(spark, *bodies), layout)
        .select("record.*")
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        expected_row(rec) for body in bodies for rec in body
    ]


def test_flatten_json_fields_handles_deep_nesting_and_extreme_values(spark):
    nested_json = '{"a":' * 600 + "1" + "}" * 600
    source_df = payloads(spark, nested_json, {"n": -(10**400)}, '{"half": "\\ud800"}')
    fields_df = flatten_json_fields(source_df).select(
        "depth", "number_value", "text_value"
    )
    assert rows(fields_df) == sort_rows(
        (600, 1.0, None), (1, float("-inf"), None), (1, None, "?")
    )


def test_sampled_field_coverage_is_within_tolerance_and_deterministic(spark):
    id_col = F.col("id")
    body = F.when(id_col % 10 == 0, '{"rare": 1, "all": 1}').otherwise(
        '{"all": 1, "none": null}'
    )
    source_df = spark.range(100_000).select(
        id_col.alias("response_id"), F.lit("t").alias("table_name"), body.alias("body")
    )
    coverage = rows(approx_field_coverage(source_df))
    assert coverage == [
        ("t", "/all", 1.0),
        ("t", "/rare", pytest.approx(0.1, abs=0.02)),
    ]
    assert rows(approx_field_coverage(source_df.repartition(3))) == coverage
