"""Tests for ingesting payloads into the landing zone."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

import landfall
from landfall.sources.payloads import read_json_documents
from landfall.storage import Storage, shared_folder
from tests.fake_service import BASE_URL, make_scripted_transport
from tests.helpers import DAY, NEXT_DAY, sort_rows, read_parquet_files, payloads, rows

PAYLOAD_CASES = {
    "gaps keep integers": (
        [[{"a": 1}, {"b": "x"}]],
        "a bigint, b string",
        [(1, None), (None, "x")],
    ),
    "a null parent has no column": (
        [[{"r": {"id": 1}}, {"r": None}]],
        "r_id bigint",
        [(1,), (None,)],
    ),
    "top-level values come first": (
        [{"z": 1, "r": {"id": 2}, "a": True, "e": {}, "n": None}],
        "a boolean, n string, z bigint, r_id bigint",
        [(True, None, 1, 2)],
    ),
    "lists stay whole": (
        [{"tags": [{"K-1": 1}], "rings": [[1, 2.5], []]}],
        "rings array<array<double>>, tags array<struct<`K-1`: bigint>>",
        [([[1.0, 2.5], []], [(1,)])],
    ),
    "wide integers keep their digits": (
        [{"a": 2**64, "b": 10**40 + 1}],
        "a decimal(38, 0), b string",
        [(Decimal(2**64), str(10**40 + 1))],
    ),
    "integers are not made doubles at the cost of a digit": (
        [[{"a": 2**53 + 1}, {"a": 0.5}]],
        "a string",
        [(str(2**53 + 1),), ("0.5",)],
    ),
    "lists that Parquet cannot type are JSON text": (
        [{"a": [{"K": 1, "k": 2}], "b": [{"${env:HOME}": 1}], "c": [1, "1"]}],
        "a string, b string, c string",
        [('[{"K":1,"k":2}]', '[{"${env:HOME}":1}]', '[1,"1"]')],
    ),
    "mixed kinds stay apart as text": (
        [[{"m": 1}, {"m": "x"}, {"m": "1"}, {"m": [True]}, {"m": None}]],
        "m string",
        [("1",), ("x",), ('"1"',), ("[true]",), (None,)],
    ),
    "a value or an object": (
        [[{"a": 1}, {"a": {"b": "x"}}]],
        "a bigint, a_b string",
        [(1, None), (None, "x")],
    ),
    "an empty object is never a value": (
        [[{"a": "x", "b": None, "c": "y"}, {"a": {}, "b": {}, "c": {"d": {}}}]],
        "a string, b string, c string",
        [("x", None, "y"), (None, None, None)],
    ),
    "spellings from different payloads share a column": (
        [{"Total": 1}, {"total": 2.5}, {"to-tal": 3}],
        "total double",
        [(1.0,), (2.5,), (3.0,)],
    ),
}


@pytest.mark.parametrize(
    ("bodies", "schema", "expected"), PAYLOAD_CASES.values(), ids=PAYLOAD_CASES
)
def test_schema_inference(spark, lake, bodies, schema, expected):
    landfall.ingest(payloads(spark, *bodies), lake).raise_failures()
    landed_df = landfall.read_landed_day(spark, lake.zone, "things", DAY)
    assert landed_df.schema.simpleString() == StructType.fromDDL(schema).simpleString()
    assert rows(landed_df) == sort_rows(*expected)


@pytest.mark.parametrize("seed", range(3))
def test_random_records_are_flattened_without_data_loss(spark, lake, seed):
    rng = random.Random(seed)

    def random_value(depth):
        if depth and rng.random() < 0.3:
            return {
                key: random_value(depth - 1)
                for key in rng.sample("pqr", rng.randint(0, 2))
            }
        if depth and rng.random() < 0.3:
            return [random_value(depth - 1) for _ in range(rng.randint(0, 2))]
        return rng.choice(
            [None, True, 7, 2.5, 2**60, 10**30, "", "x", "7", "[", "{}", "NaN"]
        )

    def flatten(value, prefix=""):
        if not isinstance(value, dict):
            return {prefix[1:]: value}
        return {
            k: v
            for key in value
            for k, v in flatten(value[key], f"{prefix}_{key}").items()
        }

    def drop_nulls(value):
        if isinstance(value, dict):
            return {
                key: drop_nulls(child)
                for key, child in value.items()
                if child is not None
            }
        return list(map(drop_nulls, value)) if isinstance(value, list) else value

    records = [
        {"id": n} | {f"k{key}": random_value(3) for key in range(80)} for n in range(3)
    ]
    landfall.ingest(payloads(spark, *records), lake).raise_failures()
    landed_rows = (
        landfall.read_landed_day(spark, lake.zone, "things", DAY)
        .orderBy("id")
        .collect()
    )
    for record, row in zip(records, landed_rows, strict=True):
        expected = drop_nulls(flatten(record))
        actual = drop_nulls(row.asDict(recursive=True))
        assert actual.keys() == expected.keys()
        for name, value in expected.items():
            assert (
                actual[name] == value or drop_nulls(json.loads(actual[name])) == value
            ), name


def test_pinned_schema_enforces_types_and_allows_new_columns(spark, lake):
    schemas = {"things": StructType.fromDDL("size bigint, absent string")}
    landfall.ingest(
        payloads(spark, [{"Size": 1, "new": 2}, {"Size": "..."}]), lake, schemas
    )
    landed_df = landfall.read_landed_day(spark, lake.zone, "things", DAY)
    assert landed_df.dtypes == [
        ("size", "bigint"),
        ("absent", "string"),
        ("new", "bigint"),
    ]
    assert rows(landed_df) == sort_rows((1, None, 2), (None, None, None))


def test_ingest_quarantines_invalid_payloads_and_writes_valid_ones(spark, lake):
    rejected = {
        '{"id":': "malformed",
        "[]": "empty",
        "[1]": "not_records",
        "[{}]": "no_columns",
        '{"%%": 1}': "empty_name",
        '{"a_b": 1, "a": {"b": 2}}': "name_clash",
    }
    source_df = payloads(spark, *rejected, [{"id": 1}, {"id": 1}])
    report = landfall.ingest(
        source_df.union(payloads(spark, '{"id": 2}', table="")), lake
    )
    assert report.landed == [
        ("things", DAY, lake.zone.day_folder("things", DAY), 1, 2, 22)
    ]
    assert rows(report.rejected.select("body", "verdict")) == sort_rows(
        *rejected.items(), ('{"id": 2}', "bad_path")
    )
    assert rows(landfall.read_quarantine(spark, lake)) == rows(report.rejected)
    assert landfall.read_landed_day(spark, lake.zone, "things", DAY).columns == ["id"]
    assert not Storage(spark).glob(f"{shared_folder(spark)}/payloads-*")


def test_empty_payloads_write_no_files(spark, lake):
    assert not landfall.ingest(payloads(spark, "[]", "{}"), lake).landed
    assert not Storage(spark).exists(lake.zone.root)


def test_source_fields_named_like_partition_columns_are_preserved(spark, lake):
    df1 = payloads(spark, {"year": 1999})
    df2 = payloads(spark, {"day": "Mon"}, day=NEXT_DAY)
    landfall.ingest(df1.union(df2), lake)
    landed_df = landfall.read_landed_days(spark, lake.zone, "things")
    assert rows(landed_df) == sort_rows((DAY, None, 1999), (NEXT_DAY, "Mon", None))


@pytest.mark.parametrize("one_per_line", [False, True])
def test_only_leading_byte_order_mark_is_stripped(spark, lake, tmp_path, one_per_line):
    (tmp_path / "marked.json").write_text('\ufeff{"id": 1}')
    (tmp_path / "inner.json").write_text('\ufeff\ufeff{"id": 2}\n\ufeff{"id": 3}')
    source_df = read_json_documents(spark, str(tmp_path), "things", DAY, one_per_line)
    verdicts = dict(
        rows(landfall.ingest(source_df, lake).rejected.select("origin", "verdict"))
    )
    assert list(verdicts.values()) == ["malformed"] * (2 if one_per_line else 1)
    assert rows(landfall.read_landed_day(spark, lake.zone, "things", DAY)) == [(1,)]


@pytest.mark.parametrize("path", ["places/states/", "places/states?view=a/b"])
def test_ingest_resource_fetches_and_writes_records(spark, lake, path):
    transport = make_scripted_transport(
        {path: [(200, '{"id": 1, "Region": {"Name": "Norte"}}')]}
    )
    location = landfall.ingest_resource(
        spark, lake, BASE_URL, path, DAY, transport=transport
    )
    assert location == f"{lake.zone.root}/geo/states/year=2024/month=01/day=05"
    assert spark.read.parquet(location).collect()[0].asDict() == {
        "id": 1,
        "region_name": "Norte",
    }


@pytest.mark.parametrize(
    ("reply", "reason"), [((404, ""), "status 404"), ((200, "[]"), "empty")]
)
def test_ingest_resource_raises_without_records(spark, lake, reply, reason):
    with pytest.raises(landfall.InvalidBatchError, match=reason):
        landfall.ingest_resource(
            spark,
            lake,
            BASE_URL,
            "a",
            transport=make_scripted_transport({"a": [reply]}),
        )
    assert not read_parquet_files(lake.zone.root)


def test_read_resource_returns_records_without_ingesting(spark):
    def read(status, body):
        return landfall.read_resource(
            spark, BASE_URL, "a", make_scripted_transport({"a": [(status, body)]})
        )

    flat_df = read(200, '[{"Id": 1, "home-nation": {"Name": "a"}}, {"Id": 2}]')
    assert (flat_df.columns, rows(flat_df)) == (
        ["id", "homenation_name"],
        [(1, "a"), (2, None)],
    )
    assert rows(read(200, "[]")) == []
    for status, body, verdict in (
        (404, "{}", "http_error"),
        (200, '{"id":', "malformed"),
    ):
        with pytest.raises(landfall.InvalidBatchError, match=verdict):
            read(status, body)


def test_json_files_are_ingested_with_declared_schema(spark, lake, tmp_path):
    documents = {
        "list.json": '[\n {"id": 1, "Owner": {"name": "a"}, "other": 1},\r\n {}\n]',
        "deeper/one.json": '{"id": 2}',
        "cut.json": '[{"id": 3}',
        "blank.json": '{"other": 1}',
    }
    (tmp_path / "deeper").mkdir()
    for name, text in documents.items():
        (tmp_path / name).write_text(text)
    df = read_json_documents(spark, str(tmp_path), "things", DAY)
    report = landfall.ingest_declared(
        df, lake, "things", "id long, Owner struct<name: string>"
    )

    landed_df = landfall.read_landed_day(spark, lake.zone, "things", DAY)
    assert landed_df.columns == ["id", "owner_name"]
    assert rows(landed_df) == sort_rows((1, "a"), (None, None), (2, None))
    assert [(partition.payloads, partition.rows) for partition in report.landed] == [
        (2, 3)
    ]
    verdicts = {
        row.origin.rpartition("/")[2]: row.verdict for row in report.rejected.collect()
    }
    assert verdicts == {"cut.json": "malformed", "blank.json": "all_null"}
