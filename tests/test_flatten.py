"""Tests for flattening, name cleaning, batch validation, deduplication and ingestion dates."""

import math
import re
from datetime import date, datetime
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

import landfall
from landfall.functions.dates import resolve_run_date
from landfall.functions.kinds import parse_json_pointer, to_pointer
from landfall.functions.names import catalog_name, clean_name
from landfall.lake import folder_name
from tests.helpers import DAY, sort_rows, rows


@pytest.mark.parametrize(
    ("name", "cleaned"),
    [
        (" Nome ", "nome"),
        ("home-nation_Region_id", "homenation_region_id"),
        ("Região Imediata", "regiãoimediata"),
        ("Área (km²)", "áreakm²"),
        ("a.b", "ab"),
        ("2024 total (%)", "2024total"),
        ("-" * 10 + "x" * 301, "x" * 300),
    ],
)
def test_clean_name(name, cleaned):
    assert clean_name(name) == cleaned


@given(st.text())
def test_clean_name_is_idempotent(name):
    assert clean_name(clean_name(name)) == clean_name(name)


@given(st.lists(st.none() | st.text("~/01*a"), min_size=1).map(tuple))
def test_json_pointer_round_trip(path):
    assert parse_json_pointer(to_pointer(path)) == path


@given(st.sets(st.text("aA_.%/* 2E", min_size=1), min_size=2))
def test_folder_and_catalog_names_are_unique_per_table(tables):
    assert (
        len(set(map(folder_name, tables)))
        == len(set(map(catalog_name, tables)))
        == len(tables)
    )
    for table in tables:
        assert re.fullmatch(r"[^._/*][^/*]*", folder_name(table))
        assert re.fullmatch(r"[a-z0-9_]+", catalog_name(table))


def test_clean_column_names_preserves_values(spark):
    source_df = spark.createDataFrame([(1, " A.b ")], [" Region-Key ", "R.Name (EN)"])
    cleaned_df = landfall.clean_column_names(source_df)
    assert cleaned_df.columns == ["regionkey", "rnameen"]
    assert rows(cleaned_df) == [(1, " A.b ")]


@pytest.mark.parametrize(
    ("names", "named"), [(["a-b", "ab"], "'a-b', 'ab'"), (["%%", "x"], "%%")]
)
def test_invalid_name_error_lists_source_columns(spark, names, named):
    with pytest.raises(landfall.ColumnNameError, match=named):
        landfall.clean_column_names(spark.createDataFrame([(1, 2)], names))


def test_flatten_handles_special_characters_and_preserves_arrays(spark):
    schema = (
        "`a.b` struct<`c``d`: struct<`e-f`: int>, g: array<struct<h: int>>>, `z``` int"
    )
    nested_df = spark.createDataFrame(
        [(((1,), [(2,), None]), 3), (None, 4), (None, 4)], schema
    )
    flat_df = landfall.flatten_structs(nested_df)
    assert flat_df.columns == ["z`", "a.b_c`d_e-f", "a.b_g"]
    assert rows(flat_df) == [(3, 1, [(2,), None]), (4, None, None), (4, None, None)]
    assert landfall.flatten_structs(flat_df).schema == flat_df.schema


def test_flatten_name_collision_error_lists_both_fields(spark):
    nested_df = spark.createDataFrame([], "a_b int, a struct<b: int>")
    with pytest.raises(landfall.ColumnNameError, match=r"\('a_b',\), \('a', 'b'\)"):
        landfall.flatten_structs(nested_df)
    assert landfall.flatten_structs(nested_df, "__").columns == ["a_b", "a__b"]


def test_validate_batch(spark):
    batch_df = spark.range(1)
    assert landfall.validate_batch(batch_df) is batch_df
    for invalid_df, reason in [
        (None, "no columns"),
        (batch_df.drop("id"), "no columns"),
        (batch_df.filter("id > 0"), "no rows"),
        (
            batch_df.select("id", "id", "id").toDF("a.b", "c", "d.e"),
            r"\['a.b', 'd.e'\]",
        ),
    ]:
        with pytest.raises(ValueError, match=reason):
            landfall.validate_batch(invalid_df)


def test_distinct_rows_deduplicates_on_all_columns(spark):
    source_df = spark.createDataFrame(
        [(1, None), (1, None), (1, []), (1, [math.nan]), (1, [math.nan]), (None, None)],
        "id int, values array<double>",
    )
    distinct_df = landfall.distinct_rows(source_df).select("id", F.array_size("values"))
    assert rows(distinct_df) == sort_rows((1, None), (1, 0), (1, 1), (None, None))


def test_distinct_rows_reports_non_comparable_columns(spark):
    with pytest.raises(landfall.InvalidBatchError, match="extras"):
        landfall.distinct_rows(
            spark.createDataFrame([], "extras array<map<string, int>>")
        )


def test_ingestion_date_is_appended_and_never_replaces_a_column(spark):
    assert rows(landfall.with_ingestion_date(spark.range(1), "2024-01-05")) == [
        (0, DAY)
    ]
    with pytest.raises(landfall.ReservedColumnError):
        landfall.with_ingestion_date(spark.range(1).toDF("Ingestion_Date"), DAY)


@pytest.mark.parametrize(
    "text", ["2024-13-45", "2024-1-5", "20240105", " 2024-01-05", "a-b-c"]
)
def test_invalid_run_date_is_rejected(text):
    with pytest.raises(ValueError):
        resolve_run_date(text)


def test_run_date_defaults_to_today_in_given_timezone():
    tz = "Pacific/Kiritimati"
    before = datetime.now(ZoneInfo(tz)).date()
    assert before <= resolve_run_date(None, tz) <= datetime.now(ZoneInfo(tz)).date()
    assert resolve_run_date("", "Pacific/Pago_Pago") < resolve_run_date("", tz)
    assert type(resolve_run_date(datetime(2024, 1, 5, 12))) is date
