"""Tests comparing each built-in query with its reference SQL, or plain Python if it has none."""

import json
import math
from collections import Counter, defaultdict

import pytest

from landfall.queries import sql
from landfall.queries.catalog import QUERIES
from tests.comparison import assert_matches_sql, run_sql


def collect_sql_rows(statement, data_dir):
    return run_sql(sql.expand_subqueries(statement), data_dir).to_pylist()


def collect_query_rows(name, spark, data_dir):
    return QUERIES[name](spark, data_dir).toArrow().to_pylist()


@pytest.mark.parametrize("name", sql.load_statements())
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), sql.load_statements()[name], data_dir
    )


def test_json_records_match_reference_values(spark, data_dir):
    def summarise_record(text):
        record = json.loads(text)
        is_bigint = type(record.get("id")) is int and -(2**63) <= record["id"] < 2**63
        return (
            len(record),
            record["id"] if is_bigint else None,
            json.dumps(record, sort_keys=True),
        )

    expected = [
        (row["response_id"], row["record_no"], *summarise_record(row["record"]))
        for row in collect_sql_rows("FROM {{records}}", data_dir)
    ]
    actual = [
        (*list(row.values())[:4], summarise_record(row["record_json"])[2])
        for row in collect_query_rows("json_records", spark, data_dir)
    ]
    assert sorted(actual) == sorted(expected)


def test_comparable_areas_match_connected_components(spark, data_dir):
    groups = defaultdict(set)
    for row in collect_sql_rows(
        "FROM landed_municipalities WHERE id IS NOT NULL", data_dir
    ):
        for column in ("id", "microregion_id", "urbanarea_id"):
            if row[column] is not None:
                groups[column, row[column]].add(row["id"])
    areas = []
    for group in groups.values():
        overlapping = [area for area in areas if area & group]
        areas = [area for area in areas if not area & group] + [
            group.union(*overlapping)
        ]

    actual = [
        tuple(row.values())
        for row in collect_query_rows("comparable_areas", spark, data_dir)
    ]
    assert sorted(actual) == sorted(
        (i, min(area), len(area)) for area in areas for i in area
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_counts = collect_sql_rows(
        """
        SELECT coalesce(landing_date::VARCHAR, 'all') AS period, count(*) AS raw_rows,
            count(DISTINCT id) AS approx_ids,
            count(DISTINCT row(*COLUMNS(* EXCLUDE (row_id, landing_date, landed_at))))
                AS approx_records
        FROM landed_municipalities GROUP BY ROLLUP (landing_date)
        """,
        data_dir,
    )
    actual = {
        row["period"]: row
        for row in collect_query_rows("approx_distinct_counts", spark, data_dir)
    }
    assert len(actual) == len(exact_counts)
    for row in exact_counts:
        estimates = actual[row["period"]]
        assert estimates["raw_rows"] == row["raw_rows"]
        for name in ("approx_ids", "approx_records"):
            assert estimates[name] == pytest.approx(row[name], rel=0.03)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    samples = collect_sql_rows(
        """
        SELECT table_name, measure, list(value ORDER BY value) AS ordered
        FROM (SELECT table_name, elapsed_ms::BIGINT AS elapsed_ms, strlen(body) AS body_bytes
              FROM {{responses}} WHERE status < 400)
        UNPIVOT (value FOR measure IN (elapsed_ms, body_bytes)) GROUP BY ALL
        """,
        data_dir,
    )
    sorted_values = {
        (row["table_name"], row["measure"]): row["ordered"] for row in samples
    }
    actual = collect_query_rows("approx_fetch_quantiles", spark, data_dir)
    assert len(actual) == len(sorted_values)
    for row in actual:
        values, count = sorted_values[row["table_name"], row["measure"]], row["samples"]
        assert count == len(values)
        for name, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            ranks = [rank for rank, value in enumerate(values, 1) if value == row[name]]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )


def test_field_coverage_is_exact_for_small_tables(spark, data_dir):
    statement = """
        SELECT table_name, field_path, count(DISTINCT response_id) / responses AS approx_share
        FROM {{fields}} JOIN (
            SELECT table_name, count(*) AS responses FROM {{responses}}
            WHERE status < 400 GROUP BY ALL
        ) USING (table_name)
        WHERE kind <> 'null' GROUP BY table_name, field_path, responses
    """
    coverage_df = QUERIES["approx_field_coverage"](spark, data_dir)
    assert_matches_sql(coverage_df, sql.expand_subqueries(statement), data_dir)


def test_failure_risk_fits_at_least_as_well_as_single_feature_baselines(
    spark, data_dir
):
    attempts = collect_sql_rows(
        """
        SELECT response_id, table_name, hour(fetched_at) AS hour, transient,
            run_date < max(run_date) OVER () AS is_training
        FROM {{responses}}
        """,
        data_dir,
    )
    result = collect_query_rows("fetch_failure_risk", spark, data_dir)
    predictions = {row["response_id"]: row for row in result}
    assert len(result) == len(attempts)
    risks = defaultdict(set)
    for attempt in attempts:
        row = predictions[attempt["response_id"]]
        assert (row["is_training"], row["failed"]) == (
            attempt["is_training"],
            attempt["transient"],
        )
        assert 0 <= row["risk"] <= 1
        risks[attempt["table_name"], attempt["hour"]].add(row["risk"])
    assert {len(values) for values in risks.values()} == {1}

    train_rows = [attempt for attempt in attempts if attempt["is_training"]]

    def brier_score(predict):
        return math.fsum((predict(a) - a["transient"]) ** 2 for a in train_rows) / len(
            train_rows
        )

    def baseline_score(feature):
        total_counts = Counter(a[feature] for a in train_rows)
        failure_counts = Counter(a[feature] for a in train_rows if a["transient"])
        return brier_score(
            lambda a: failure_counts[a[feature]] / total_counts[a[feature]]
        )

    model_score = brier_score(lambda a: predictions[a["response_id"]]["risk"])
    assert model_score <= min(baseline_score("table_name"), baseline_score("hour"))
