"""Tests for report and model properties that output comparisons alone do not cover."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from landfall import RecordedTransport, fetch_responses
from landfall.operators.quality import approx_distinct_counts, split_by_rules
from landfall.queries.tables import read_landed, read_table
from landfall.reports import fetch_models
from landfall.reports.fetch_models import FailureRiskModel
from landfall.reports.fetching import api_outages, find_unfulfilled_requests
from landfall.session import create_small_df
from landfall.territory.resources import get_municipality_validation_rules
from tests.helpers import DAY, NEXT_DAY, sort_rows, rows

ATTEMPT_SCHEMA = "response_id bigint, run_date date, path string, fetched_at timestamp_ntz, status int"


def create_attempts_with_recurring_outage(spark, holdout_status=None):
    """Create two days of labeled attempts in which only table `a` fails, at 03:00 each day.

    If set, `holdout_status` overrides every status on the second day.
    """
    attempts = [
        (
            day,
            path,
            datetime(2024, 1, 5, hour),
            503 if (path, hour) == ("a", 3) else 200,
        )
        for day in (DAY, NEXT_DAY)
        for path in "ab"
        for hour in (3, 4)
    ]
    df = create_small_df(
        spark, [(n, *row) for n, row in enumerate(attempts * 200)], ATTEMPT_SCHEMA
    )
    status_override = F.when(F.col("run_date") == NEXT_DAY, F.lit(holdout_status))
    return fetch_models.label_attempts(
        df.withColumn("status", F.coalesce(status_override, "status"))
    )


def fit(attempts_df):
    return FailureRiskModel.fit(
        fetch_models.count_failures(attempts_df).filter("is_training")
    )


def test_risk_model_predicts_recurring_outage_on_holdout_day(spark):
    attempts_df = create_attempts_with_recurring_outage(spark)
    metrics_df = fetch_models.evaluate_risk_model(
        fit(attempts_df), fetch_models.count_failures(attempts_df)
    )
    holdout_metrics = metrics_df.filter("NOT is_training").first()
    assert (holdout_metrics.attempts, holdout_metrics.failure_share) == (800, 0.25)
    assert holdout_metrics.mean_squared_error < 0.01


def test_holdout_statuses_do_not_leak_into_training(spark):
    baseline_df, failing_holdout_df = (
        create_attempts_with_recurring_outage(spark, status) for status in (None, 500)
    )
    assert rows(fit(baseline_df).risks) == rows(fit(failing_holdout_df).risks)


def test_saved_model_scores_unseen_tables_and_hours(spark, tmp_path):
    fit(create_attempts_with_recurring_outage(spark)).save(str(tmp_path))
    unseen_df = create_small_df(
        spark, [("new", 4), ("a", 9), ("new", 9)], "table_name string, hour int"
    )
    assert rows(
        FailureRiskModel.load(spark, str(tmp_path)).score(unseen_df)
    ) == sort_rows(("new", 4, 0.0), ("a", 9, 0.5), ("new", 9, 0.25))


def test_scoring_with_precomputed_counts_matches_direct_scoring(spark):
    attempts_df = create_attempts_with_recurring_outage(spark)
    model = fit(attempts_df)
    counts_df = fetch_models.count_failures(attempts_df)
    assert rows(model.score(attempts_df, counts_df)) == rows(model.score(attempts_df))


def test_single_run_date_is_assigned_to_training_set(spark):
    attempts_df = create_small_df(
        spark, [(1, DAY, "a", datetime(2024, 1, 5), 200)], ATTEMPT_SCHEMA
    )
    assert fetch_models.label_attempts(attempts_df).first().is_training


def test_outage_spans_midnight_but_ends_at_empty_window(spark):
    start = datetime(2024, 1, 5, 23, 50)
    statuses = {
        0: [503, None],
        10: [429, 500, 200],
        30: [502, 504],
        40: [503, 503, 200, 404],
    }
    attempts = [
        (request_id, start + timedelta(minutes=minute), status)
        for minute, window_statuses in statuses.items()
        for request_id, status in enumerate(window_statuses)
    ]
    attempts_df = create_small_df(
        spark, attempts, "request_id bigint, fetched_at timestamp_ntz, status int"
    )
    assert rows(api_outages(attempts_df)) == sort_rows(
        (start, datetime(2024, 1, 6, 0, 10), 5, 4, 2),
        (datetime(2024, 1, 6, 0, 20), datetime(2024, 1, 6, 0, 30), 2, 2, 2),
    )


def test_unfulfilled_requests_are_valid_fetch_input(spark, awkward_dir):
    responses_df = read_table(spark, awkward_dir, "api_responses")
    unfulfilled_df = find_unfulfilled_requests(
        read_table(spark, awkward_dir, "api_requests"), responses_df
    )
    fetched_df = fetch_responses(unfulfilled_df, RecordedTransport(responses_df))
    assert fetched_df.filter("attempts > 0").count() == unfulfilled_df.count() > 0


def test_every_record_either_passes_or_is_quarantined(spark, awkward_dir):
    landed_df = read_landed(spark, awkward_dir)
    valid_df, invalid_df = split_by_rules(
        landed_df, get_municipality_validation_rules()
    )
    combined_df = valid_df.union(invalid_df.drop("reasons"))
    expected_df = landed_df.drop("row_id", "landed_at").distinct()
    assert (
        combined_df.exceptAll(expected_df).isEmpty()
        and expected_df.exceptAll(combined_df).isEmpty()
    )


def test_sketches_stay_accurate_at_high_cardinality_and_ignore_duplicates(spark):
    id_col = F.col("id")
    landed_df = spark.range(300_000).select(
        F.lit(DAY).alias("landing_date"),
        (id_col % 100_000).alias("id"),
        id_col.alias("value"),
    )
    counts = approx_distinct_counts(landed_df).filter("period = 'all'").first()
    counts_with_duplicates = approx_distinct_counts(
        landed_df.union(landed_df).repartition(5)
    ).first()
    assert counts[1:] == pytest.approx((300_000, 100_000, 300_000), rel=0.03)
    assert counts_with_duplicates[1:] == (600_000, *counts[2:])
