"""Tests for the daily refresh from API and file sources to bronze, and for the CLI."""

import json

import pytest

import landfall
from landfall import ApiSource, FileSource, cli
from landfall.plans import ingest as ingest_plan
from landfall.plans import refresh as refresh_plan
from landfall.plans.promote import promote_with_report, get_table_state
from landfall.queries import ingestion
from tests.awkward import START, write_tables
from tests.fake_service import BASE_URL, make_logging_reply, make_scripted_transport
from tests.helpers import (
    DAY,
    NEXT_DAY,
    sort_rows,
    inject_failures,
    read_parquet_files,
    rows,
)


def make_fake_source(spark, **bodies):
    """Build an API source that returns each resource's body, or a 404 if it is None or empty."""
    script = {
        path: [(200, body) if body else (404, "")] for path, body in bodies.items()
    }
    return ApiSource.of_paths(
        spark, BASE_URL, list(script), transport=make_scripted_transport(script)
    )


def outcomes(report):
    return {result.table_name: result.outcome for result in report.outcomes}


def test_unpromoted_tables_keep_previous_bronze_snapshot(spark, lake):
    initial_bodies = dict.fromkeys(("good", "gone", "blank", "reserved"), '{"id": 1}')
    landfall.refresh(spark, lake, [make_fake_source(spark, **initial_bodies)], DAY)
    bodies = {
        "good": '[{"id": 2}, {"id": 2}]',
        "blank": "[]",
        "reserved": '{"ingestion_date": 1}',
    }
    next_day_source = make_fake_source(spark, gone=None, **bodies)
    report = landfall.refresh(spark, lake, [next_day_source], NEXT_DAY)

    assert outcomes(report) == {
        "good": "promoted",
        "gone": "empty",
        "blank": "empty",
        "reserved": "refused",
    }
    assert get_table_state(spark, lake, "good") == (NEXT_DAY, 2, 1)
    for table in ("gone", "blank", "reserved"):
        assert get_table_state(spark, lake, table) == (DAY, 1, 1)
    rejected_df = report.ingested.rejected.select("table_name", "verdict")
    assert rows(rejected_df) == sort_rows(("gone", "http_error"), ("blank", "empty"))


def test_reserved_column_can_be_renamed_instead_of_rejected(spark, lake):
    source = make_fake_source(
        spark, a='{"ingestion_date": "theirs", "source_ingestion_date": 1}'
    )
    landfall.refresh(spark, lake, [source], DAY, rename_reserved=True)
    assert spark.table(lake.bronze_table("a")).first().asDict() == {
        "source_source_ingestion_date": "theirs",
        "source_ingestion_date": 1,
        "ingestion_date": DAY,
    }


def test_refresh_supports_wide_records_and_long_table_names(spark, lake):
    body = json.dumps([{f"key{i}": i / 2 for i in range(2000)}] * 2)
    report = landfall.refresh(
        spark, lake, [make_fake_source(spark, **{"x" * 400: body})], DAY, retries=0
    )
    assert report.outcomes == [("x" * 400, DAY, "promoted", 2, 1, None)]


def test_staging_retries_do_not_refetch_requests(spark, lake, tmp_path, monkeypatch):
    call_log = tmp_path / "calls"
    stage = ingest_plan._stage
    fail_twice = inject_failures(lambda df: df, {1, 2})
    monkeypatch.setattr(ingest_plan, "_stage", lambda *args: fail_twice(stage(*args)))
    transport = make_scripted_transport(
        {"a": [make_logging_reply(call_log, '{"id": 1}')]}
    )
    source = ApiSource.of_paths(spark, BASE_URL, ["a"], transport=transport)
    report = landfall.refresh(spark, lake, [source], DAY)
    assert (
        outcomes(report) == {"a": "promoted"} and not report.ingested.rejected.collect()
    )
    assert call_log.read_text().split() == [f"{BASE_URL}/a"]


def test_refresh_runs_about_two_spark_jobs_per_table(spark, lake):
    source = make_fake_source(
        spark, **{f"t{i}": json.dumps({"id": i}) for i in range(40)}
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "forty tables")
    try:
        report = landfall.refresh(spark, lake, [source], DAY)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        40
        <= len(spark.sparkContext.statusTracker().getJobIdsForGroup("forty tables"))
        <= 100
    )
    assert [result[2:] for result in report.outcomes] == [("promoted", 1, 1, None)] * 40
    assert rows(spark.table(lake.bronze_table("t17"))) == [(17, DAY)]


def test_refresh_combines_file_and_api_sources(spark, lake, tmp_path):
    (tmp_path / "a.jsonl").write_text('{"id": 1}\n[{"id": 2}, {"id": 1}]\n')
    sources = [
        FileSource("filed", str(tmp_path), one_per_line=True),
        make_fake_source(spark, a='{"x": 1}'),
    ]
    summary_df = landfall.refresh(spark, lake, sources, DAY).summary()
    assert rows(summary_df) == sort_rows(
        ("a", DAY, "promoted", 1, 1, None), ("filed", DAY, "promoted", 3, 2, None)
    )


@pytest.mark.parametrize(
    ("plan", "step"),
    [(ingest_plan, "land_by_day"), (refresh_plan, "promote_with_report")],
)
@pytest.mark.parametrize(
    ("crashes", "outcome"), [({1, 2}, "promoted"), ({1, 2, 3}, "failed")]
)
def test_failed_step_is_retried_twice(
    spark, lake, monkeypatch, plan, step, crashes, outcome
):
    monkeypatch.setattr(plan, step, inject_failures(getattr(plan, step), crashes))
    report = landfall.refresh(
        spark, lake, [make_fake_source(spark, a='{"id": 1}')], DAY
    )
    assert outcomes(report) == {"a": outcome}


def test_rerun_promotes_previously_failed_table(spark, lake, monkeypatch):
    def promote_only_a(spark, lake, table, *options):
        if table != "a":
            raise OSError("simulated crash")
        return promote_with_report(spark, lake, table, *options)

    source = make_fake_source(spark, a='{"id": 1}', b='{"id": 2}')
    with monkeypatch.context() as patch:
        patch.setattr(refresh_plan, "promote_with_report", promote_only_a)
        report = landfall.refresh(spark, lake, [source], DAY)
    assert outcomes(report) == {"a": "promoted", "b": "failed"}
    with pytest.raises(landfall.LandfallError, match="simulated crash"):
        report.raise_failures()

    files_before = read_parquet_files(lake.zone.root)
    landfall.refresh(spark, lake, [source], DAY).raise_failures()
    assert (
        get_table_state(spark, lake, "a")
        == get_table_state(spark, lake, "b")
        == (DAY, 2, 1)
    )
    assert files_before.items() < read_parquet_files(lake.zone.root).items()


def test_live_refresh_sends_requests_for_latest_run_date(spark, tmp_path, monkeypatch):
    script = {"estados": [(503, ""), (200, '{"id": 1}')], "1/municipios": [(403, "")]}
    dated_paths = [("2024-01-06", path) for path in (*script, "other")] + [
        ("2024-01-05", "old/estados")
    ]
    requests = [
        (request_id, START, dt, BASE_URL, path)
        for request_id, (dt, path) in enumerate(dated_paths)
    ]
    write_tables(tmp_path, {"api_requests": requests})
    monkeypatch.setattr(
        ingestion, "HttpTransport", lambda check_hosts: make_scripted_transport(script)
    )
    assert rows(ingestion.refresh_from_live_api(spark, str(tmp_path))) == sort_rows(
        ("estados", NEXT_DAY, "promoted", 1, 1, None, 0),
        ("municipios", NEXT_DAY, "empty", 0, None, None, 1),
    )


def test_cli_commands_end_to_end(spark, lake, tmp_path, monkeypatch, awkward_dir):
    script = {
        f"localidades/{table}": [(200, '{"id": 1}')]
        for table in ("estados", "municipios")
    }
    session_factory = make_scripted_transport(
        {**script, "gone": [(404, "")]}
    ).new_session
    monkeypatch.setattr(
        landfall.HttpTransport, "connector", _make_connector_factory(session_factory)
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text('{"id": 2}')
    zone_args = ["--landing", lake.zone.root]
    lake_args = [
        *zone_args,
        "--warehouse",
        lake.warehouse,
        "--raw-namespace",
        lake.raw_namespace,
    ]
    lake_args += ["--bronze-namespace", lake.bronze_namespace]
    run_args = [*lake_args, "--date", "2024-01-05"]

    def run_cli(*argv):
        return cli.main(list(map(str, argv)), spark)

    assert run_cli("promote", "estados", *run_args) == 1
    assert (
        run_cli(
            "refresh",
            "--base-url",
            BASE_URL,
            "--pin",
            "municipios",
            "n double",
            *run_args,
        )
        == 0
    )
    assert ("n", "double") in spark.table(lake.bronze_table("municipios")).dtypes
    assert run_cli("refresh", "gone", "--base-url", BASE_URL, *run_args) == 1
    assert (
        run_cli("ingest", "localidades/estados", "--base-url", BASE_URL, *run_args) == 0
    )
    assert run_cli("ingest-files", "estados", tmp_path / "in", *run_args) == 0
    assert (
        run_cli(
            "ingest-files",
            "estados",
            tmp_path / "in",
            "--schema",
            "id bigint",
            *run_args,
        )
        == 0
    )
    assert (
        run_cli("register", "estados", *run_args)
        == run_cli("promote", "estados", *run_args)
        == 0
    )
    assert get_table_state(spark, lake, "estados") == (DAY, 4, 2)
    assert get_table_state(spark, lake, "municipios") == (DAY, 1, 1)

    assert run_cli("backfill", "estados", *lake_args) == 0
    assert run_cli("replay", "--trim", "--rename", "%%", "percent", *lake_args) == 0
    assert (
        run_cli("restore", "--warehouse", lake.warehouse)
        == run_cli("superseded", *lake_args)
        == 0
    )
    responses_path = f"{awkward_dir}/api_responses.parquet"
    assert (
        run_cli(
            "catch-up",
            "estados",
            "--responses",
            responses_path,
            "--last",
            "2024-01-05",
            *lake_args,
        )
        == 0
    )
    for command in ("compact", "harmonise"):
        assert (
            run_cli(command, "estados", *zone_args, "--target", tmp_path / command) == 0
        )
        assert (
            spark.read.parquet(str(tmp_path / command / "geo" / "estados")).count() == 4
        )
    assert (
        run_cli("query", "landing_keys", awkward_dir, "--output", tmp_path / "out") == 0
    )
    assert read_parquet_files(tmp_path / "out")


def _make_connector_factory(session_factory):
    connector = landfall.HttpTransport(new_session=session_factory).connector()
    return lambda transport: connector
