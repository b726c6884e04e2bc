"""Land JSON as date-partitioned Parquet and rebuild raw and bronze tables from it."""

from __future__ import annotations

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from landfall.errors import InvalidBatchError, LandfallError
from landfall.functions.dates import RUN_TIME_ZONE, resolve_run_date
from landfall.lake import DEFAULT_SYSTEM, Lake, LandingZone
from landfall.plans.backfill import backfill_history
from landfall.plans.catch_up import catch_up
from landfall.plans.compaction import compact_landing
from landfall.plans.harmonise import harmonise_landing
from landfall.plans.ingest import ingest, ingest_declared, ingest_resource
from landfall.plans.promote import promote_with_report, register_raw_table
from landfall.plans.refresh import refresh
from landfall.plans.release import write_release_list
from landfall.plans.replay import Fix, first_json_value, replay_quarantine
from landfall.queries.catalog import QUERIES
from landfall.session import build_session
from landfall.sinks.catalog import restore_catalog
from landfall.sources.landing import list_landed_days
from landfall.sources.payloads import ApiSource, read_json_documents
from landfall.sources.transports import HttpTransport
from landfall.territory.resources import DAILY_PATHS


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command. Return exit code 1 if the input is rejected or a table fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except LandfallError as error:
        print(f"landfall: {error}", file=sys.stderr)
        return 1
    return 0


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """The daily run: fetch resources, land them, repoint raw and rebuild bronze."""
    transport = HttpTransport(args.max_concurrent_calls, check_hosts=args.check_hosts)
    if args.requests:
        source = ApiSource(spark.read.parquet(args.requests), transport=transport)
    else:
        source = ApiSource.of_paths(
            spark, args.base_url, args.paths, transport=transport
        )
    pinned_schemas = {table: StructType.fromDDL(ddl) for table, ddl in args.pin}
    report = refresh(spark, _build_lake(args), [source], args.date, pinned_schemas)
    report.summary().show(len(report.outcomes), truncate=80)
    if stale := [
        result.table_name for result in report.outcomes if result.outcome != "promoted"
    ]:
        raise LandfallError(f"These tables were not refreshed: {stale}")


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Fetch one resource and append it to its day folder."""
    print(
        ingest_resource(
            spark, _build_lake(args), args.base_url, args.path, args.date, args.table
        )
    )


def _ingest_files(spark: SparkSession, args: Namespace) -> None:
    """Append a folder of JSON documents to a table's day folder."""
    lake = _build_lake(args)
    run_date = resolve_run_date(args.date)
    documents = read_json_documents(
        spark, args.location, args.table, run_date, args.one_per_line
    )
    if args.schema:
        report = ingest_declared(documents, lake, args.table, args.schema)
    else:
        report = ingest(documents, lake).raise_failures()
    if not report.landed:
        raise InvalidBatchError(f"No document in {args.location} has records")
    print(
        f"{report.landed[0].location} ({report.rejected.count()} documents quarantined)"
    )


def _register(spark: SparkSession, args: Namespace) -> None:
    """Point the raw table at one landed day."""
    register_raw_table(spark, _build_lake(args), args.table, args.date)
    print(_build_lake(args).raw_table(args.table))


def _promote(spark: SparkSession, args: Namespace) -> None:
    """Point the raw table at one landed day and rebuild the bronze table from it."""
    lake = _build_lake(args)
    run_date = resolve_run_date(args.date)
    state, conflicts = promote_with_report(spark, lake, args.table, run_date)
    for column, stored_types, resolved_type in conflicts:
        print(
            f"{column} was landed as {' and '.join(stored_types)}, and is {resolved_type}"
        )
    print(f"{lake.bronze_table(args.table)} has {state.bronze_rows} rows")


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a range of days of the bronze history."""
    backfill_history(spark, _build_lake(args), args.table, args.first, args.last)
    print(_build_lake(args).history_table(args.table))


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Refresh the run dates of a response log that are not landed yet, and backfill them."""
    responses = spark.read.parquet(args.responses)
    catch_up(responses, _build_lake(args), args.tables, args.first, args.last).show()


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Land the quarantined payloads that a fix makes usable."""
    fix = Fix(first_json_value if args.trim else None, dict(args.rename))
    for table, day in replay_quarantine(spark, _build_lake(args), fix).days_to_promote:
        print(f"{table} gained rows for {day}")


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Register all raw, bronze and history tables again, from storage alone."""
    for definition in restore_catalog(spark, args.warehouse):
        print(definition.name)


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the bronze and history folders that no table reads any more."""
    copies_df = write_release_list(spark, _build_lake(args))
    for row in copies_df.filter(copies_df["state"] == "superseded").toLocalIterator():
        print(row.location)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Copy a table's day folders into a second zone, as few large files."""
    target = LandingZone(args.target, args.system)
    landed_days = list_landed_days(spark, _build_landing_zone(args), args.table)
    days = [day for day in landed_days if args.first <= day <= args.last]
    for result in compact_landing(
        spark, _build_landing_zone(args), target, args.table, days
    ):
        print(
            f"{result.landing_date}: {result.files_before} files became {result.files_after}"
        )


def _harmonise(spark: SparkSession, args: Namespace) -> None:
    """Copy a table whose files disagree about column types into a second, uniform zone."""
    target = LandingZone(args.target, args.system)
    harmonise_landing(
        spark, _build_landing_zone(args), target, args.table, args.integers
    ).printSchema()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a data folder."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _build_landing_zone(args: Namespace) -> LandingZone:
    return LandingZone(args.landing, args.system)


def _build_lake(args: Namespace) -> Lake:
    return Lake(
        _build_landing_zone(args),
        args.warehouse,
        args.raw_namespace,
        args.bronze_namespace,
    )


def _build_parser() -> argparse.ArgumentParser:
    zone_parser = argparse.ArgumentParser(add_help=False)
    zone_parser.add_argument(
        "--landing", required=True, help="root of the landing zone"
    )
    zone_parser.add_argument(
        "--system", default=DEFAULT_SYSTEM, help="the source system's folder"
    )
    lake_parser = argparse.ArgumentParser(add_help=False, parents=[zone_parser])
    lake_parser.add_argument(
        "--warehouse", required=True, help="root of the derived tables"
    )
    lake_parser.add_argument("--raw-namespace", default=Lake.raw_namespace)
    lake_parser.add_argument("--bronze-namespace", default=Lake.bronze_namespace)
    date_parser = argparse.ArgumentParser(add_help=False)
    date_parser.add_argument(
        "--date",
        type=resolve_run_date,
        help=f"YYYY-MM-DD; default: today in {RUN_TIME_ZONE}",
    )
    date_range_parser = argparse.ArgumentParser(add_help=False)
    date_range_parser.add_argument("--first", type=resolve_run_date, default=date.min)
    date_range_parser.add_argument("--last", type=resolve_run_date, default=date.max)
    table_parser = argparse.ArgumentParser(add_help=False)
    table_parser.add_argument("table")
    copy_parser = argparse.ArgumentParser(
        add_help=False, parents=[table_parser, zone_parser]
    )
    copy_parser.add_argument(
        "--target", required=True, help="root of the zone to write"
    )

    parser = argparse.ArgumentParser(prog="landfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        run: Callable[[SparkSession, Namespace], None],
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        summary = run.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=run)
        return subparser

    pair_kwargs = {"nargs": 2, "action": "append", "default": []}
    command = add_command("refresh", _refresh, lake_parser, date_parser)
    command.add_argument(
        "paths", nargs="*", default=DAILY_PATHS, help="resources under --base-url"
    )
    command.add_argument(
        "--max-concurrent-calls", type=int, default=HttpTransport.max_concurrent_calls
    )
    command.add_argument(
        "--check-hosts", action="store_true", help="fail at once if none resolves"
    )
    command.add_argument(
        "--pin",
        metavar=("TABLE", "DDL"),
        help="flat columns that keep their type",
        **pair_kwargs,
    )
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--base-url")
    source_group.add_argument(
        "--requests", help="Parquet table of request_id, base_url and path"
    )

    command = add_command("ingest", _ingest, lake_parser, date_parser)
    command.add_argument("path")
    command.add_argument("--base-url", required=True)
    command.add_argument("--table", help="default: the path's last segment")

    command = add_command(
        "ingest-files", _ingest_files, table_parser, lake_parser, date_parser
    )
    command.add_argument("location")
    command.add_argument(
        "--schema", help="the records' nested schema as DDL; default: inferred"
    )
    command.add_argument(
        "--one-per-line", action="store_true", help="a document on every line"
    )

    add_command("register", _register, table_parser, lake_parser, date_parser)
    add_command("promote", _promote, table_parser, lake_parser, date_parser)

    add_command("backfill", _backfill, table_parser, lake_parser, date_range_parser)
    command = add_command("catch-up", _catch_up, lake_parser, date_range_parser)
    command.add_argument("tables", nargs="+")
    command.add_argument(
        "--responses", required=True, help="Parquet log of the responses"
    )

    command = add_command("replay", _replay, lake_parser)
    command.add_argument(
        "--trim", action="store_true", help="drop text around the JSON value"
    )
    command.add_argument(
        "--rename", metavar=("KEY", "COLUMN"), help="for a top-level key", **pair_kwargs
    )

    add_command("restore", _restore).add_argument("--warehouse", required=True)
    add_command("superseded", _list_superseded, lake_parser)
    add_command("compact", _compact, copy_parser, date_range_parser)
    command = add_command("harmonise", _harmonise, copy_parser)
    command.add_argument(
        "--integers", nargs="*", default=(), help="columns that must be bigint"
    )

    command = add_command("query", _query)
    command.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="%(choices)s"
    )
    command.add_argument("data_dir")
    command.add_argument(
        "--output", help="new folder for the result; default: print some rows"
    )
    return parser
