"""Landfall turns nested JSON from REST services or files into clean, queryable tables on Spark."""

import sys

from pyspark import cloudpickle

from landfall.errors import (
    ColumnNameError,
    InvalidBatchError,
    LandfallError,
    MissingDayError,
    ReservedColumnError,
    UnknownHostError,
)
from landfall.lake import Lake, LandingZone
from landfall.operators.flatten import clean_column_names, flatten_structs
from landfall.operators.records import json_records
from landfall.operators.routing import with_landing_keys
from landfall.operators.snapshot import distinct_rows, with_ingestion_date
from landfall.operators.validation import validate_batch
from landfall.plans.backfill import backfill_history
from landfall.plans.catch_up import catch_up
from landfall.plans.ingest import IngestRules, ingest, ingest_declared, ingest_resource
from landfall.plans.preview import read_records, read_resource
from landfall.plans.promote import promote, register_raw_table
from landfall.plans.refresh import refresh
from landfall.plans.release import stored_copies
from landfall.plans.replay import Fix, replay_quarantine
from landfall.session import build_session
from landfall.sinks.catalog import read_snapshot, replace_snapshot, restore_catalog
from landfall.sinks.landing import land_by_day, land_parquet
from landfall.sinks.quarantine import read_quarantine
from landfall.sources.landing import read_landed_day, read_landed_days
from landfall.sources.payloads import ApiSource, FileSource, LogSource
from landfall.sources.rest import fetch_responses
from landfall.sources.transports import HttpTransport, RecordedTransport

__all__ = [
    "ApiSource",
    "ColumnNameError",
    "FileSource",
    "Fix",
    "HttpTransport",
    "IngestRules",
    "InvalidBatchError",
    "Lake",
    "LandfallError",
    "LandingZone",
    "LogSource",
    "MissingDayError",
    "RecordedTransport",
    "ReservedColumnError",
    "UnknownHostError",
    "backfill_history",
    "build_session",
    "catch_up",
    "clean_column_names",
    "distinct_rows",
    "fetch_responses",
    "flatten_structs",
    "ingest",
    "ingest_declared",
    "ingest_resource",
    "json_records",
    "land_by_day",
    "land_parquet",
    "promote",
    "read_landed_day",
    "read_landed_days",
    "read_quarantine",
    "read_records",
    "read_resource",
    "read_snapshot",
    "refresh",
    "register_raw_table",
    "replace_snapshot",
    "replay_quarantine",
    "restore_catalog",
    "stored_copies",
    "validate_batch",
    "with_ingestion_date",
    "with_landing_keys",
]

# Pickle task-side functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
