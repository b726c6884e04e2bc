"""Run date helpers. Column expressions are independent of the session time zone and the clock."""

from __future__ import annotations

import re
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_TIME_ZONE = "America/Sao_Paulo"
LANDING_DATE = "landing_date"
# Internal run date column. Cleaned source column names never contain spaces, so it cannot collide.
ROUTING_DAY = "run date"
DATE_PARTS = ("year", "month", "day")

_ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def resolve_run_date(value: date | str | None, time_zone: str = RUN_TIME_ZONE) -> date:
    """Resolve a date or ``YYYY-MM-DD`` string to a date, defaulting to today in ``time_zone``.

    Call this once per job and pass the result to every step, so backfills and runs that cross
    midnight use the same date to write, read and stamp rows.
    """
    if not value:
        return datetime.now(ZoneInfo(time_zone)).date()
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    if not re.fullmatch(_ISO_DATE, value):
        raise ValueError(f"A run date must be written YYYY-MM-DD, not {value!r}")
    return date.fromisoformat(value)


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from year, month and day digit strings, returning null if it is invalid."""
    return F.when(
        year != "0000", F.concat(year, F.lit("-"), month, F.lit("-"), day)
    ).try_cast("date")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, returning null for anything else."""
    return F.when(text.rlike(rf"\A(?!0000){_ISO_DATE}\z"), text.try_cast("date"))


def to_local_date(utc_time: Column, time_zone: str = RUN_TIME_ZONE) -> Column:
    """Convert a UTC ``timestamp_ntz`` to its calendar date in ``time_zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_time).cast("date")


def date_parts(day: Column) -> dict[str, Column]:
    """Return year, month and day as the zero-padded strings used in partition paths."""
    return {
        "year": F.lpad(F.year(day).cast("string"), 4, "0"),
        "month": F.lpad(F.month(day).cast("string"), 2, "0"),
        "day": F.lpad(F.dayofmonth(day).cast("string"), 2, "0"),
    }
