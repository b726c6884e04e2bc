"""Column expressions for URLs, table names and date partition paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.dates import date_parts


def join_url(base_url: Column, path: Column) -> Column:
    """Join a base URL and a path with exactly one slash."""
    slash = F.lit("/")
    return F.concat(F.rtrim(base_url, slash), slash, F.ltrim(path, slash))


def table_name_from_path(path: Column | str = "path") -> Column:
    """Return the last path segment as the table name, without query string or trailing slashes."""
    return F.substring_index(
        F.rtrim(F.substring_index(path, "?", 1), F.lit("/")), "/", -1
    )


def day_partition_path(system: str, table: Column, day: Column) -> Column:
    """Build ``SYSTEM/TABLE/year=YYYY/month=MM/day=DD``, relative to the landing zone root."""
    segments = [
        F.concat(F.lit(f"/{name}="), part) for name, part in date_parts(day).items()
    ]
    return F.concat(F.lit(f"{system}/"), table, *segments)


def partition_date_from_path(file_path: Column) -> Column:
    """Extract the partition date from a landed file's path."""
    path_suffix = F.substring_index(file_path, "/", -4)
    template = "year=YYYY/month=MM/day=DD"
    parts = (
        F.substring(path_suffix, template.index(p) + 1, len(p))
        for p in ("YYYY", "MM", "DD")
    )
    return F.concat_ws("-", *parts).cast("date")
