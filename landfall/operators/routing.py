"""Route requests to their target table and daily partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.dates import (
    RUN_TIME_ZONE,
    date_parts,
    to_local_date,
    parse_iso_date,
)
from landfall.functions.paths import day_partition_path, table_name_from_path
from landfall.lake import DEFAULT_SYSTEM


def resolve_run_date(time_zone: str = RUN_TIME_ZONE) -> Column:
    """Return ``dt`` unchanged, or the local date of ``requested_at`` if ``dt`` is null or empty."""
    request_date = to_local_date(F.col("requested_at"), time_zone).cast("string")
    return F.when(F.col("dt") != "", F.col("dt")).otherwise(request_date)


def with_landing_keys(
    requests_df: DataFrame, system: str = DEFAULT_SYSTEM, time_zone: str = RUN_TIME_ZONE
) -> DataFrame:
    """Derive each request's target partition from its ``path``, ``dt`` and ``requested_at``.

    Adds ``table_name``, ``landing_date``, zero-padded ``year``, ``month`` and ``day``, a
    ``verdict`` (``bad_date``, ``bad_path`` or ``ok``) and, when ok, the partition ``location``.
    """
    table = F.col("table_name")
    day = F.col("landing_date")
    verdict = (
        F.when(day.isNull(), "bad_date").when(table == "", "bad_path").otherwise("ok")
    )
    return (
        requests_df.withColumn("table_name", table_name_from_path())
        .withColumn("landing_date", parse_iso_date(resolve_run_date(time_zone)))
        .withColumns({**date_parts(day), "verdict": verdict})
        .withColumn(
            "location",
            F.when(F.col("verdict") == "ok", day_partition_path(system, table, day)),
        )
    )
