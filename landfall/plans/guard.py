"""Completeness checks that prevent a partial load from overwriting a full bronze table."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.dates import LANDING_DATE
from landfall.lake import Lake
from landfall.operators.snapshot import build_bronze_snapshot
from landfall.sinks.catalog import replace_snapshot
from landfall.sinks.versioned import overwrite_versioned_table

MIN_COMPLETENESS_RATIO = Fraction(9, 10)

_DECISIONS_TYPE = (
    "array<struct<landing_date: date, ids: bigint, baseline_ids: bigint, promoted: boolean, "
    "serving_date: date>>"
)


def decide_promotions(
    landed_df: DataFrame, key: str = "id", min_ratio: Fraction = MIN_COMPLETENESS_RATIO
) -> DataFrame:
    """Decide for each landed day, oldest first, whether it is complete enough to promote.

    A day passes if its distinct key count (``ids``) is at least ``min_ratio`` times that of the
    last promoted day (``baseline_ids``). Counting keys rather than rows prevents duplicates from
    reruns from masking a partial load. ``serving_date`` is the day that bronze would serve. Each
    decision depends on the previous one, so they are computed by folding over an array with one
    small entry per calendar day.
    """

    def append_decision(decisions: Column, current: Column) -> Column:
        previous = F.try_element_at(decisions, F.lit(-1))
        baseline = F.when(previous["promoted"], previous["ids"]).otherwise(
            previous["baseline_ids"]
        )
        meets_threshold = (
            current["ids"] * min_ratio.denominator >= baseline * min_ratio.numerator
        )
        promoted = baseline.isNull() | meets_threshold
        serving_date = F.when(promoted, current[LANDING_DATE]).otherwise(
            previous["serving_date"]
        )
        decision = F.struct(
            current[LANDING_DATE], current["ids"], baseline, promoted, serving_date
        )
        return F.concat(decisions, F.array(decision).cast(_DECISIONS_TYPE))

    return (
        landed_df.groupBy(LANDING_DATE)
        .agg(F.count_distinct(key).alias("ids"))
        .agg(F.sort_array(F.collect_list(F.struct(LANDING_DATE, "ids"))).alias("days"))
        .select(
            F.inline(
                F.aggregate("days", F.array().cast(_DECISIONS_TYPE), append_decision)
            )
        )
    )


def promote_latest_complete_day(
    landed_df: DataFrame,
    lake: Lake,
    table: str,
    key: str = "id",
    min_ratio: Fraction = MIN_COMPLETENESS_RATIO,
) -> DataFrame:
    """Promote the latest day that passes the completeness check and return the stored decisions."""
    decisions = overwrite_versioned_table(
        decide_promotions(landed_df, key, min_ratio), lake.folder("decisions", table)
    )
    serving_date = decisions.agg(F.max("serving_date")).first()[0]
    if serving_date:
        records = landed_df.filter(F.col(LANDING_DATE) == serving_date).drop(
            LANDING_DATE
        )
        replace_snapshot(build_bronze_snapshot(records, serving_date), lake, table)
    return decisions
