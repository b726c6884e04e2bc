"""The units that landed municipalities name: micro-regions, states and regions."""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.dates import LANDING_DATE
from landfall.functions.values import finite_or_null
from landfall.operators.history import LANDING_ORDER, get_latest_daily_rows
from landfall.operators.joins import join_as_of
from landfall.operators.latest import get_latest_rows

# Hierarchy levels from child to parent, mapped to the prefix of their id and name columns.
LEVELS = {
    "municipality": "",
    "microregion": "microregion_",
    "state": "microregion_state_",
    "region": "microregion_state_region_",
}
_ID_COLUMNS = [f"{prefix}id" for prefix in LEVELS.values()]
_NAME_COLUMNS = [f"{prefix}name" for prefix in LEVELS.values()]


def build_territory_dimension(municipalities: DataFrame) -> DataFrame:
    """Build a dimension of all units, taking each unit's name and parent from its latest row."""
    unit_structs = (
        F.struct(
            F.lit(level).alias("level"),
            F.col(unit_id).alias("unit_id"),
            F.col(name).alias("name"),
            (F.col(parent_id) if parent_id else F.lit(None))
            .cast("bigint")
            .alias("parent_id"),
        )
        for level, unit_id, name, parent_id in zip_longest(
            LEVELS, _ID_COLUMNS, _NAME_COLUMNS, _ID_COLUMNS[1:]
        )
    )
    # Deduplicate by hierarchy path first: only a path's latest row can be the latest for its units.
    latest_paths = get_latest_rows(
        municipalities.select(*_ID_COLUMNS, *_NAME_COLUMNS, *LANDING_ORDER),
        _ID_COLUMNS,
        LANDING_ORDER,
    )
    exploded_units = latest_paths.select(
        F.inline(F.array(*unit_structs)), *LANDING_ORDER
    )
    valid_units = exploded_units.filter(F.col("unit_id").isNotNull())
    return get_latest_rows(valid_units, ["unit_id", "level"], LANDING_ORDER).select(
        "level", "unit_id", "name", "parent_id", F.col(LANDING_DATE).alias("last_seen")
    )


def territory_rollup(municipalities: DataFrame) -> DataFrame:
    """Each day's municipalities, population and area by micro-region, state, region and country.

    A municipality counts once a day however often it was landed. Negative and non-finite values
    are left out of the sums; rows without an id at some level form that level's null unit.
    """
    parent_id_columns = dict(list(zip(LEVELS, _ID_COLUMNS, strict=True))[1:])
    level = F.coalesce(
        *(
            F.when(F.grouping(unit_id) == 0, name)
            for name, unit_id in parent_id_columns.items()
        ),
        F.lit("country"),
    )
    population = F.col("population")
    area = F.col("area_km2")
    return (
        get_latest_daily_rows(
            municipalities.select(*_ID_COLUMNS, population, area, *LANDING_ORDER)
        )
        .groupingSets(
            [
                *([LANDING_DATE, unit_id] for unit_id in parent_id_columns.values()),
                [LANDING_DATE],
            ],
            LANDING_DATE,
            *parent_id_columns.values(),
        )
        .agg(
            level.alias("level"),
            F.coalesce(*parent_id_columns.values()).alias("unit_id"),
            F.count("*").alias("municipalities"),
            F.sum(F.when(population >= 0, population)).alias("population"),
            F.sum(F.when(area >= 0, finite_or_null(area))).alias("area_km2"),
        )
        .drop(*parent_id_columns.values())
    )


def municipalities_with_states(
    municipalities: DataFrame, states: DataFrame
) -> DataFrame:
    """Join each day's municipalities to their latest state record as of that day.

    ``verdict`` holds the reconciliation result: no_state, unknown_state, mismatch or ok.
    """
    state_id, *embedded_columns = (
        LEVELS["state"] + name for name in ("id", "code", "name", "region_id")
    )
    daily_municipalities = get_latest_daily_rows(
        municipalities.select("id", state_id, *embedded_columns, *LANDING_ORDER)
    )
    daily_states = get_latest_daily_rows(states).select(
        F.col("id").alias("state_id"),
        LANDING_DATE,
        F.col(LANDING_DATE).alias("state_date"),
        F.col("code").alias("state_code"),
        F.col("name").alias("state_name"),
        "region_id",
    )
    state_columns = ("state_code", "state_name", "region_id")
    match_status = (
        F.when(F.col("state_id").isNull(), "no_state")
        .when(F.col("state_date").isNull(), "unknown_state")
        .when(F.struct(*embedded_columns) != F.struct(*state_columns), "mismatch")
        .otherwise("ok")
    )
    facts = daily_municipalities.withColumnRenamed(state_id, "state_id")
    return join_as_of(facts, daily_states, "state_id", LANDING_DATE).select(
        LANDING_DATE,
        "id",
        "state_id",
        "state_date",
        *state_columns,
        match_status.alias("verdict"),
    )
