"""Municipality matching by normalised name or by shared territorial units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.execution import checkpoint_to_storage
from landfall.functions.values import normalize_name
from landfall.operators.components import connected_components
from landfall.operators.history import LANDING_ORDER, get_current_rows
from landfall.operators.joins import prepare_lookup

_DIVISION_COLUMNS = ["microregion_id", "urbanarea_id"]


def find_duplicate_names(municipalities: DataFrame) -> DataFrame:
    """Find ids within a state whose current names match ignoring case, accents and punctuation.

    Names are matched by grouping on a normalised key, which avoids pairwise comparison.
    """
    state_id = F.col("microregion_state_id").alias("state_id")
    return (
        get_current_rows(municipalities.select("id", "name", state_id, *LANDING_ORDER))
        .filter(F.col("state_id").isNotNull())
        .withColumn("name_key", normalize_name(F.col("name")))
        .filter(F.col("name_key") != "")
        .groupBy("state_id", "name_key")
        .agg(
            F.sort_array(F.collect_list("id")).alias("ids"),
            F.count_distinct("name").alias("spellings"),
        )
        .filter(F.size("ids") > 1)
    )


def comparable_areas(municipalities: DataFrame) -> DataFrame:
    """The smallest groups of municipalities that no micro-region or urban area ever crosses.

    Totals over such areas compare across days and across both divisions. A unit's members are
    linked to its smallest member rather than to each other, so edges grow with the memberships.
    """
    unit_assignments = checkpoint_to_storage(
        municipalities.filter(F.col("id").isNotNull())
        .select("id", *_DIVISION_COLUMNS)
        .distinct()
    )
    memberships = unit_assignments.unpivot(
        "id", _DIVISION_COLUMNS, "division", "unit_id"
    ).dropna()
    min_ids = memberships.groupBy("division", "unit_id").agg(
        F.min("id").alias("anchor")
    )
    edges = memberships.join(prepare_lookup(min_ids), ["division", "unit_id"]).select(
        "id", "anchor"
    )
    components = connected_components(edges).toDF("id", "area_id")
    area_sizes = components.groupBy("area_id").agg(
        (F.count("*") + 1).alias("area_size")
    )
    return (
        unit_assignments.select("id")
        .distinct()
        .join(components, "id", "left")
        .withColumn("area_id", F.coalesce("area_id", "id"))
        .join(prepare_lookup(area_sizes), "area_id", "left")
        .select("id", "area_id", F.coalesce("area_size", F.lit(1)).alias("area_size"))
    )
