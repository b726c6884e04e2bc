"""Select the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, plus named aggregates over all the key's rows.

    Uses an aggregation instead of a window, so each task shuffles only one row per key, even for
    hot keys. An aggregate replaces the input column of the same name.
    """
    value_columns = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    return (
        df.groupBy(*keys)
        .agg(
            F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_latest"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select(*keys, "_latest.*", *aggregates)
    )
