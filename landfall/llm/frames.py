"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Mapping
from functools import cached_property

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.names import exact_column
from landfall.operators import joins

_SMALL_INPUT_BYTES_PER_CORE = 4 * 1024 * 1024


class BroadcastObject:
    """Broadcast a value with its class definition, so executors don't need Landfall installed."""

    def __init__(self, spark: SparkSession, value: object) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self):
        return pickle.loads(self._pickled.value)

    def __getstate__(self) -> dict:
        return {"_pickled": self._pickled}


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting non-text columns in ``others`` to avoid collisions."""
    extra_columns = [
        exact_column(name).alias(f"_{index}")
        for index, name in enumerate(docs.columns)
        if name.lower() != "text"
    ]
    return docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.struct(*extra_columns).alias("others"),
    )


def unpack_extra_columns(
    packed: DataFrame, docs: DataFrame, result_columns: Mapping[str, Column]
) -> DataFrame:
    """Restore the columns of ``docs`` and add ``result_columns``, replacing any of the same name."""
    columns = {
        name.lower(): F.col(
            "text" if name.lower() == "text" else f"others._{index}"
        ).alias(name)
        for index, name in enumerate(docs.columns)
    }
    columns |= {name: column.alias(name) for name, column in result_columns.items()}
    return packed.select(*columns.values())


def repartition_small_input(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition an input too small for Spark to split. Large inputs are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(n_cores, key)
        if size_bytes < n_cores * _SMALL_INPUT_BYTES_PER_CORE
        else df
    )


def join_group_totals(
    rows: DataFrame, totals: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join per-key aggregates back to their rows, handling skewed keys.

    ``totals`` has one row per key, with the group size in ``n``. It is materialized and broadcast
    if small enough. Otherwise, rows with hot keys are salted by ``salt_by``, and only those keys'
    totals are replicated.
    """
    totals, size_bytes = joins.materialize_with_size(totals)
    if size_bytes <= joins.MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(totals), join_key, how)
    n_salts = F.ceil(F.col("n") / joins.ROWS_PER_SALT)
    hot_keys = joins.prepare_lookup(
        totals.filter(n_salts > 1).select(join_key, n_salts.alias("_salts"))
    )
    salt = F.pmod(F.xxhash64(salt_by), F.coalesce("_salts", F.lit(1)))
    salted_rows = (
        rows.join(hot_keys, join_key, "left").withColumn("_salt", salt).drop("_salts")
    )
    replicated_totals = totals.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.join(
        replicated_totals.hint("merge"), [join_key, "_salt"], how
    ).drop("_salt")
