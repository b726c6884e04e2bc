"""Join strategies for skewed keys."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from landfall.execution import written
from landfall.functions.names import exact_column

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT = 10_000
_ROW_OVERHEAD_BYTES = 32


def prepare_lookup(lookup_df: DataFrame) -> DataFrame:
    """Prepare a per-key aggregate to be joined back to rows with potentially skewed keys.

    Spark cannot reliably estimate an aggregate's size, so the lookup is materialized and measured.
    Small lookups are broadcast. Large ones use a sort-merge join that reshuffles both sides, the
    plan shape that adaptive query execution needs to split skewed partitions.
    """
    materialized_df, size_bytes = materialize_with_size(lookup_df)
    return (
        F.broadcast(materialized_df)
        if size_bytes <= MAX_BROADCAST_BYTES
        else materialized_df.hint("merge")
    )


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and estimate its in-memory size in bytes during the same write."""
    row_bytes = reduce(
        add,
        map(_estimate_value_bytes, df.schema),
        F.lit(_ROW_OVERHEAD_BYTES).cast("long"),
    )
    observation = Observation()
    materialized_df = written(df.observe(observation, F.sum(row_bytes).alias("size")))
    return materialized_df, observation.get["size"] or 0


def _estimate_value_bytes(field: StructField) -> Column:
    value = exact_column(field.name)
    if not isinstance(field.dataType, AtomicType):
        value = F.to_json(F.struct(value))
    elif not isinstance(field.dataType, StringType | BinaryType):
        return F.lit(8)
    return 8 + F.coalesce(F.octet_length(value), F.lit(0))


def salted_left_join(
    facts_df: DataFrame, dimension_df: DataFrame, key: str, salt_column: str
) -> DataFrame:
    """Left join two large tables, salting hot keys to spread their fact rows across tasks.

    Each key gets one salt per ``ROWS_PER_SALT`` fact rows, assigned by hashing ``salt_column``.
    Only the dimension rows of hot keys are replicated, once per salt.
    """
    required_salts = F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts")
    hot_keys_df = prepare_lookup(
        facts_df.groupBy(key).agg(required_salts).filter(F.col("_salts") > 1)
    )
    salt_count = F.coalesce("_salts", F.lit(1))
    salted_df = facts_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_column), salt_count)
    )
    replicated_df = dimension_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt", "_salts")


def join_as_of(
    facts_df: DataFrame, versions_df: DataFrame, key: str, day: str
) -> DataFrame:
    """Join each fact to the latest version of its key on or before the fact's day.

    ``versions_df`` must have at most one row per key and day. Versions are forward-filled over the
    distinct (key, day) pairs only, so a window holds at most two rows per calendar day and the
    facts need just one equi-join.
    """
    value_columns = [name for name in versions_df.columns if name not in (key, day)]
    version_structs_df = versions_df.select(
        key, day, F.struct(*value_columns).alias("_version")
    )
    fact_keys_df = facts_df.select(key, day).distinct()
    is_fact_row = F.col("_version").isNull()
    fill_window = (
        Window.partitionBy(key)
        .orderBy(day, is_fact_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    lookup_df = (
        version_structs_df.unionByName(fact_keys_df, allowMissingColumns=True)
        .withColumn("_in_force", F.last("_version", ignorenulls=True).over(fill_window))
        .filter(is_fact_row)
        .select(key, day, "_in_force.*")
    )
    return facts_df.join(prepare_lookup(lookup_df), [key, day], "left")
