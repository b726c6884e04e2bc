"""Data quality for daily snapshots: rule checks, column profiles and cardinality estimates."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from landfall.functions.dates import LANDING_DATE
from landfall.functions.values import finite_or_null, names_where
from landfall.operators.history import select_dated_records
from landfall.operators.snapshot import distinct_rows

# 2**14 sketch entries: exact up to that many values, then a standard error of 0.8 percent.
SKETCH_SIZE_LOG2 = 14


def split_by_rules(
    landed_df: DataFrame, rules: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split each day's distinct records into valid rows and invalid rows with their ``reasons``.

    A rule is a predicate that is true for an invalid record; null is treated as false. Rows are
    split before deduplication, so each record is shuffled only once across both outputs.
    """
    records_df = select_dated_records(landed_df)
    is_invalid = F.coalesce(reduce(operator.or_, rules.values()), F.lit(False))
    invalid_df = distinct_rows(records_df.filter(is_invalid)).withColumn(
        "reasons", names_where(rules)
    )
    return distinct_rows(records_df.filter(~is_invalid)), invalid_df


def profile_columns(landed_df: DataFrame) -> DataFrame:
    """Compute exact null counts, distinct counts, min/max and max length per day and column.

    Records are deduplicated, unpivoted and counted per value, which collapses low-cardinality
    columns before the shuffle and distributes the rest evenly. The unpivot uses one value column
    per data type to preserve types.
    """
    snapshots_df = distinct_rows(select_dated_records(landed_df))
    fields = snapshots_df.drop(LANDING_DATE).schema
    types = dict.fromkeys(field.dataType for field in fields)
    value_columns = {
        data_type: f"value_{index}" for index, data_type in enumerate(types)
    }

    def build_stack_row(field: StructField) -> list[Column]:
        value_by_type = {field.dataType: F.col(field.name)}
        return [
            F.lit(field.name),
            *(
                value_by_type.get(data_type, F.lit(None).cast(data_type))
                for data_type in value_columns
            ),
        ]

    def get_columns_of_type(type_class: type[DataType]) -> list[Column]:
        return [
            F.col(name)
            for data_type, name in value_columns.items()
            if isinstance(data_type, type_class)
        ]

    unpivoted = F.stack(
        F.lit(len(fields)),
        *(expr for field in fields for expr in build_stack_row(field)),
    )
    is_null = reduce(operator.and_, map(F.isnull, value_columns.values()))
    numeric_value = finite_or_null(
        F.coalesce(F.lit(None), *get_columns_of_type(NumericType)).cast("double")
    )
    lengths = [
        *map(F.length, get_columns_of_type(StringType)),
        *map(F.array_size, get_columns_of_type(ArrayType)),
    ]
    return (
        snapshots_df.select(
            LANDING_DATE, unpivoted.alias("column_name", *value_columns.values())
        )
        .groupBy(LANDING_DATE, "column_name", *value_columns.values())
        .count()
        .groupBy(LANDING_DATE, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_null, F.col("count")).otherwise(0)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_values"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            F.max(F.coalesce(F.lit(None).cast("int"), *lengths)).alias("max_length"),
        )
    )


def approx_distinct_counts(landed_df: DataFrame, key: str = "id") -> DataFrame:
    """Count rows and estimate distinct keys and records, per day and overall (``period`` 'all').

    A single scan builds fixed-size daily theta sketches, which are merged for the total. Their
    estimates depend only on the set of values, not on row order or duplicates.
    """
    records_df = select_dated_records(landed_df)
    record_hash = F.xxhash64(
        *_null_safe_hash_inputs(records_df.drop(LANDING_DATE).schema)
    )

    def estimate_distinct(sketch_column: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_union_agg(sketch_column, SKETCH_SIZE_LOG2)
        )

    return (
        records_df.select(LANDING_DATE, key, record_hash.alias("record_hash"))
        .groupBy(LANDING_DATE)
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg(key, SKETCH_SIZE_LOG2).alias("ids"),
            F.theta_sketch_agg("record_hash", SKETCH_SIZE_LOG2).alias("records"),
        )
        .withColumn(
            "period",
            F.explode(F.array(F.col(LANDING_DATE).cast("string"), F.lit("all"))),
        )
        .groupBy("period")
        .agg(
            F.sum("rows").alias("raw_rows"),
            estimate_distinct("ids").alias("approx_ids"),
            estimate_distinct("records").alias("approx_records"),
        )
    )


def _null_safe_hash_inputs(schema: StructType) -> list[Column]:
    """Build hash inputs that distinguish (null, 1) from (1, null), as Spark's hashes skip nulls."""
    nested_columns = [
        field.name for field in schema if not isinstance(field.dataType, AtomicType)
    ]
    return [
        *map(F.col, schema.names),
        *map(F.isnull, schema.names),
        *(F.col(name).cast("string") for name in nested_columns),
    ]
