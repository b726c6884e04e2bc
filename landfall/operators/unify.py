"""Lossless schema unification for DataFrames with conflicting column types."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from landfall.functions.mixed import as_mixed, is_mixed, mixed_field
from landfall.functions.names import exact_column

FLOAT_TYPES = (FloatType, DoubleType)
# Up to this magnitude, integers are exact as doubles and whole doubles serialize without rounding.
_MAX_EXACT_DOUBLE_INT = 2**53


def infer_common_schema(
    dfs: Sequence[DataFrame], integer_columns: Iterable[str] = ()
) -> StructType:
    """Return the union of the DataFrames' columns, each with a type that preserves its values.

    Type conflicts resolve to the first stored type that every value casts to losslessly, preferring
    integral types. A single aggregation checks all conflicting columns. If no type qualifies, the
    column uses the mixed type. Columns in ``integer_columns`` are forced to bigint, and values that
    do not fit become null.
    """
    stored_types = get_stored_types(dfs)
    stored_types |= {name: [StructField(name, LongType())] for name in integer_columns}
    candidates = [
        field
        for fields in stored_types.values()
        if len(fields) > 1 and not any(map(is_mixed, fields))
        for field in fields
    ]
    lossy_fields = [candidates[index] for index in _find_lossy_casts(dfs, candidates)]

    def resolve_field(name: str, fields: list[StructField]) -> StructField:
        lossless = [field for field in fields if field not in lossy_fields]
        return (
            mixed_field(name)
            if not lossless or any(map(is_mixed, fields))
            else lossless[0]
        )

    return StructType([resolve_field(*column) for column in stored_types.items()])


def get_stored_types(dfs: Sequence[DataFrame]) -> dict[str, list[StructField]]:
    """Return each column's distinct types across the DataFrames, in order of preference."""
    stored_types = defaultdict(list)
    for field in (field for df in dfs for field in df.schema.toNullable()):
        plain = StructField(field.name, field.dataType)
        field, seen = (
            mixed_field(field.name) if is_mixed(field) else plain
        ), stored_types[field.name]
        if field not in seen and field.dataType != NullType():
            seen.append(field)

    def sort_key(field: StructField) -> tuple[bool, str]:
        return not isinstance(field.dataType, IntegralType), type_name(field)

    return {
        name: sorted(fields, key=sort_key) or [StructField(name, StringType())]
        for name, fields in stored_types.items()
    }


def type_name(field: StructField) -> str:
    return "mixed" if is_mixed(field) else field.dataType.simpleString()


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to a schema from :func:`infer_common_schema`, adding missing columns as null."""
    source_fields = {field.name: field for field in df.schema.toNullable()}

    def conform_column(target_field: StructField) -> Column:
        if target_field.name not in source_fields:
            return F.lit(None).cast(target_field.dataType)
        value = exact_column(target_field.name)
        source_field = source_fields[target_field.name]
        if is_mixed(target_field):
            return as_mixed(value, source_field)
        return _cast_value(value, source_field.dataType, target_field.dataType)

    return df.select(
        *(conform_column(f).alias(f.name, metadata=f.metadata) for f in schema)
    )


def union_with_schema(
    dfs: Sequence[DataFrame], schema: StructType | None = None
) -> DataFrame:
    """Union the DataFrames under ``schema``, which defaults to :func:`infer_common_schema`."""
    schema = infer_common_schema(dfs) if schema is None else schema
    conformed_dfs = (
        df if df.schema == schema else conform_to_schema(df, schema) for df in dfs
    )
    return reduce(DataFrame.union, conformed_dfs)


def _find_lossy_casts(
    dfs: Sequence[DataFrame], candidates: Sequence[StructField]
) -> list[int]:
    """Return the indices of the candidate fields that some value cannot be cast to losslessly."""
    lossy_dfs = []
    for df in dfs:
        source_types = {field.name: field.dataType for field in df.schema.toNullable()}
        checks = [
            F.when(
                ~_is_lossless_cast(
                    exact_column(field.name), source_types[field.name], field.dataType
                ),
                index,
            )
            for index, field in enumerate(candidates)
            if source_types.get(field.name, field.dataType) != field.dataType
        ]
        if checks:
            lossy_dfs.append(df.select(F.explode(F.array(*checks))).dropna())
    return (
        [row[0] for row in reduce(DataFrame.union, lossy_dfs).distinct().collect()]
        if lossy_dfs
        else []
    )


def _is_lossless_cast(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    match source_type, target_type:
        case _ if source_type == target_type:
            return F.lit(True)
        case ArrayType(elementType=source), ArrayType(elementType=target):
            is_lossless = F.forall(
                value, lambda element: _is_lossless_cast(element, source, target)
            )
        case StructType(), StructType():
            targets = defaultdict(
                NullType, {field.name: field.dataType for field in target_type}
            )
            field_checks = (
                _is_lossless_cast(value[f.name], f.dataType, targets[f.name])
                for f in source_type
            )
            is_lossless = F.array_min(F.array(*field_checks))
        case NumericType(), NumericType():
            is_lossless = (
                value.try_cast(target_type).try_cast(source_type).eqNullSafe(value)
            )
            if isinstance(source_type, FLOAT_TYPES) != isinstance(
                target_type, FLOAT_TYPES
            ):
                is_lossless &= value.between(
                    -_MAX_EXACT_DOUBLE_INT, _MAX_EXACT_DOUBLE_INT
                )
        case _:
            is_lossless = F.lit(False)
    return value.isNull() | is_lossless


def _cast_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    match source_type, target_type:
        case _ if source_type == target_type:
            return value
        case ArrayType(elementType=source), ArrayType(elementType=target):
            return F.transform(
                value, lambda element: _cast_value(element, source, target)
            )
        case StructType(), StructType():
            source_fields = {
                field.name: (value[field.name], field.dataType) for field in source_type
            }
            null_field = F.lit(None), NullType()
            cast_fields = (
                _cast_value(*source_fields.get(f.name, null_field), f.dataType)
                for f in target_type
            )
            return F.when(value.isNotNull(), F.struct(*cast_fields).cast(target_type))
        case FloatType() | DoubleType(), IntegralType():
            # A plain cast would clamp 2**63 to the maximum bigint and truncate fractions.
            return F.when(
                (value < 2.0**63) & (value % 1 == 0), value.try_cast(target_type)
            )
        case NumericType(), NumericType():
            return value.try_cast(target_type)
    return F.lit(None).cast(target_type)
