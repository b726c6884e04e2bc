"""Infer landing schemas for any number of tables from their payload profiles."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from landfall.functions.kinds import (
    ELEMENT,
    MAX_DECIMAL_DIGITS,
    KeyPath,
    Kind,
    parse_json_pointer,
)
from landfall.functions.payloads import MAX_KEY_LENGTH
from landfall.operators.records import RecordLayout, SourceField

# An array with more nested paths than this is assumed to have dynamic keys and lands as JSON text.
MAX_TYPED_POSITIONS = 1000

# A column takes the type of the first entry that covers all of its kinds. No entry loses precision.
_SCALAR_TYPES = (
    (Kind.TEXT, StringType()),
    (Kind.BOOLEAN, BooleanType()),
    (Kind.BIGINT, LongType()),
    (Kind.SMALL_INTEGER | Kind.FRACTION, DoubleType()),
    (Kind.BIGINT | Kind.DECIMAL_INTEGER, DecimalType(MAX_DECIMAL_DIGITS, 0)),
)


def infer_layouts(
    profiled: DataFrame, pinned: Mapping[str, StructType] | None = None
) -> dict[str, RecordLayout]:
    """Infer a layout per ``table_name`` by merging the ``profile`` of its accepted payloads.

    All payloads are used without sampling, and all tables share one aggregation. Top-level fields
    come first, then nested fields, each in key order. A parent object that is null in some records
    does not get its own column. ``pinned`` maps tables to flat columns that are always included
    with the given type, regardless of the day's payloads.
    """
    rows_by_table = defaultdict(list)
    for row in _aggregate_field_shapes(profiled).collect():
        rows_by_table[row.table_name].append(row)
    return {
        table: _build_layout(rows, (pinned or {}).get(table, ()))
        for table, rows in rows_by_table.items()
    }


def _aggregate_field_shapes(profiled: DataFrame) -> DataFrame:
    """Return one row per table and field, with the kinds of the field and its nested array paths."""
    group_keys = ["table_name", "field_path"]
    fields_df = profiled.select(
        "table_name", F.inline(F.concat("profile.fields", "profile.structure"))
    )
    base_path = F.substring_index("field_path", "/~*", 1)
    return (
        fields_df.groupBy(group_keys)
        .agg(
            F.bit_or("kinds").alias("kinds"),
            F.collect_set("column_name").alias("names"),
        )
        .withColumns({"field_path": base_path, "position": F.col("field_path")})
        # The field's own path sorts first. Keep one extra path to detect arrays that are too wide.
        .withColumn(
            "number",
            F.row_number().over(Window.partitionBy(group_keys).orderBy("position")),
        )
        .filter(F.col("number") <= MAX_TYPED_POSITIONS)
        .groupBy(group_keys)
        .agg(
            F.max(F.get("names", 0)).alias("name"),
            F.collect_list(F.struct("position", "kinds")).alias("positions"),
        )
    )


def _build_layout(rows: Sequence[Row], pinned: Iterable[StructField]) -> RecordLayout:
    rows_by_path = {parse_json_pointer(row.field_path): row for row in rows}
    kinds_by_path = {
        path: dict(row.positions)[row.field_path] for path, row in rows_by_path.items()
    }
    value_paths = {
        path for path, kinds in kinds_by_path.items() if kinds != Kind.OBJECT
    }
    field_paths = value_paths - {
        path
        for path in _get_parent_paths(value_paths)
        if _is_never_filled(kinds_by_path.get(path, 0))
    }
    object_paths = _get_parent_paths(kinds_by_path) | {
        path for path, kinds in kinds_by_path.items() if kinds & Kind.OBJECT
    }
    names = {path: rows_by_path[path].name for path in field_paths}

    shapes = defaultdict(lambda: defaultdict(int))
    for path, name in names.items():
        for pointer, kinds in rows_by_path[path].positions:
            subpath = parse_json_pointer(pointer)[len(path) :]
            shapes[name][subpath] |= kinds if subpath else kinds & ~Kind.OBJECT
    types = {
        name: _infer_type_at(shape, ()) if len(shape) < MAX_TYPED_POSITIONS else None
        for name, shape in shapes.items()
    }

    # Only pinned types that differ from the inferred type need per-value validation.
    type_overrides = {
        field.name: field.dataType
        for field in pinned
        if types.get(field.name) != field.dataType
    }
    names |= {(name,): name for name in type_overrides if name not in types}
    types |= type_overrides

    def build_source_field(keys: KeyPath) -> SourceField:
        name = names[keys]
        return SourceField(
            keys,
            name,
            types[name],
            name in type_overrides,
            or_object=keys in object_paths,
        )

    max_path_bytes = max(
        len(pointer.encode()) for row in rows for pointer, _ in row.positions
    )
    sorted_paths = sorted(names, key=lambda keys: (len(keys) > 1, keys))
    return RecordLayout(
        list(map(build_source_field, sorted_paths)),
        has_long_keys=max_path_bytes > MAX_KEY_LENGTH,
    )


def _get_parent_paths(paths: Iterable[KeyPath]) -> set[KeyPath]:
    return {path[:depth] for path in paths for depth in range(1, len(path))}


def _is_never_filled(kinds: int) -> bool:
    return not kinds & ~(Kind.NULL | Kind.OBJECT)


def _infer_type_at(shape: Mapping[KeyPath, int], subpath: KeyPath) -> DataType | None:
    """Infer the type at ``subpath`` within a column, or return None if no Parquet type fits."""
    kinds = shape.get(subpath, 0) & ~Kind.NULL
    if kinds == Kind.LIST:
        element_type = _infer_type_at(shape, (*subpath, ELEMENT))
        return None if element_type is None else ArrayType(element_type)
    if kinds == Kind.OBJECT:
        keys = sorted(path[-1] for path in shape if path[:-1] == subpath)
        field_types = {key: _infer_type_at(shape, (*subpath, key)) for key in keys}
        if None in field_types.values() or not _can_name_struct_fields(keys):
            return None
        return StructType([StructField(*field) for field in field_types.items()])
    return next(
        (
            data_type
            for allowed_kinds, data_type in _SCALAR_TYPES
            if not kinds & ~allowed_kinds
        ),
        None,
    )


def _can_name_struct_fields(keys: list[str]) -> bool:
    """Check whether the keys are usable as struct field names.

    Keys inside arrays are not sanitized. Spark ignores their case and would expand ``${...}``.
    """
    valid_names = {key.lower() for key in keys if key and "${" not in key}
    return 0 < len(valid_names) == len(keys)
