"""Parse a column of JSON payloads into records without a shuffle.

Typed columns are parsed with ``from_json``. Python UDFs handle only what it would alter or cannot
parse: raw record text, mixed-type values, and fields with very deep nesting or very long keys.
"""

from __future__ import annotations

import io
import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from landfall.functions.decoding import decode_records, iter_records_with_text
from landfall.functions.kinds import MAX_TYPED_DEPTH
from landfall.functions.mixed import canonical_text, mixed_field
from landfall.functions.names import column_name, validate_column_names
from landfall.functions.payloads import STRICT_JSON, has_records, no_records_reason
from landfall.functions.values import make_arrow_udf, distinct_texts
from landfall.operators.flatten import get_leaf_fields

_RECORD_TYPE = pa.struct(
    {"record_json": pa.string(), "key_count": pa.int32(), "id": pa.int64()}
)
_SPLIT_RESULT_TYPE = pa.struct(
    {"verdict": pa.string(), "records": pa.list_(_RECORD_TYPE)}
)
_RECORDS_PER_CHUNK = 256


def split_payloads(payloads_df: DataFrame) -> DataFrame:
    """Validate and split each ``body`` in one pass, adding ``verdict`` and a ``records`` array.

    The verdict is ok, empty, not_records, malformed or unreadable. Each record contains its
    unmodified text in ``record_json``, its ``key_count``, and its ``id`` if it is a 64-bit integer.
    """
    split_df = payloads_df.withColumn(
        "_split", make_arrow_udf(_split_bodies, _SPLIT_RESULT_TYPE)("body")
    )
    return split_df.withColumns(
        {name: F.col("_split")[name] for name in _SPLIT_RESULT_TYPE.names}
    ).drop("_split")


def json_records(
    payloads_df: DataFrame, schema: StructType | str | None = None, strict: bool = False
) -> DataFrame:
    """Explode ``body`` into one row per record, with a 1-based ``record_no``.

    Each record is returned as text in ``record_json`` or, if ``schema`` is given, as that schema's
    nested columns. Empty payloads produce no rows. Invalid payloads are dropped, or fail the job
    if ``strict`` is set. Use :func:`split_payloads` to report on both cases.
    """
    record_texts = F.col("records.record_json")
    verdict = F.col("verdict")
    if strict:
        metadata_json = F.to_json(F.struct(*payloads_df.drop("body").columns))
        error_message = F.concat(
            F.lit("Payload is "), verdict, F.lit(": "), metadata_json
        )
        record_texts = F.when(verdict.isin("ok", "empty"), record_texts).otherwise(
            F.raise_error(error_message)
        )
    records_df = _explode_with_record_no(
        split_payloads(payloads_df), F.posexplode(record_texts), "record_json"
    )
    records_df = records_df.drop("body", *_SPLIT_RESULT_TYPE.names)
    if schema is None:
        return records_df
    parsed = F.from_json("record_json", _as_struct(schema), STRICT_JSON)
    return (
        records_df.withColumn("record_json", parsed)
        .select("*", "record_json.*")
        .drop("record_json")
    )


@dataclass(frozen=True)
class SourceField:
    """Mapping from a key path in a record to its output column and type.

    A ``data_type`` of None marks a mixed-type column. ``declared`` means the type was specified
    rather than inferred, so values of any other JSON type become null. ``or_object`` means some
    records have an object at this path; such objects are not treated as values of this field.
    """

    keys: tuple[str, ...]
    name: str
    data_type: DataType | None
    declared: bool = False
    or_object: bool = False

    @property
    def column(self) -> StructField:
        if self.data_type is None:
            return mixed_field(self.name)
        return StructField(self.name, self.data_type)


@dataclass
class _FieldNode:
    """A node in a record's field tree: either a leaf field or a parent of other nodes."""

    source: SourceField | None = None
    children: dict[str, _FieldNode] = field(
        default_factory=lambda: defaultdict(_FieldNode)
    )

    @classmethod
    def tree(cls, sources: Sequence[SourceField]) -> _FieldNode:
        root = cls()
        for source in sources:
            reduce(lambda node, key: node.children[key], source.keys, root).source = (
                source
            )
        return root

    @property
    def is_variant(self) -> bool:
        """Whether each value needs a JSON type check because ``from_json`` would coerce it."""
        return (
            bool(self.source)
            and self.source.declared
            and _allows_coercion(self.source.data_type)
        )

    def parsed_type(self, numbered: bool = False) -> DataType:
        if self.source:
            return VariantType() if self.is_variant else self.source.column.dataType
        return StructType(
            [
                StructField(
                    f"_{index}" if numbered else key, child.parsed_type(numbered)
                )
                for index, (key, child) in enumerate(self.children.items())
            ]
        )

    def parse(self, body: Column, options: dict[str, str]) -> Column:
        """Parse ``body`` into an array of structs with positional field names.

        Spark resolves names case-insensitively, so ``Total`` and ``total`` would be ambiguous.
        """
        records = F.from_json(body, ArrayType(self.parsed_type()), options)
        return records.cast(ArrayType(self.parsed_type(numbered=True)))

    def read(self, value: Column) -> Iterator[tuple[str, Column]]:
        if self.source:
            yield self.source.name, (
                _from_variant(value, self.source) if self.is_variant else value
            )
        for index, child in enumerate(self.children.values()):
            yield from child.read(value[f"_{index}"])


class RecordLayout:
    """Mapping from a table's record fields to flat columns with sanitized names."""

    def __init__(
        self, sources: Sequence[SourceField], has_long_keys: bool = False
    ) -> None:
        """Set ``has_long_keys`` if some payloads have keys too long for Spark's JSON parser."""
        self.signature = tuple(sources), has_long_keys
        self.schema = StructType(
            list({source.name: source.column for source in sources}.values())
        )
        # A struct cannot represent a path that is a leaf in one record and an object in another.
        polymorphic_paths = {source.keys for source in sources if source.or_object}

        def is_spark_parsable(source: SourceField) -> bool:
            keys = source.keys
            if has_long_keys or source.data_type is None or len(keys) > MAX_TYPED_DEPTH:
                return False
            return polymorphic_paths.isdisjoint(
                keys[:depth] for depth in range(1, len(keys) + 1)
            )

        self._regular = _FieldNode.tree(
            [source for source in sources if is_spark_parsable(source)]
        )
        self._irregular = [
            source for source in sources if not is_spark_parsable(source)
        ]
        self._extracted = _FieldNode.tree(
            [
                replace(source, keys=(str(index),))
                for index, source in enumerate(self._irregular)
            ]
        )

    @classmethod
    def declared(cls, schema: StructType | str) -> RecordLayout:
        """Build a layout from a nested schema whose field names exactly match the JSON keys."""
        fields = get_leaf_fields(_as_struct(schema).toNullable())
        validate_column_names((column_name(keys), keys) for keys, _ in fields)
        return cls(
            [
                SourceField(keys, column_name(keys), data_type, True)
                for keys, data_type in fields
            ]
        )

    def parse(self, body: Column) -> Column:
        """Parse a payload into an array of records in the format :meth:`flatten` expects."""
        records = self._regular.parse(body, STRICT_JSON)
        sources = self._irregular
        if not sources:
            return records
        extract_udf = make_arrow_udf(
            lambda bodies: _extract_fields(bodies, sources), pa.string()
        )
        json_options = STRICT_JSON | {"allowNonNumericNumbers": "true"}
        extracted = self._extracted.parse(extract_udf(body), json_options)
        regular = [records.alias("regular")] if self._regular.children else []
        return F.arrays_zip(*regular, extracted.alias("extracted"))

    def flatten(self, record: Column) -> Column:
        """Flatten a parsed record into a struct matching :attr:`schema`.

        Different spellings of a column's key are coalesced; each payload uses only one of them.
        """
        values = [*self._regular.read(record["regular"] if self._irregular else record)]
        values_by_column = {name: [] for name in self.schema.names}
        for name, value in [*values, *self._extracted.read(record["extracted"])]:
            values_by_column[name].append(value)
        return F.struct(
            *(F.coalesce(*values) for values in values_by_column.values())
        ).cast(self.schema)

    def columns(self, record: Column) -> list[Column]:
        """Return a flattened record's columns, with metadata marking the mixed-type ones."""
        return [
            record[column.name].alias(column.name, metadata=column.metadata)
            for column in self.schema
        ]


def flatten_schema(schema: StructType | str) -> StructType:
    """Return the flat landing schema for a nested record schema."""
    return RecordLayout.declared(schema).schema


def parse_flat_records(payloads_df: DataFrame, layout: RecordLayout) -> DataFrame:
    """Explode an already validated ``body`` into ``record_no`` and the flat struct ``record``."""
    parsed = _require_parsed(layout.parse(F.col("body")))
    records_df = _explode_with_record_no(
        payloads_df, F.posexplode(parsed), "record"
    ).drop("body")
    return records_df.withColumn("record", layout.flatten(F.col("record")))


def parse_and_validate_records(
    payloads_df: DataFrame, layout: RecordLayout
) -> DataFrame:
    """Parse and validate raw payloads in one pass.

    An accepted payload produces one row per record, with ``verdict`` ok, ``record_no``, the flat
    struct ``record`` and a null ``body``. A rejected payload produces a single row that retains
    its body. Its verdict is its ``failure`` value, malformed, empty, not_records, or all_null if
    every field in the layout is null.
    """
    body = F.col("body")
    parsed = F.col("parsed")
    is_accepted = F.col("verdict") == "ok"
    all_null_record = F.from_json(F.lit("{}"), layout.schema)
    verdict = (
        F.when(F.col("failure").isNotNull(), F.col("failure"))
        .when(parsed.isNull(), no_records_reason(body))
        .when(F.exists(parsed, lambda record: record != all_null_record), "ok")
        .otherwise("all_null")
    )
    flattened = F.transform(layout.parse(body), layout.flatten)
    validated_df = (
        payloads_df.withColumn("parsed", F.when(has_records(body), flattened))
        # The generator blocks pushdown of filters on the verdict, which would reparse the body.
        .withColumn("verdict", F.explode(F.array(verdict))).withColumn(
            "body", F.when(~is_accepted, body)
        )
    )
    return _explode_with_record_no(
        validated_df, F.posexplode_outer(F.when(is_accepted, parsed)), "record"
    ).drop("parsed")


def _require_parsed(parsed: Column) -> Column:
    return F.coalesce(
        parsed, F.raise_error("Spark's JSON parser failed on an accepted payload")
    )


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _explode_with_record_no(
    payloads_df: DataFrame, explode_expr: Column, name: str
) -> DataFrame:
    exploded_df = payloads_df.select("*", explode_expr.alias("record_no", name))
    return exploded_df.withColumn("record_no", F.col("record_no") + 1)


def _split_bodies(bodies: pa.Array) -> pa.Array:
    def build_record_row(record: dict, text: str) -> tuple[str, int, int | None]:
        key = record.get("id")
        return (
            text,
            len(record),
            key if type(key) is int and -(2**63) <= key < 2**63 else None,
        )

    def split_body(body: str) -> tuple[str, list[tuple]]:
        try:
            return "ok", [
                build_record_row(*record_with_text)
                for record_with_text in iter_records_with_text(body)
            ]
        except (ValueError, RecursionError):
            return decode_records(body)[1], []

    distinct_bodies, indices = distinct_texts(bodies)
    return pa.array(map(split_body, distinct_bodies), _SPLIT_RESULT_TYPE).take(indices)


def _extract_fields(bodies: pa.Array, sources: Sequence[SourceField]) -> pa.Array:
    """Extract ``sources`` from each body into a JSON array of flat records keyed by field index."""

    def get_field_value(value: object, source: SourceField) -> object:
        for key in source.keys:
            if type(value) is not dict:
                return None
            value = value.get(key)
        if type(value) is dict:
            return None
        return canonical_text(value) if source.data_type is None else value

    def serialize_records(records: Iterable[dict]) -> bytes:
        flat_records = (
            dict(enumerate(get_field_value(record, source) for source in sources))
            for record in records
        )
        buffer = io.BytesIO()
        for chunk in batched(flat_records, _RECORDS_PER_CHUNK):
            buffer.write(b"," if buffer.tell() else b"[")
            buffer.write(json.dumps(chunk, default=float)[1:-1].encode())
        buffer.write(b"]" if buffer.tell() else b"[]")
        return buffer.getvalue()

    def extract_from_body(body: str) -> bytes:
        return decode_records(body, serialize_records)[0]

    distinct_bodies, indices = distinct_texts(bodies)
    return pa.array(map(extract_from_body, distinct_bodies), pa.string()).take(indices)


def _from_variant(value: Column, source: SourceField) -> Column:
    matches_type = F.schema_of_variant(value).rlike(
        rf"\A({_variant_type_pattern(source.data_type)})\z"
    )
    return F.when(matches_type, value.try_cast(source.data_type))


def _allows_coercion(data_type: DataType) -> bool:
    """Check whether ``from_json`` would coerce values of other JSON types to this type."""
    return not isinstance(data_type, IntegralType | BooleanType)


def _variant_type_pattern(data_type: DataType) -> str:
    """Return a regex matching the ``schema_of_variant`` results compatible with this type."""
    match data_type:
        case ArrayType():
            return f"ARRAY<(VOID|{_variant_type_pattern(data_type.elementType)})>"
        case StructType() | MapType():
            return "(?s:OBJECT<.*>)"
        case BooleanType():
            return "BOOLEAN"
        case IntegralType():
            return "BIGINT"
        case FractionalType():
            return r"BIGINT|DOUBLE|DECIMAL\([0-9,]+\)"
    return "STRING"
