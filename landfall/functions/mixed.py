"""Mixed-type columns, which store values of different JSON types as canonical strings.

Numbers are serialized without exponents or redundant zeros, and arrays as compact JSON with sorted
keys and null object members omitted. Strings are unchanged unless they could be mistaken for
another type, in which case they are wrapped in double quotes. Two canonical strings are therefore
equal if and only if their values are equal, regardless of which run wrote them.
A column comment, preserved by both Parquet and the catalog, distinguishes mixed-type columns from
plain string columns.
"""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegralType,
    NullType,
    StringType,
    StructField,
)

from landfall.functions.decoding import sanitize_surrogates
from landfall.functions.values import make_arrow_udf

_MIXED_METADATA = {"comment": "JSON values of several kinds, as canonical text"}
_JSON_LIKE_PATTERN = r'["\[{](?s:.*)|true|false|NaN|-?Infinity|-?[0-9]+(\.[0-9]+)?'
_AMBIGUOUS = re.compile(_JSON_LIKE_PATTERN)


def mixed_field(name: str) -> StructField:
    return StructField(name, StringType(), metadata=_MIXED_METADATA)


def is_mixed(field: StructField) -> bool:
    return field.metadata.get("comment") == _MIXED_METADATA["comment"]


def canonical_text(value: object) -> str | None:
    """Serialize a decoded value to the canonical string stored in a mixed-type column."""
    if type(value) is str:
        return sanitize_surrogates(
            f'"{value}"' if _AMBIGUOUS.fullmatch(value) else value
        )
    return None if value is None else sanitize_surrogates(_canonical_json(value))


def as_mixed(value: Column, field: StructField) -> Column:
    """Apply :func:`canonical_text` to a stored column. Only fractions and arrays need a UDF."""
    if is_mixed(field) or isinstance(
        field.dataType, IntegralType | BooleanType | NullType
    ):
        return value.cast("string")
    if field.dataType == StringType():
        quoted = F.concat(F.lit('"'), value, F.lit('"'))
        return F.when(value.rlike(rf"\A({_JSON_LIKE_PATTERN})\z"), quoted).otherwise(
            value
        )
    return make_arrow_udf(_canonical_texts, pa.string())(value)


def scalar_text(mixed_col: Column) -> Column:
    """Return original strings, serialized numbers and booleans, and null for arrays and objects."""
    unquoted = F.substring(mixed_col, 2, F.length(mixed_col) - 2)
    return F.when(mixed_col.startswith('"'), unquoted).when(
        ~mixed_col.rlike(r"\A[\[{]"), mixed_col
    )


def whole_number(mixed_col: Column) -> Column:
    """Cast to bigint, returning null unless the value is an integer that fits in 64 bits."""
    return F.when(mixed_col.rlike(r"\A-?[0-9]+\z"), mixed_col.try_cast("bigint"))


def _canonical_texts(values: pa.Array) -> pa.Array:
    return pa.array(map(canonical_text, values.to_pylist()), pa.string())


class _Punctuation(str):
    """A JSON fragment emitted verbatim, as opposed to a string value that needs serializing."""


def _canonical_json(value: object) -> str:
    """Serialize to canonical JSON iteratively, as nesting may exceed Python's recursion limit."""
    chunks, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, dict):
            keys = sorted(key for key in value if value[key] is not None)
            members = [(f"{_scalar_json(key)}:", value[key]) for key in keys]
            brackets = "{}"
        elif isinstance(value, list | tuple):
            members = [("", member) for member in value]
            brackets = "[]"
        else:
            chunks.append(value if type(value) is _Punctuation else _scalar_json(value))
            continue
        chunks.append(brackets[0])
        stack.append(_Punctuation(brackets[1]))
        for index, (prefix, member) in reversed(list(enumerate(members))):
            stack += [member, _Punctuation(f",{prefix}" if index else prefix)]
    return "".join(chunks)


def _scalar_json(value: object) -> str:
    if type(value) is float and math.isfinite(value):
        value = Decimal(repr(value))
    if type(value) is not Decimal:
        return json.dumps(value, ensure_ascii=False, default=str)
    digits = f"{value:f}" if value else "0"
    return digits.rstrip("0").rstrip(".") if "." in digits else digits
