"""Strict JSON validation using Spark's built-in JSON functions.

A payload's *records* are the elements of an array containing only objects, or a single non-empty
object. ``from_json`` stops after the first value and ignores trailing content, so the checks wrap
the body in an array that ends with a sentinel. If the sentinel is parsed as the second and last
element, the body is exactly one JSON value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.decoding import UNREADABLE

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
} | dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1))
# The only limit in Spark's JSON parser that is not configurable.
MAX_KEY_LENGTH = 50_000

_SENTINEL = "[null,{},null]"
_WHITESPACE = r"[ \t\r\n]*+"
_EMPTY_VALUES = (
    rf'\[{_WHITESPACE}\]|\{{{_WHITESPACE}\}}|null|false|""|-?0(\.0+)?([eE][+-]?[0-9]+)?'
)


def is_json(body: Column) -> Column:
    """Check whether the body is exactly one JSON value of any type."""
    return _satisfies(
        F.from_json(_wrap_with_sentinel(body), "array<string>", STRICT_JSON),
        lambda values: (F.size(values) == 2) & (F.get(values, 1) == _SENTINEL),
    )


def is_empty_payload(body: Column) -> Column:
    """Check whether the body is ``[]``, ``{}``, ``null``, ``0``, ``false`` or ``""``."""
    return body.rlike(rf"\A{_WHITESPACE}({_EMPTY_VALUES}){_WHITESPACE}\z")


def has_records(body: Column) -> Column:
    """Check for valid JSON with at least one record, without materializing field values."""

    def has_only_objects(arrays: Column) -> Column:
        objects = F.get(arrays, 0)
        return (
            (F.size(arrays) == 2)
            & (F.to_json(F.get(arrays, 1)) == _SENTINEL)
            & ((F.size(objects) == 1) | ~_starts_with_object(body))
            & F.forall(objects, lambda value: value.isNotNull())
        )

    arrays = F.from_json(
        _wrap_with_sentinel(_as_json_array(body)), "array<array<struct<>>>", STRICT_JSON
    )
    return _satisfies(arrays, has_only_objects) & ~is_empty_payload(body)


def no_records_reason(body: Column) -> Column:
    """Classify a body with no records as ``empty``, ``not_records`` or ``malformed``.

    A body with a key over the parser's length limit cannot be validated and is ``unreadable``.
    """
    return (
        F.when(is_empty_payload(body), "empty")
        .when(is_json(body), "not_records")
        .when(body.rlike(rf'"[^"]{{{MAX_KEY_LENGTH},}}+"{_WHITESPACE}:'), UNREADABLE)
        .otherwise("malformed")
    )


def _wrap_with_sentinel(body: Column) -> Column:
    return F.concat(F.lit("["), body, F.lit(f",{_SENTINEL}]"))


def _starts_with_object(body: Column) -> Column:
    return F.ltrim(body, F.lit(" \t\r\n")).startswith("{")


def _as_json_array(body: Column) -> Column:
    return F.when(
        _starts_with_object(body), F.concat(F.lit("["), body, F.lit("]"))
    ).otherwise(body)


def _satisfies(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Apply ``predicate``, evaluating ``value`` only once and treating a null result as false."""
    return F.coalesce(F.exists(F.array(value), predicate), F.lit(False))
