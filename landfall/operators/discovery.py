"""Field discovery for payloads with no declared schema.

A *field* is a key path through nested objects to a non-object value, named by its JSON Pointer.
Lists are not flattened. This traversal is the only JSON processing done in Python: Spark's JSON
functions need a schema, and its variant type neither recurses nor distinguishes ``1.0`` from ``1``.
Payloads are processed individually in Arrow batches; aggregation across payloads is left to Spark.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Mapping
from decimal import Decimal
from functools import cache

import pyarrow as pa
from pyspark.sql import Column

from landfall.functions.decoding import UNREADABLE, decode_records, sanitize_surrogates
from landfall.functions.kinds import (
    ELEMENT,
    MAX_TYPED_DEPTH,
    KeyPath,
    Kind,
    integer_kind,
    to_pointer,
)
from landfall.functions.names import column_name
from landfall.functions.values import make_arrow_udf, distinct_texts

# Placeholder field reported for payloads nested too deeply to decode. Not a valid JSON Pointer.
UNREADABLE_FIELD = f"({UNREADABLE})"

# Bound the cache: a source with varying key order can give every record a different shape.
_SHAPE_CACHE_SIZE = 1024

_FIELD_TYPE = pa.struct(
    {
        "field_path": pa.string(),
        "column_name": pa.string(),
        "kinds": pa.int32(),
        "filled": pa.int64(),
    }
)
_FIELD_LIST_TYPE = pa.list_(_FIELD_TYPE)
_PROFILE_TYPE = pa.struct(
    {
        "verdict": pa.string(),
        "records": pa.int64(),
        "fields": _FIELD_LIST_TYPE,
        "structure": _FIELD_LIST_TYPE,
    }
)
_VALUE_LIST_TYPE = pa.list_(
    pa.struct(
        {
            "record_no": pa.int32(),
            "field_path": pa.string(),
            "depth": pa.int32(),
            "kind": pa.string(),
            "text_value": pa.string(),
            "number_value": pa.float64(),
            "list_size": pa.int32(),
        }
    )
)
_KIND_OF_TYPE = {
    type(None): Kind.NULL,
    bool: Kind.BOOLEAN,
    float: Kind.FRACTION,
    str: Kind.TEXT,
    Decimal: Kind.HUGE_INTEGER,
}

# (JSON Pointer, column name or None if not a field, value kind)
Position = tuple[str, str | None, int]


def profile_payload(
    body: Column | str, renames: Mapping[str, str] | None = None
) -> Column:
    """Profile a payload's fields, aggregated over its records.

    ``verdict`` is the status from :func:`decode_records`, and ``records`` is the record count.
    ``fields`` has one entry per field: ``field_path``, ``column_name``, ``kinds`` (a :class:`Kind`
    bitmask) and ``filled`` (the non-null count). ``structure`` gives the paths and kinds of the
    other positions a schema must cover: those inside lists, and empty objects. ``renames`` maps
    exact top-level keys to replacement names, applied before column names are normalized.
    """
    return make_arrow_udf(
        lambda bodies: _profile_bodies(bodies, renames or {}), _PROFILE_TYPE
    )(body)


def extract_payload_values(body: Column | str) -> Column:
    """Extract one entry per record and field, with the value in the column for its kind."""
    return make_arrow_udf(_extract_values, _VALUE_LIST_TYPE)(body)


def _profile_bodies(bodies: pa.Array, renames: Mapping[str, str]) -> pa.Array:
    """Profile a batch, reusing results because bodies, shapes and shape counts often repeat."""

    @cache
    def build_position(path: KeyPath, kind: int) -> Position:
        keys = [renames.get(path[0], path[0])] if len(path) == 1 else path
        is_field = kind != Kind.OBJECT and ELEMENT not in path
        return to_pointer(path), column_name(keys) if is_field else None, kind

    shape_cache: dict[Hashable, frozenset[Position]] = {}

    def get_positions(record: dict) -> frozenset[Position]:
        try:
            shape = _infer_shape(record)
        except RecursionError:
            shape = object()
        positions = shape_cache.get(shape)
        if positions is None:
            if len(shape_cache) >= _SHAPE_CACHE_SIZE:
                shape_cache.clear()
            positions = shape_cache[shape] = frozenset(
                build_position(*pair) for pair in _iter_path_kinds(record)
            )
        return positions

    def summarize_body(body: str) -> tuple[str, frozenset]:
        counts, status = decode_records(
            body, lambda records: Counter(map(get_positions, records))
        )
        return status, frozenset(counts.items())

    (distinct, inverse), summary_ids = distinct_texts(bodies), {}
    indices = [
        summary_ids.setdefault(summary, len(summary_ids))
        for summary in map(summarize_body, distinct)
    ]
    profiles = pa.array(
        [_build_profile(*summary) for summary in summary_ids], _PROFILE_TYPE
    )
    return profiles.take(pa.array(indices, pa.int32()).take(inverse))


def _build_profile(
    status: str, shape_counts: frozenset[tuple[frozenset[Position], int]]
) -> tuple:
    if status == UNREADABLE:
        return status, 0, [(UNREADABLE_FIELD, "", Kind.TEXT, 1)], []
    kinds = defaultdict(int)
    non_null_counts = defaultdict(int)
    for positions, count in shape_counts:
        for pointer, name, kind in positions:
            kinds[pointer, name] |= kind
            if kind != Kind.NULL:
                non_null_counts[pointer, name] += count
    fields, structure = [], []
    for (pointer, name), kind_mask in kinds.items():
        entries = structure if name is None else fields
        entries.append((pointer, name, kind_mask, non_null_counts[pointer, name]))
    return status, sum(count for _, count in shape_counts), fields, structure


def _infer_shape(value: object) -> Hashable:
    """Return a type signature: a kind, a list's set of shapes, or an object's keys and shapes."""
    value_type = type(value)
    if value_type is dict:
        members = [
            _KIND_OF_TYPE.get(type(member)) or _infer_shape(member)
            for member in value.values()
        ]
        return tuple(value), tuple(members)
    if value_type is int:
        return integer_kind(value)
    if value_type is list:
        return frozenset(map(_infer_shape, value))
    return _KIND_OF_TYPE[value_type]


def _iter_path_kinds(record: dict) -> Iterator[tuple[KeyPath, int]]:
    """Yield the path and kind of every field, empty object and position inside a list."""
    stack = [((), record, False)]
    while stack:
        path, value, in_list = stack.pop()
        if in_list and len(path) > MAX_TYPED_DEPTH:
            yield path[: path.index(ELEMENT) + 1], Kind.UNTYPED
        elif type(value) is dict:
            stack += [((*path, key), member, in_list) for key, member in value.items()]
            if in_list or (path and not value):
                yield path, Kind.OBJECT
        elif type(value) is list:
            stack += [((*path, ELEMENT), element, True) for element in value]
            yield path, Kind.LIST
        else:
            yield path, _infer_shape(value)


def _extract_values(bodies: pa.Array) -> pa.Array:
    cached_to_pointer = cache(to_pointer)

    def build_entries(records: list[dict], status: str) -> list[tuple]:
        if status == UNREADABLE:
            return [(0, UNREADABLE_FIELD, 0, UNREADABLE, None, None, None)]
        return [
            (record_no, cached_to_pointer(path), len(path), *_to_typed_value(value))
            for record_no, record in enumerate(records, start=1)
            for path, value in _fields(record)
        ]

    return pa.array(
        [build_entries(*decode_records(body)) for body in bodies.to_pylist()],
        _VALUE_LIST_TYPE,
    )


def _fields(record: dict) -> Iterator[tuple[KeyPath, object]]:
    stack = [((), record)]
    while stack:
        path, parent = stack.pop()
        for key, value in parent.items():
            if type(value) is dict:
                stack.append(((*path, key), value))
            else:
                yield (*path, key), value


def _to_typed_value(value: object) -> tuple[str, str | None, float | None, int | None]:
    match value:
        case str():
            return "text", sanitize_surrogates(value), None, None
        case None:
            return "null", None, None, None
        case bool():
            return "boolean", "true" if value else "false", None, None
        case list():
            return "list", None, None, len(value)
    try:
        return "number", None, float(value), None
    except OverflowError:
        return "number", None, math.inf if value > 0 else -math.inf, None
