"""Python-side payload decoding for operations that Spark's JSON functions do not support.

If an object has duplicate keys, the last value is used.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal

# Parse status for a body that exceeds the decoder's recursion limit (thousands of nesting levels).
UNREADABLE = "unreadable"

_WHITESPACE = re.compile(r"[ \t\r\n]*")
_COMMA = re.compile(r"[ \t\r\n]*,[ \t\r\n]*")
# Python can be configured to reject longer integer strings, so those are parsed as Decimal.
_MAX_INT_DIGITS = 640


class _NoRecordsError(Exception):
    """Raised when a body has no usable records. The message is the parse status."""


def decode_records[Result](
    body: str | None, collect: Callable[[Iterable[dict]], Result] = list
) -> tuple[Result, str]:
    """Return a body's records and parse status: ok, empty, not_records, malformed or unreadable.

    Records are decoded lazily and streamed to ``collect``, which does not have to retain them.
    Unless the whole body is ok, the result is ``collect`` applied to an empty iterable.
    """
    try:
        return collect(_iter_records(body or "")), "ok"
    except _NoRecordsError as error:
        return collect(()), str(error)


def _iter_records(body: str) -> Iterator[dict]:
    status = "empty"
    try:
        for value in _iter_elements(body):
            status = (
                "ok"
                if type(value) is dict and status != "not_records"
                else "not_records"
            )
            if status == "ok":
                yield value
    except ValueError:
        status = "malformed"
    except RecursionError:
        status = UNREADABLE
    if status != "ok":
        raise _NoRecordsError(status)


def _iter_elements(body: str) -> Iterator[object]:
    """Yield each element of a top-level array, or a non-array value itself if it is truthy."""
    pos = _skip_whitespace(body, 0)
    if body.startswith("[", pos):
        decoder = json.JSONDecoder(parse_constant=_reject_json_constant)
        pos = _skip_whitespace(body, pos + 1)
        has_next = not body.startswith("]", pos)
        while has_next:
            value, end = decode_value_at(body, pos, decoder)
            yield value
            has_next = _COMMA.match(body, end)
            pos = has_next.end() if has_next else _skip_whitespace(body, end)
        if not body.startswith("]", pos):
            raise ValueError("The list is not closed")
        end = pos + 1
    else:
        value, end = decode_value_at(body, pos)
        if value:
            yield value
    if _skip_whitespace(body, end) < len(body):
        raise ValueError("Not one JSON value")


def iter_records_with_text(body: str) -> Iterator[tuple[dict, str]]:
    """Yield each record with its raw JSON. Raise ValueError unless the body holds only records."""
    pos = _skip_whitespace(body, 0)
    is_array = body.startswith("[", pos)
    separator = ","
    while separator == ",":
        start = _skip_whitespace(body, pos + is_array)
        record, end = decode_value_at(body, start)
        if type(record) is not dict or not (record or is_array):
            raise ValueError("Not a record")
        yield record, body[start:end]
        pos = _skip_whitespace(body, end)
        separator = body[pos : pos + 1] if is_array else "]"
    if separator != "]" or _skip_whitespace(body, pos + is_array) < len(body):
        raise ValueError("Not one JSON value")


def decode_value_at(
    text: str, start: int, decoder: json.JSONDecoder | None = None
) -> tuple[object, int]:
    """Decode the JSON value at offset ``start`` and return it with its end offset."""
    try:
        return (
            decoder or json.JSONDecoder(parse_constant=_reject_json_constant)
        ).raw_decode(text, start)
    except json.JSONDecodeError:
        raise
    except ValueError:
        # The parse_int hook is slow, so use it only as a fallback for oversized integers.
        return json.JSONDecoder(
            parse_constant=_reject_json_constant, parse_int=_parse_integer
        ).raw_decode(text, start)


def sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def _skip_whitespace(text: str, pos: int) -> int:
    return _WHITESPACE.match(text, pos).end()


def _parse_integer(digits: str) -> int | Decimal:
    return int(digits) if len(digits) <= _MAX_INT_DIGITS else Decimal(digits)


def _reject_json_constant(word: str) -> None:
    raise json.JSONDecodeError("Not a JSON number", word, 0)
