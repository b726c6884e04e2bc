"""Type flags for JSON values, and JSON Pointer (RFC 6901) helpers for addressing them."""

from __future__ import annotations

from pyspark.sql import Column

from landfall.functions.decoding import sanitize_surrogates

KeyPath = tuple[str | None, ...]

# Path segment for array elements. Its pointer token cannot collide with an escaped object key.
ELEMENT = None
_ELEMENT_TOKEN = "~*"

MAX_DECIMAL_DIGITS = 38
# Limit schema nesting depth because Spark's planner is recursive.
MAX_TYPED_DEPTH = 32


class Kind:
    """Bit flags for JSON types. A set of types is a bitmask, and ``bit_or`` computes the union."""

    NULL = 1
    BOOLEAN = 2
    SMALL_INTEGER = 4
    LONG_INTEGER = 8
    DECIMAL_INTEGER = 16
    HUGE_INTEGER = 32
    FRACTION = 64
    TEXT = 128
    LIST = 256
    OBJECT = 512
    # A value inside an array that is nested too deeply for type inference.
    UNTYPED = 1024

    BIGINT = SMALL_INTEGER | LONG_INTEGER
    INTEGER = BIGINT | DECIMAL_INTEGER | HUGE_INTEGER
    NUMBER = INTEGER | FRACTION


def integer_kind(value: int) -> int:
    """Classify an integer by whether it fits losslessly in a double, bigint, decimal or none."""
    if -(2**53) <= value <= 2**53:
        return Kind.SMALL_INTEGER
    if -(2**63) <= value < 2**63:
        return Kind.LONG_INTEGER
    return (
        Kind.DECIMAL_INTEGER
        if abs(value) < 10**MAX_DECIMAL_DIGITS
        else Kind.HUGE_INTEGER
    )


def has_kind(kinds: Column, mask: int) -> Column:
    """Check whether ``kinds`` contains any type in ``mask``."""
    return kinds.bitwiseAND(mask) != 0


def has_only(kinds: Column, mask: int) -> Column:
    """Check whether ``kinds`` contains a type in ``mask`` and no other non-null types."""
    return has_kind(kinds, mask) & ~has_kind(kinds, ~(mask | Kind.NULL))


def to_pointer(path: KeyPath) -> str:
    tokens = (
        _ELEMENT_TOKEN if key is ELEMENT else key.replace("~", "~0").replace("/", "~1")
        for key in path
    )
    return sanitize_surrogates("".join(f"/{token}" for token in tokens))


def parse_json_pointer(pointer: str) -> KeyPath:
    return tuple(
        (
            ELEMENT
            if token == _ELEMENT_TOKEN
            else token.replace("~1", "/").replace("~0", "~")
        )
        for token in pointer.split("/")[1:]
    )
