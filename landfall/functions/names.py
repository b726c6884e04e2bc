"""Normalization and validation of column and catalog table names."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.errors import ColumnNameError

MAX_NAME_LENGTH = 300
SEPARATOR = "_"


def clean_name(name: str, max_length: int = MAX_NAME_LENGTH) -> str:
    """Lowercase ``name``, keep only Unicode alphanumerics and underscores, and truncate it."""
    return "".join(char for char in name.lower() if char.isalnum() or char == "_")[
        :max_length
    ]


def column_name(keys: Iterable[str]) -> str:
    """Return the flattened column name for a key path."""
    return clean_name(SEPARATOR.join(keys))


def validate_column_names(named_sources: Iterable[tuple[str, object]]) -> None:
    """Check (name, source) pairs for empty or duplicate names.

    Raises ``ColumnNameError`` listing the offending sources. The comparison is case-insensitive,
    matching Spark's writers.
    """
    sources_by_name = defaultdict(list)
    for name, source in named_sources:
        sources_by_name[name.lower()].append(source)
    errors = [
        (
            f"{fields} would share the name {name!r}"
            if name
            else f"{fields} would have no name"
        )
        for name, fields in sources_by_name.items()
        if not name or len(fields) > 1
    ]
    if errors:
        raise ColumnNameError("; ".join(errors))


def catalog_name(table: str) -> str:
    """Return a metastore-safe table name. Sanitized names get a hash suffix to avoid collisions."""
    if re.fullmatch(r"[a-z0-9_]{1,80}", table):
        return table
    slug = re.sub(r"[^a-z0-9]+", "_", table.lower())[:64]
    return f"{slug}_{hashlib.sha256(table.encode()).hexdigest()[:12]}"


def exact_column(*keys: str) -> Column:
    """Reference a column or nested field, quoting each name so dots and backticks are literal."""
    return F.col(".".join("`" + key.replace("`", "``") + "`" for key in keys))
