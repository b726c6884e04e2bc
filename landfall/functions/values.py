"""General-purpose column expressions and Arrow UDF helpers."""

from __future__ import annotations

import hashlib
import sys
import unicodedata
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(number.between(-sys.float_info.max, sys.float_info.max), number)


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    names = [F.when(condition, F.lit(name)) for name, condition in conditions.items()]
    return F.array_compact(F.array(*names)).cast("array<string>")


def make_arrow_udf(func: Callable, return_type: pa.DataType) -> Callable[..., Column]:
    """Create an Arrow UDF, marked nondeterministic only to stop later filters re-evaluating it."""
    return F.arrow_udf(func, from_arrow_type(return_type)).asNondeterministic()


def distinct_texts(texts: pa.Array) -> tuple[Iterator[str], pa.Array]:
    """Return an iterator of distinct strings and each row's index into them.

    Nulls are treated as empty strings. Deduplicating by hash avoids the string copies that
    dictionary encoding would make.
    """
    digests = [hashlib.sha256(text.as_buffer() or b"").digest() for text in texts]
    row_by_digest = {digest: row for row, digest in enumerate(digests)}
    index_by_digest = {digest: index for index, digest in enumerate(row_by_digest)}
    distinct = (
        str(texts[row].as_buffer() or b"", "utf-8") for row in row_by_digest.values()
    )
    return distinct, pa.array(
        [index_by_digest[digest] for digest in digests], pa.int32()
    )


def normalize_name(name: Column) -> Column:
    """Lowercase a name, strip accents, collapse punctuation and whitespace to spaces, and trim."""
    return make_arrow_udf(_normalize_names, pa.string())(name)


def _normalize_names(names: pa.Array) -> pa.Array:
    """Normalize a batch of names in Python, since Spark has no Unicode normalization."""
    lowercased = [
        name and unicodedata.normalize("NFD", name).lower()
        for name in names.to_pylist()
    ]
    unaccented = pc.replace_substring_regex(
        pa.array(lowercased, pa.string()), r"\p{M}+", ""
    )
    return pc.utf8_trim(
        pc.replace_substring_regex(unaccented, r"[^\p{L}\p{N}]+", " "), " "
    )
