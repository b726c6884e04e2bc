"""Flatten nested rows into tables with warehouse-safe column names."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from landfall.functions.names import (
    MAX_NAME_LENGTH,
    SEPARATOR,
    clean_name,
    exact_column,
    validate_column_names,
)

Leaf = tuple[tuple[str, ...], DataType]


def get_leaf_fields(schema: StructType) -> list[Leaf]:
    """Return the key path and type of every non-struct field.

    Top-level fields come first, then nested fields, each in schema order.
    """

    def iter_leaves(keys: tuple[str, ...], data_type: DataType) -> Iterator[Leaf]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from iter_leaves((*keys, field.name), field.dataType)
        else:
            yield keys, data_type

    return sorted(iter_leaves((), schema), key=lambda leaf: len(leaf[0]) > 1)


def flatten_structs(df: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Flatten structs of any depth into ``parent_child`` columns in a single projection.

    Arrays are left intact. A null struct produces null in all of its leaf columns.
    """
    paths = [keys for keys, _ in get_leaf_fields(df.schema)]
    validate_column_names((separator.join(keys), keys) for keys in paths)
    return df.select(
        *(exact_column(*keys).alias(separator.join(keys)) for keys in paths)
    )


def clean_column_names(df: DataFrame, max_length: int = MAX_NAME_LENGTH) -> DataFrame:
    """Rename every column with :func:`clean_name`, raising on empty or duplicate names."""
    names = [clean_name(column, max_length) for column in df.columns]
    validate_column_names(zip(names, df.columns, strict=True))
    return df.toDF(*names)


def build_child_table(
    df: DataFrame, parent_key: str, array_column: str, prefix: str
) -> DataFrame:
    """Explode an array of structs into a flat child table linked to its parent.

    Returns ``parent_key``, ``position`` (1-based, counting null elements), the element's fields as
    ``<prefix>_<field>``, and ``copies``, the number of input rows with the same parent key and an
    identical element at that position.
    """
    elements_df = (
        df.filter(F.col(parent_key).isNotNull())
        .select(parent_key, F.posexplode(array_column).alias("position", prefix))
        .filter(F.col(prefix).isNotNull())
        .withColumn("position", F.col("position") + 1)
        .transform(flatten_structs)
    )
    return elements_df.groupBy(*map(exact_column, elements_df.columns)).agg(
        F.count("*").alias("copies")
    )
