"""Compare a Spark result with a DuckDB query by column names, types and rows, in any row order."""

import math
from collections import Counter

import duckdb
from pyspark.sql.pandas.types import from_arrow_schema

from landfall.queries.tables import SCHEMAS


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, query, data_dir):
    expected = run_sql(query, data_dir)
    assert expected.num_rows, "an empty result would prove nothing"
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    actual_rows = _to_row_multiset(df.toArrow())
    expected_rows = _to_row_multiset(expected)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows, such as {sorted(unexpected, key=repr)[:3]}; "
        f"{missing.total()} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )


def _to_row_multiset(table):
    return Counter(map(_normalize_value, table.to_pylist()))


def _normalize_value(value):
    """Return a hashable value, with NaNs equal and floats rounded to nine significant digits."""
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.9g}")
    return value
