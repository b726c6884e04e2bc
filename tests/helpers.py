"""Shared helpers for building test data and inspecting results."""

import json
from datetime import date
from pathlib import Path

from landfall.session import create_small_df

# Use a single-digit month and day to catch zero-padding bugs.
DAY = date(2024, 1, 5)
NEXT_DAY = date(2024, 1, 6)


def rows(df):
    """Collect the rows as tuples, sorted so that their order does not depend on partitioning."""
    return sorted((tuple(row) for row in df.collect()), key=repr)


def sort_rows(*expected):
    return sorted(expected, key=repr)


def payloads(spark, *bodies, table="things", day=DAY):
    """Create one payload row per body, JSON-encoding any body that is not a string or None."""
    texts = [
        body if isinstance(body, str | None) else json.dumps(body) for body in bodies
    ]
    return create_small_df(
        spark,
        [
            (table, day, f"payload {index}", None, text)
            for index, text in enumerate(texts)
        ],
        "table_name string, run_date date, origin string, failure string, body string",
    )


def read_parquet_files(folder):
    """Return the bytes of every Parquet file under a local folder, keyed by relative path."""
    return {
        str(file.relative_to(folder)): file.read_bytes()
        for file in Path(folder).rglob("*.parquet")
    }


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def inject_failures(function, failing_calls):
    """Wrap ``function`` to raise OSError on the given 1-based call numbers."""
    calls = []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) in failing_calls:
            raise OSError("simulated crash")
        return function(*args, **kwargs)

    return wrapper
