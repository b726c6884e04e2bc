"""Tests that peak Python memory scales with one payload's size, not record count or batch size.

All payloads are synthetic, including the malformed ones.
"""

import json
import tracemalloc
from functools import partial
from itertools import islice, permutations

import pyarrow as pa
import pytest

from landfall.functions.decoding import decode_records
from landfall.operators import discovery, records
from landfall.sources import rest, transports

MIXED_ID = [records.SourceField(("id",), "id", None)]


def measure_peak_memory(func, *args):
    pa.array([0])  # Arrow imports pandas on first use.
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_places_json(ids):
    return json.dumps(
        [{"id": n, "state": {"region": {"id": n}}, "aliases": ["a"]} for n in ids]
    )


@pytest.mark.parametrize(
    ("end", "verdict", "count"),
    [("]", "ok", 20_000), ("", "malformed", 0), (",1]", "not_records", 0)],
)
def test_large_array_is_profiled_incrementally(end, verdict, count):
    body = make_places_json(range(20_000))[:-1] + end
    (profile,), peak = measure_peak_memory(
        discovery._profile_bodies, pa.array([body]), {}
    )
    assert (profile["verdict"].as_py(), profile["records"].as_py()) == (verdict, count)
    assert peak < 2.5 * len(body)


def test_mixed_type_fields_in_large_array_are_extracted_incrementally():
    body = make_places_json(range(20_000))
    (text,), peak = measure_peak_memory(
        records._extract_fields, pa.array([body]), MIXED_ID
    )
    assert json.loads(text.as_py()) == [{"0": str(n)} for n in range(20_000)]
    assert peak < 2.5 * len(body)


@pytest.mark.parametrize(
    ("verdict", "bodies"),
    [
        ("empty", ["[]", " [\n] ", "{}", "0", "null", '""']),
        ("not_records", ["[{}, 1, {}]", "[null]", "[[]]", "1", '"a"']),
        (
            "malformed",
            [
                None,
                "[",
                "[{},]",
                "[,{}]",
                "[{} {}]",
                "[{}]]",
                "[1, {]",
                "{} 1",
                "[NaN]",
            ],
        ),
    ],
)
def test_empty_or_invalid_body_yields_no_records(verdict, bodies):
    assert [decode_records(body) for body in bodies] == [([], verdict)] * len(bodies)


def test_batch_is_profiled_one_body_at_a_time():
    unique_bodies = [make_places_json(range(count)) for count in range(300, 400)]
    bodies = pa.array([*unique_bodies, None, unique_bodies[7], ""])
    profiles, peak = measure_peak_memory(discovery._profile_bodies, bodies, {})
    assert profiles.field("records").to_pylist() == [*range(300, 400), 0, 307, 0]
    assert peak < bodies.nbytes / 4


def test_memory_is_bounded_when_key_order_varies():
    keys = [f"Field {letter}" for letter in "abcdefgh"]
    body = json.dumps(
        [dict.fromkeys(order, 1) for order in islice(permutations(keys), 12_000)]
    )
    (profile,), peak = measure_peak_memory(
        discovery._profile_bodies, pa.array([body]), {}
    )
    non_null_counts = {
        field["column_name"]: field["filled"] for field in profile["fields"].as_py()
    }
    assert non_null_counts == {f"field{letter}": 12_000 for letter in "abcdefgh"}
    assert peak < 2.5 * len(body)


def test_large_responses_are_yielded_incrementally():
    bodies = [None if n % 3 else str(n % 10) * 1_200_000 for n in range(60)]
    responses = {"status_1": [200] * 60, "retry_after_1": [None] * 60, "body_1": bodies}
    requests = pa.record_batch(
        {"request_id": range(60), "url": ["/places"] * 60} | responses
    )
    fetch = partial(rest._fetch_one, backoff_seconds=(), strict=False)

    def fetch_matching_ids():
        batches = rest._fetch_partition(
            transports._ReplayConnection, fetch, ["request_id"], [requests]
        )
        rows = (row for batch in batches for row in batch.to_pylist())
        return [
            row["request_id"]
            for row in rows
            if row["body"] == bodies[row["request_id"]]
        ]

    matching_ids, peak = measure_peak_memory(fetch_matching_ids)
    assert matching_ids == list(range(60))
    assert peak < requests.nbytes / 3
