"""Generators for a small, fully synthetic test dataset with many edge cases."""

import json
import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.queries.tables import SCHEMAS

START = datetime(2026, 1, 5, 23, 0)
RUN_DATES = [date(2026, 1, 5), date(2026, 1, 6), date(2026, 1, 9)]
LANDING_DATES = [
    date(2025, 12, 30),
    date(2025, 12, 31),
    date(2026, 1, 2),
    date(2026, 1, 3),
]
NAMES = [None, "", " \t", "São José", "SAO  JOSE", "São-José", "Ilha", "ilha ", "123"]

# Response bodies that are deliberately malformed or contain no records.
INVALID_BODIES = [
    None,
    "",
    "<html>Back soon</html>",
    '[{"id": 1}, {"id":',
    '{"id": 1} trailing',
    '{"id": 1}, {"id": 2}',
    '[{"id": 1}], [{"id": 2}]',
    '[{"id": 1}]]',
    '[{"id": 1},]',
    "{'id': 1}",
    '{"id": NaN}',
    '{"id": "line\nbreak"}',
    *("[]", " [ ]\n", "{}", "{ }", "null", "0", "0.0", "false", '""'),
    *(
        "5",
        "true",
        '"busy"',
        "[1, 2]",
        '[{"id": 1}, null]',
        '[[{"id": 1}]]',
        '[{"id": 1}, "{}"]',
    ),
    *("[{}]", '[{"meta": {}}, {}]'),
]
EDGE_CASE_BODIES = [
    '[{"id": null}, {}]',
    '{"unlisted": 1}',
    '[{"a-b": 1}, {"ab": 2}]',
    '{"a_b": 1, "a": {"b": 2}}',
    '{"%%": 1, "id": 2}',
    '{"": {"x": 1}, "id": 3}',
    '{"Total": 1}',
    '{"total": 1}',
    '{"total": "1"}',
    '{"total": 1.0}',
    '[{"a": 5}, {"a": {"b": 2}}, {"a": null}, {"a": {"c": {"d": [1]}}}]',
    '{"a_b": 2}',
    '{"x/y": {"~z": true, "o`c.k": "\\u00e9"}, "it\'s \\"q\\"?": 1}',
    '{"year": 1999, "month": "May", "day": [1], "landing_date": "x", "_metadata": 1}',
    '{"record": 1, "body": "b", "run_date": "r", "verdict": 2, "row_count": 3, "filled": 4}',
    '{"big": 123456789012345678901234567890, "id": 9223372036854775808}',
    '{"huge": 123456789012345678901234567890123456789012345}',
    '{"tags": [{"K-1": 1}, {"K-1": null, "n": [1.5, 2]}, null]}',
    '{"cased": [{"K": 1, "k": 2}], "hollow": [{}], "none": [], "nulls": [null]}',
    '[{"mixed": [1, "1"]}, {"mixed": ["1", 1]}, {"mixed": "[1,\\"1\\"]"}, {"mixed": true}]',
    json.dumps({"ç" * 310: 1}),
    json.dumps({"ç" * 310: 1, "ç" * 320: 2}),
]
PATHS = [
    *["places/estados", "/places/estados//?x=a/b", "estados"] * 2,
    *["places/1/municipios", "places/municipios?id=1", "places/municipios/"] * 3,
    *["places/1/distritos", "places/1/indicadores"] * 4,
    *(
        "places/Municipios",
        "places/municipios ",
        "a/..",
        "a/_x*[1]:%41",
        "a/k=v",
        "a/reserved",
    ),
    *("", "/", "?id=1"),
]
STATUSES = [*[200] * 12, 204, 304, None, None, 404, 429, 500, 501, 503]


def write_edge_case_tables(folder, seed=7):
    rng = random.Random(seed)
    requests = [_random_request(rng, number) for number in range(700)]
    tables = {
        "api_requests": requests,
        "api_responses": [
            _random_response(rng, number, requests) for number in range(1500)
        ],
        "nested_municipalities": [_random_nested_row(rng) for _ in range(150)] * 2,
        "landed_municipalities": [
            _random_landed_municipality(rng, number) for number in range(600)
        ],
        "landed_states": [_random_landed_state(rng, number) for number in range(14)],
        "landing_files": list(
            {(file := _random_file_entry(rng))[0]: file for _ in range(500)}.values()
        )
        * 2,
        "rerun_payloads": [
            _random_rerun_response(rng, number) for number in range(500)
        ],
    }
    write_tables(folder, tables)


def write_tables(folder, tables):
    """Write every table in ``SCHEMAS`` as Parquet; those missing from ``tables`` are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")


def _random_timestamp(rng):
    return START + timedelta(minutes=5 * rng.randrange(60))


def _random_request(rng, number):
    invalid_dates = [
        None,
        "",
        "2026-02-29",
        "2026-1-9",
        " 2026-01-09",
        "2026-01-09\n",
        "٢٠٢٦-01-09",
    ]
    dt = rng.choice(
        [*map(str, RUN_DATES * 6), *invalid_dates, "0000-01-01", "2024-02-29"]
    )
    base_url = rng.choice(["https://api.example.test/v1", "http://api.example.test//"])
    return number, _random_timestamp(rng), dt, base_url, rng.choice(PATHS)


def _random_response(rng, number, requests):
    request_id, requested_at, _, _, path = (
        requests[0] if rng.random() < 0.1 else rng.choice(requests)
    )
    fetched_at = requested_at + timedelta(
        seconds=rng.choice([-1, 0, 1, 600, 601, 200_000])
    )
    status = (
        503
        if fetched_at.hour in (23, 0) and rng.random() < 0.4
        else rng.choice(STATUSES)
    )
    return (
        number,
        rng.choice([request_id] * 30 + [9999]),
        rng.choice(RUN_DATES),
        path,
        fetched_at,
        status,
        rng.choice([None, None, -3, 0, 7]),
        rng.choice([None, 0, rng.randrange(5000)]),
        _random_body(rng, path),
    )


def _random_rerun_response(rng, number):
    """Generate a response whose population type varies by run; some bodies have a BOM or noise."""
    run_no = rng.randint(1, 3)
    populations_by_run = {
        1: [5, 2**53 + 1, None],
        2: [5.0, 1e30, 1e-7],
        3: [5, "5", "...", [5], True],
    }
    record = {
        "id": rng.choice([1, 1.0, 1.5, "1"][: run_no + 1]),
        "Name": rng.choice(NAMES),
    }
    record["population"] = rng.choice(populations_by_run[run_no])
    fixable_fields = {
        "%%": 1,
        "per-capita": None,
        "percapita": 2,
        "ingestion_date": "x",
    }
    bodies = [
        json.dumps(payload) for payload in (record, [record], record | fixable_fields)
    ]
    bodies += [f"\ufeff{bodies[0]}", f"noise {bodies[2]};", rng.choice(INVALID_BODIES)]
    return number, rng.choice(RUN_DATES[1:]), run_no, rng.choice(bodies)


def _random_body(rng, path):
    if path.endswith("reserved"):
        return '{"Ingestion": {"Date": "x"}}'
    if rng.random() < 0.55:
        return rng.choice(INVALID_BODIES + EDGE_CASE_BODIES)
    records = [_random_record(rng) for _ in range(rng.randint(1, 3))]
    payload = records[0] if rng.random() < 0.3 else records
    return json.dumps(
        payload, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _random_record(rng):
    def random_unit(**extra_fields):
        unit = {
            "id": rng.choice([1, 2, "3"]),
            "name": rng.choice([*NAMES, 4]),
            **extra_fields,
        }
        return rng.choice([unit, unit, unit, None, {}, 7, [unit]])

    field_choices = {
        "id": [*range(30, 50), None, "7", 7.0],
        "Name": [*NAMES, 123, ["x"], {"short": "x"}],
        "code": ["AB", False],
        "population": [10, 20, None, "...", "10", 10.5],
        "area_km2": [1, 2.5, None, "2.5", "NaN"],
        "aliases": [[], ["a", None], None, "a", [1]],
        "seat": [True, False, "true", 1],
        "postal-codes": [[], ["01"], "01"],
        "Region": [random_unit()],
        "Municipality": [random_unit()],
        "Urban Area": [random_unit()],
        "micro-region": [
            random_unit(State=random_unit(code="AB", Region=random_unit()))
        ],
    }
    keys = rng.sample(sorted(field_choices), rng.choice([1, 2, 9, 12]))
    return {key: rng.choice(field_choices[key]) for key in keys}


def _random_nested_row(rng):
    null_unit = {"id": None, "name": None}
    unit = {"id": 1, "name": "a"}
    return (
        rng.choice([None, 1, 2]),
        rng.choice(NAMES[:3]),
        None,
        rng.choice([None, [], [None]]),
        rng.choice(
            [None, null_unit, {**unit, "state": {**unit, "code": "A", "region": unit}}]
        ),
        rng.choice([None, null_unit]),
        rng.choice([None, {"lat": math.nan, "lon": 1.5}]),
        rng.choice([None, [], [None, unit, unit], [null_unit]]),
    )


def _random_ingestion_metadata(rng, number):
    return (
        number * 7 % 601,
        rng.choice(LANDING_DATES),
        START + timedelta(days=rng.randrange(3)),
    )


def _random_landed_municipality(rng, number):
    municipality_id = rng.choice([1, None, rng.randrange(40), rng.randrange(40)])
    municipality_rng = random.Random(municipality_id or 0)

    def pick(*values):
        stable_value = municipality_rng.choice(values)
        return rng.choice(values) if rng.random() < 0.06 else stable_value

    return (
        *_random_ingestion_metadata(rng, number),
        municipality_id,
        pick(*NAMES),
        pick(*[5, 0] * 12, None, -1, 2**53 + 1),
        pick(None, 0.0, -2.0, 1.5, math.nan, math.inf),
        pick(None, [], [None], ["a", None], [None, "a"], ["a"]),
        pick(None, *range(60)),
        pick(None, "m"),
        pick(None, 1, 1, 2, 3, 9),
        pick(None, "A"),
        pick("s", "s", "S"),
        pick(None, 1, 1),
        pick(None, "r"),
        pick(*[None] * 60, *range(60)),
        pick(None, None, "u"),
    )


def _random_landed_state(rng, number):
    return (
        *_random_ingestion_metadata(rng, number),
        rng.choice([None, 1, 2, 3]),
        rng.choice([None, "A"]),
        "s",
        1,
        "r",
    )


def _random_file_entry(rng):
    day = date(2026, 1, 4) - timedelta(days=rng.randrange(40))
    table = rng.choice(
        ["geo/a", "geo/a", "geo/A", "x/a?b", "_x/a", "geo/", "/a", "a", "a/b/c"]
    )
    edge_case_partitions = [
        f"year={day.year}/month={day.month}/day={day.day}",
        "year=2026/month=02/day=30",
        "year=0000/month=01/day=01",
        "year=26/month=01/day=01",
        "year=2026/month=001/day=99999999999999999999",
        "year=2026/month=/day=01",
        f"dt={day}",
    ]
    partition = rng.choice(
        [*[f"{day:year=%Y/month=%m/day=%d}"] * 20, *edge_case_partitions]
    )
    file_name = rng.choice(
        [*["a.parquet", "b=c.parquet"] * 4, ".a.parquet.crc", "a.parquet\n", "_OK"]
    )
    written_at = datetime(day.year, day.month, day.day) + timedelta(
        hours=rng.choice([9, 26, 27])
    )
    return (
        f"{table}/{partition}/{file_name}",
        rng.choice([None, 0, 49, 50, 100, 100, 200, 201]),
        written_at,
    )
