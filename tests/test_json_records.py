"""Compare the JSON parser with Python's json module. All bodies are synthetic, many malformed."""

from __future__ import annotations

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripmart.functions.json_records import (
    json_object,
    record_count,
    parse_record_maps,
    parse_record_structs,
)

FIELD_NAMES = ["a", "b", "c"]
SCALARS = [
    *("12", "-7", "0", "-0", "123456789012345678901234567890"),
    *(
        "12.0",
        "12.50",
        "93.8",
        "-0.0",
        "0.001",
        "0.0001",
        "9999999.999",
        "100000001.0",
        "1.10000",
    ),
    *("1e3", "2E+3", "-1.5e-7", "1e999"),
    *(
        "true",
        "false",
        "null",
        '""',
        '"12.50"',
        '"São \\u00e9"',
        '"a\\"b\\\\"',
        '"x: 1.50, [{"',
    ),
]


def parse(spark, bodies):
    body = F.col("body")
    df = spark.createDataFrame(pa.table({"body": pa.array(bodies, pa.string())}))
    return df.select(
        parse_record_maps(body),
        parse_record_structs(body, FIELD_NAMES),
        record_count(body),
    ).collect()


def random_value(rng: random.Random, depth: int = 0) -> str:
    space = rng.choice(["", "", " ", "\n "])
    if depth > 2 or rng.random() < 0.8:
        return rng.choice(SCALARS)
    items = [random_value(rng, depth + 1) for _ in range(rng.randrange(3))]
    if rng.random() < 0.5:
        return "[" + f",{space}".join(items) + "]"
    return "{" + ",".join(f'"k{i}":{space}{item}' for i, item in enumerate(items)) + "}"


def random_body(rng: random.Random) -> tuple[str, list[dict]]:
    """Return a random valid JSON body and the expected string values of its records."""
    space = rng.choice(["", " ", "\t\r\n"])
    records = [
        {name: random_value(rng) for name in rng.sample(FIELD_NAMES, rng.randrange(4))}
        for _ in range(rng.randrange(4))
    ]
    objects = [
        ",".join(f'"{k}"{space}:{space}{v}{space}' for k, v in r.items())
        for r in records
    ]
    body = f"{space}[{','.join('{' + members + '}' for members in objects)}]{space}"
    return body, [
        {k: json.loads(v) if v[0] in '"n' else v for k, v in r.items()} for r in records
    ]


def reference_record_count(body: str) -> int | None:
    try:
        parsed = json.loads(body)
    except ValueError:
        return None
    is_valid = isinstance(parsed, list) and all(
        isinstance(record, dict) for record in parsed
    )
    return len(parsed) if is_valid else None


def test_preserves_raw_value_text(spark):
    rng = random.Random(1)
    bodies, expected_records = zip(*[random_body(rng) for _ in range(1500)])
    for body, expected, (maps, structs, count) in zip(
        bodies, expected_records, parse(spark, bodies)
    ):
        assert maps == expected, body
        assert [s.asDict() for s in structs] == [
            {n: r.get(n) for n in FIELD_NAMES} for r in expected
        ], body
        assert count == len(expected), body


def test_validation_of_fuzzed_bodies_matches_python_json(spark):
    rng, bodies = random.Random(2), []
    for _ in range(6000):
        body, _ = random_body(rng)
        pos = rng.randrange(len(body) + 1)
        inserted = rng.choice(["", *'[]{}",:\\.0e- x'])
        bodies.append(
            body[:pos] + inserted + rng.choice([body[pos:], body[pos + 1 :], ""])
        )
    for body, (maps, structs, count) in zip(bodies, parse(spark, bodies)):
        sizes = [
            None if records is None else len(records) for records in (maps, structs)
        ]
        assert [*sizes, count] == [reference_record_count(body)] * 3, body


@pytest.mark.parametrize(
    "body",
    [
        None,
        "",
        "null",
        "<html>busy</html>",
        '{"a": 1}',
        '["a"]',
        '[{"a": 1}, null]',
        '[[{"a": 1}]]',
        '[{"a": 1}, {"a": 2',
        '[{"a": 1}] and more',
        '[{"a": 1}],[{"a": 2}]',
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{"a": [1,,2]}]',
        '[{"a": [[1,,2]]}]',
        '[{"a": [[1]}]',
        '[{"a":1}],[null]]} <html>',
        '[{"a":1}]]}} <html>',
        '[{"a":1}]],"x":[[]',
    ],
)
def test_returns_null_unless_body_is_array_of_objects(spark, body):
    assert tuple(parse(spark, [body])[0]) == (None, None, None)


def test_field_names_match_exactly(spark):
    _, structs, _ = parse(spark, ['[{"A": 1, "b": 2, "extra": 3}]'])[0]
    assert tuple(structs[0]) == (None, "2", None)


def test_parses_large_and_deeply_nested_bodies(spark):
    large_body = json.dumps([{"a": '\\"' * 50, "b": i + 0.5} for i in range(20_000)])
    nested = "[" * 40 + "]" * 40
    (large_maps, _, count), (nested_maps, _, _) = parse(
        spark, [large_body, f'[{{"a": {nested}, "b": 1}}]']
    )
    assert (count, large_maps[-1]["b"]) == (20_000, "19999.5")
    assert nested_maps == [{"a": nested, "b": "1"}]


@pytest.mark.parametrize("depth", [2, 17, 40])
def test_preserves_raw_text_inside_and_after_nested_value(spark, depth):
    nested = '{"x": ' * depth + '[1.50, "]}"]' + " }" * depth
    body = f'[{{"c": {nested}}}, {{"a": 12.50, "b": 100000001.0, "c": [ ]}}]'
    [(maps, _, _)] = parse(spark, [body])
    assert maps == [{"c": nested}, {"a": "12.50", "b": "100000001.0", "c": "[ ]"}]


@pytest.mark.parametrize("colon", [":", " :", ":\t", "\r\n: "])
def test_preserves_raw_text_of_single_non_canonical_value(spark, colon):
    values = ["12.50", "-0", "1e3", "0.0001", "12345678.5", "[ 1 ]", "{ }"]
    bodies = [
        f'[{{"a":"10:30:00.000","b":12.5,"c"{colon}{value}}}]' for value in values
    ]
    for value, (maps, _, _) in zip(values, parse(spark, bodies), strict=True):
        assert maps == [{"a": "10:30:00.000", "b": "12.5", "c": value}]


def test_json_object_serializes_values_as_strings_or_null(spark):
    body = json_object(servico=F.lit('7"b'), empresa=F.lit(12), data=F.lit(None))
    text = spark.range(1).select(body).first()[0]
    assert list(json.loads(text).items()) == [
        ("servico", '7"b'),
        ("empresa", "12"),
        ("data", None),
    ]
