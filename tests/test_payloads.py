"""Tests for JSON payload parsing. All payloads, including the malformed ones, are synthetic."""

import json
from datetime import UTC, datetime
from unittest import mock

from pyspark.sql.functions import lit

from airlens.analytics.deliveries import profile_payload_fields
from airlens.functions.payload import is_json_object, record_count
from airlens.operators import payloads
from airlens.operators.payloads import (
    read_items,
    filter_rejected_items,
    filter_valid_items,
)
from airlens.schemas import POLLUTANTS, RAW_RESPONSES
from tests.support import evaluate, hour, table, values

MALFORMED_PAYLOADS = [
    "",
    "null",
    "[]",
    '"text"',
    '[{"list":[{"dt":1}]}]',
    '{"list":[{"dt":1},{"dt":',
    '{"list":[{"dt":1}]} trailing',
    '{"list":[{"dt":1}]}{}',
    '{"list":[{"dt":1}]}}',
    '{"list":[{"dt":1},]}',
    '{"list":[{"dt":NaN}]}',
    "{'list':[{'dt':1}]}",
    "<html>busy</html>",
]
EMPTY_PAYLOADS = [
    "{}",
    ' {"list":[]}\n',
    '{"list":null}',
    '{"list":"none"}',
    '{"LIST":[{"dt":1}]}',
]


def parse_payload_items(spark, *bodies):
    rows = [(response_id, "here", body) for response_id, body in enumerate(bodies)]
    return read_items(
        spark.createDataFrame(
            rows, "raw_response_id long, geo_id string, payload_json string"
        )
    )


def test_is_json_object_requires_single_complete_object(spark):
    actual = evaluate(
        spark,
        is_json_object(),
        "payload_json string",
        [None, *MALFORMED_PAYLOADS, *EMPTY_PAYLOADS],
    )
    assert actual == [False] * (len(MALFORMED_PAYLOADS) + 1) + [True] * len(
        EMPTY_PAYLOADS
    )


def test_payload_fragment_validation_matches_json_module(spark):
    body = r'{"a":[1.5e1,null],"list":[{"main":{"aqi":2},"dt":"1\"}"}, {}],"b":{"c":[{}]},"d":true} '
    fragments = sorted(
        {body[start:end] for end in range(len(body) + 1) for start in range(end)}
    )
    fragments += [body[:i] + body[i + 1 :] for i in range(len(body))]

    def is_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    expected = [is_object(text) for text in fragments]
    assert (
        evaluate(spark, is_json_object(), "payload_json string", fragments) == expected
    )
    malformed_ids = values(
        parse_payload_items(spark, *fragments).filter("reason = 'broken_json'"),
        "raw_response_id",
    )
    assert malformed_ids == [i for i, is_valid in enumerate(expected) if not is_valid]


def test_rejects_malformed_payloads_but_not_empty_payloads(spark):
    items_df = parse_payload_items(spark, *MALFORMED_PAYLOADS, *EMPTY_PAYLOADS)
    assert filter_valid_items(items_df).isEmpty()
    rejects = values(
        filter_rejected_items(items_df), "raw_response_id", "position", "reason"
    )
    assert rejects == [(i, -1, "broken_json") for i in range(len(MALFORMED_PAYLOADS))]


def test_invalid_items_do_not_affect_valid_items_in_same_payload(spark):
    items_df = parse_payload_items(
        spark,
        '{"list":[5,{"dt":60.9,"main":3},null,[1],{"dt":"soon"},{},{"dt":1e30},{"dt":"-120.5"}]}',
    )
    assert values(filter_valid_items(items_df), "position", "ts", "aqi") == [
        (1, datetime.fromtimestamp(60, UTC), None),
        (7, datetime.fromtimestamp(-120, UTC), None),
    ]
    assert values(filter_rejected_items(items_df), "position", "reason") == [
        (i, "bad_dt") for i in (0, 2, 3, 4, 5, 6)
    ]


def test_parses_only_finite_numbers_quoted_or_unquoted(spark):
    components = '"co":true,"no":"1d","no2":1e400,"o3":"NaN","so2":[1],"nh3":"","pm2_5" : "1.5","PM10":7'
    quoted = (
        f'{{"list":[{{"dt":1,"main":{{"aqi":"2.7"}},"components":{{{components}}}}}]}}'
    )
    unquoted = '{"list":[{"dt":1,"main":{"aqi":-2.7},"components":{"co":false,"no2":1e400,"pm2_5":-9999,"PM10":7}}]}'
    rows = values(
        filter_valid_items(parse_payload_items(spark, quoted, unquoted)),
        "raw_response_id",
        "aqi",
        *POLLUTANTS,
    )
    assert rows == [(0, 2, *[None] * 6, 1.5, None), (1, -2, *[None] * 6, -9999.0, None)]


def make_payload_with_value(value: str, separator: str = ":") -> str:
    """Build a payload with an extra string field, using JSON `value` for the second item's dt, aqi and pm10."""
    dt, aqi, pm10 = (f'"{name}"{separator}{value}' for name in ("dt", "aqi", "pm10"))
    return f'{{"unit":"ug/m3","list":[{{"dt":5}},{{{dt},"main":{{{aqi}}},"components":{{{pm10}}}}}]}}'


def test_quoted_numbers_and_placeholders_parse_without_fallback(spark):
    cases = {
        '"2.5"': 2.5,
        '"-1e2"': -100.0,
        '"0"': 0.0,
        '"n/a"': None,
        '""': None,
        '"NaN"': None,
        "7": 7.0,
    }
    bodies = [
        make_payload_with_value(text, separator)
        for separator in (":", ": ")
        for text in cases
    ]
    with mock.patch.object(payloads, "is_json_object", lambda: lit(False)):
        items_df = parse_payload_items(spark, *bodies).filter("position = 1")
    assert values(items_df, "raw_response_id", "pm10") == list(
        enumerate([*cases.values()] * 2)
    )


def test_single_pass_parsing_matches_per_item_parsing(spark):
    numbers = ["1", "-0.0", "0.1", "1E+2", "1e400", "1e-400", "9007199254740993"]
    numbers += ["1" * 25, "1" * 2000, "0." + "3" * 2000]
    nonstandard = [
        " 1",
        "1 ",
        "+1",
        "01",
        ".5",
        "1.",
        "1,5",
        "1d",
        "0x10",
        "-",
        "inf",
        "-Infinity",
        "٣",
        "null",
    ]
    escapes = [r"1", r"a\"b", r"\q", "a\tb", r"\"dt\":\"1\"", "}", ":"]
    invalid = [
        '"1"2',
        '"1".5',
        '"1"e3',
        '""1',
        '"1',
        '"a""b"',
        '"1":2',
        "true",
        '["1"]',
        '{"dt":"1"}',
    ]
    bodies = [
        make_payload_with_value(value)
        for value in [
            *(f'"{text}"' for text in numbers + nonstandard + escapes),
            *invalid,
        ]
    ]
    with mock.patch.object(payloads, "parsed_whole", lambda _: lit(False)):
        per_item_df = parse_payload_items(spark, *bodies)
    assert values(parse_payload_items(spark, *bodies), *per_item_df.columns) == values(
        per_item_df, *per_item_df.columns
    )


def test_record_count_counts_every_item(spark):
    counts = evaluate(
        spark,
        record_count(),
        "payload_json string",
        ['{"list":[1,null,{"dt":2}]}', *EMPTY_PAYLOADS],
    )
    assert counts == [3] + [0] * len(EMPTY_PAYLOADS)


def test_field_profile_detects_unknown_fields_and_distinguishes_types(spark):
    bodies = [
        r'{"a\":1":"{\"x\":2}","list":[{"dt":"5","main":null},{"dt":-1e3,"components":{"pm1":[]}},"{\"dt\":1}"]}',
        '\n{"list" : [{"dt" : 7,"ok":false},{"dt":8,"ok":true}]}',
        '{"list":[{"cut":',
    ]
    rows = [
        {"id": i, "fetched_at": hour(i), "payload_json": body}
        for i, body in enumerate(bodies)
    ]
    profile_df = profile_payload_fields(table(spark, RAW_RESPONSES, rows))
    assert values(
        profile_df,
        "path",
        "json_type",
        "occurrences",
        "responses",
        "first_fetched_at",
        "known",
    ) == [
        ('a":1', "string", 1, 1, hour(0), False),
        ("list", "array", 2, 2, hour(0), True),
        ("list.components", "object", 1, 1, hour(0), True),
        ("list.components.pm1", "array", 1, 1, hour(0), False),
        ("list.dt", "number", 3, 2, hour(0), True),
        ("list.dt", "string", 1, 1, hour(0), True),
        ("list.main", "null", 1, 1, hour(0), True),
        ("list.ok", "boolean", 2, 1, hour(1), False),
    ]
