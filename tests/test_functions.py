"""Tests comparing column expressions with the Python standard library."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from airlens.functions import numbers, scoring, text, times
from tests.support import evaluate, values


@pytest.mark.parametrize("digits", [3, 4])
def test_round_binary_matches_python_round(spark, digits):
    rng = random.Random(digits)
    ties = [
        (rng.randrange(-(10**9), 10**9) * 10 + 5) / 10 ** (digits + 1)
        for _ in range(3000)
    ]
    samples = [10.0015, 1.0005, 0.0625, -0.0625, 0.03125, 0.0, 99999999.9995, *ties]
    rounded = evaluate(spark, numbers.round_binary("x", digits), "x double", samples)
    assert rounded == [round(x, digits) for x in samples]


@pytest.mark.parametrize("decimals", [2, 4, 6])
def test_exact_mean_rounds_decimal_ties_away_from_zero(spark, decimals):
    rng = random.Random(decimals)
    groups = [
        [
            Decimal(rng.randrange(-40_000, 400_000) * 25).scaleb(-decimals)
            for _ in range(rng.randint(1, 24))
        ]
        for _ in range(1500)
    ]
    rows = [(key, float(x)) for key, group in enumerate(groups) for x in group]
    df = spark.createDataFrame(rows, "key int, x double")
    means_df = df.groupBy("key").agg(numbers.exact_mean("x").alias("mean"))
    expected = [
        float((sum(group) / len(group)).quantize(Decimal("0.0001"), ROUND_HALF_UP))
        for group in groups
    ]
    assert values(means_df, "key", "mean") == list(enumerate(expected))


def test_risk_score_rounds_like_numpy(spark):
    rng = np.random.default_rng(1)
    aqi = rng.integers(0, 7, 5000)
    levels = rng.integers(0, 30000, (4, 5000)) / 100
    expected = np.round(
        aqi * 10.0
        + levels[0] * 0.8
        + levels[1] * 0.3
        + levels[2] * 0.05
        + levels[3] * 0.05,
        3,
    )
    rows = [
        *zip(aqi.tolist(), *levels.tolist()),
        (1, None, None, 0.05, None),
        (None,) * 5,
    ]
    schema = "aqi int, pm2_5 double, pm10 double, o3 double, no2 double"
    assert evaluate(spark, scoring.risk_score(), schema, rows) == [
        *expected,
        10.002,
        0.0,
    ]


def test_aqi_category_labels(spark):
    labels = evaluate(
        spark, scoring.aqi_category(), "aqi int", [None, 0, 1, 2, 3, 4, 5, 6]
    )
    assert labels == [
        "Unknown",
        "Unknown",
        "Good",
        "Fair",
        "Moderate",
        "Poor",
        "Very Poor",
        "Unknown",
    ]


def test_geo_id_formats_coordinates_like_python_floats(spark):
    coordinates = [
        ("24.914250", "2"),
        ("-0.000040", "0.000050"),
        ("0.031250", "-179.999950"),
        ("43.653450", "-79.383950"),
    ]
    rows = [("New Town", "XX", Decimal(lat), Decimal(lon)) for lat, lon in coordinates]
    geo_ids = evaluate(
        spark,
        text.geo_id(),
        "city string, country_code string, lat decimal(9,6), lon decimal(9,6)",
        rows,
    )
    assert geo_ids == [
        f"New_Town,XX:{float(lat):.4f},{float(lon):.4f}" for lat, lon in coordinates
    ]
    assert geo_ids[0] == "New_Town,XX:24.9142,2.0000"


def test_geocode_query_omits_empty_state(spark):
    rows = [("Aby", "SE", None), ("Aby", "SE", ""), ("Aby", "US", "OR")]
    queries = evaluate(
        spark,
        text.geocode_query(),
        "city string, country_code string, state string",
        rows,
    )
    assert queries == ["Aby,SE", "Aby,SE", "Aby,OR,US"]


def test_clean_text_strips_only_leading_and_trailing_unicode_whitespace(spark):
    samples = ["\t a  b\u00a0\u3000", "NA", "01", " \u2003", "", None]
    assert evaluate(spark, text.clean_text("x"), "x string", samples) == [
        "a  b",
        "NA",
        "01",
        None,
        None,
        None,
    ]


def test_split_csv_line_matches_csv_module(spark):
    rng = random.Random(3)
    lines = [
        "".join(rng.choices('ab ,,""\\é', k=rng.randint(1, 14))) for _ in range(3000)
    ]
    lines.append('"' + 'a ""long"" note, ' * 5000 + '",x')
    assert evaluate(spark, text.split_csv_line("x"), "x string", lines) == [
        next(csv.reader(io.StringIO(x))) for x in lines
    ]


def test_timestamps_are_parsed_strictly_and_converted_to_utc(spark):
    valid = [
        "2025-03-09T02:30:00",
        " 2025-03-01 04:05:00.5Z ",
        "2025-03-01T00:10:00.123456+05:30",
        "2025-03-01T23:00:00-00:45",
        "2024-02-29T12:00:00+23:59",
    ]
    invalid = [
        None,
        "",
        "tonight",
        "2025-02-29T00:00:00",
        "2025-03-01T24:00:00",
        "2025-03-01T23:59:60",
        "2025-03-01",
    ]
    invalid += [
        "2025-03-01T04:05",
        "2025-03-01T04:05:00.1234567",
        "2025-03-01T04:05:00+0100",
        "2025-03-01T04:05:00Z\n",
    ]
    expected = [
        times.as_utc(datetime.fromisoformat(sample.strip())) for sample in valid
    ]
    assert evaluate(
        spark, times.parse_utc("x"), "x string", valid + invalid
    ) == expected + [None] * len(invalid)


def test_formats_and_dates_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
    ]
    assert evaluate(
        spark, times.format_iso_timestamp("x"), "x timestamp", timestamps
    ) == [x.isoformat() for x in timestamps]
    assert evaluate(spark, times.run_id("x"), "x timestamp", timestamps) == [
        "20250309T023000Z",
        "19691231T235959Z",
    ]
    assert evaluate(spark, times.utc_day("x"), "x timestamp", timestamps) == [
        x.date() for x in timestamps
    ]


def test_run_window_converts_offsets():
    window = times.RunWindow.ending(
        datetime(2025, 1, 4, 1, 0, 0, 999, tzinfo=timezone(timedelta(hours=1)))
    )
    assert (window.start_epoch, window.end_epoch, window.hours) == (
        1735689600,
        1735948800,
        72,
    )
    assert times.format_run_id(window.end) == "20250104T000000Z"
    with pytest.raises(ValueError, match="negative"):
        times.RunWindow.ending(hours=-1)
