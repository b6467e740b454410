"""Tests for city CSV parsing, seeding and geocoding."""

import csv
import io
import random

import pytest
from airlens.operators import cities
from airlens.operators.geocoding import resolve_coordinates
from airlens.schemas import CITIES, CITY_CSV_LINES, GEOCODE_RESPONSES, GEOCODING_CACHE
from tests.support import hour, table, values

COUNTS = ("inserted", "skipped_existing", "skipped_invalid")


def write(path, text: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def make_geocode_response(
    response_id: int, query: str, hour_offset: int, *coordinates
) -> dict:
    candidates = [(lat, lon, "name", None, "XX") for lat, lon in coordinates]
    return {
        "response_id": response_id,
        "query_text": query,
        "fetched_at": hour(hour_offset),
        "candidates": candidates,
    }


def test_record_boundaries_match_csv_reader(spark, either_layout):
    rng = random.Random(4)
    lines = ["".join(rng.choices('a,,""', k=rng.randint(1, 6))) for _ in range(400)]
    reader = csv.reader(io.StringIO("\n".join(lines)))
    record_ends = [reader.line_num for _ in reader]
    rows = [
        {"line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, start=1)
    ]
    merged_df = cities.merge_multiline_records(
        cities.with_record_numbers(table(spark, CITY_CSV_LINES, rows, file_name="a"))
    )
    expected = [
        "\n".join(lines[start:end])
        for start, end in zip([0, *record_ends], record_ends)
    ]
    assert values(merged_df, "line_no", "line_text") == list(
        enumerate(expected, start=1)
    )


def test_geocoding_prefers_cache_then_first_candidate_of_latest_response(spark):
    names = ["Cached", "Fresh", "Emptied", "Impossible", "Unasked"]
    rows = [{"id": city_id, "city": name} for city_id, name in enumerate(names)]
    cities_df = table(spark, CITIES, rows, country_code="XX", is_active=True)
    cache_df = table(
        spark,
        GEOCODING_CACHE,
        [{"id": 1, "city_id": 0, "lat": 1, "lon": 1, "fetched_at": hour(0)}],
    )
    responses = [
        make_geocode_response(1, "Cached,XX", 5, (9.0, 9.0)),
        make_geocode_response(2, "Fresh,XX", 5, (9.0, 9.0)),
        make_geocode_response(3, "Fresh,XX", 5, (-48.8566005, 2.0), (9.0, 9.0)),
        make_geocode_response(5, "Emptied,XX", 1, (9.0, 9.0)),
        make_geocode_response(4, "Emptied,XX", 2),
        make_geocode_response(6, "Impossible,XX", 1, (91.0, 9.0), (9.0, 9.0)),
        make_geocode_response(7, "unasked,XX", 1, (9.0, 9.0)),
    ]
    resolved_df = resolve_coordinates(
        cities.active_cities(cities_df),
        cache_df,
        table(spark, GEOCODE_RESPONSES, responses),
    )
    assert values(
        resolved_df.selectExpr("city_id", "outcome", "string(lat) AS lat"),
        "city_id",
        "outcome",
        "lat",
    ) == [
        (0, "cached", "1.000000"),
        (1, "geocoded", "-48.856601"),
        *[(city_id, "unresolved", None) for city_id in (2, 3, 4)],
    ]
