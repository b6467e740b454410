"""Tests for transforming raw API responses into scored gold rows."""

from airlens.operators.transform import (
    build_gold,
    enrich_responses,
    score,
    score_latest,
    with_rolling_mean,
)
from airlens.schemas import BATCH_COLUMNS, CITIES, DERIVED_COLUMNS, RAW_RESPONSES
from tests.support import hour, item, observations, payload, table, values


def responses(spark, *rows):
    cities_df = table(spark, CITIES, [{"id": 1, "city": "Aby", "country_code": "SE"}])
    raw_df = table(
        spark,
        RAW_RESPONSES,
        rows,
        run_key=7,
        city_id=1,
        geo_id="aby",
        lat=1,
        lon=2,
        fetched_at=hour(0),
    )
    return enrich_responses(raw_df, cities_df)


def test_single_item_produces_scored_row_with_lineage(spark):
    body = payload(item(0, aqi=2, pm2_5=10, pm10=20, co=100, no2=0.2, o3=3))
    gold_df = build_gold(responses(spark, {"id": 3, "payload_json": body})).rows
    actual = values(
        gold_df, "run_key", "raw_response_id", "city_id", "city", "ts", *DERIVED_COLUMNS
    )
    assert actual == [(7, 3, 1, "Aby", hour(0), 10.0, "Fair", 34.16)]


def test_deduplication_keeps_entire_last_item_of_latest_response(spark):
    batch_df = responses(
        spark,
        {
            "id": 1,
            "fetched_at": hour(9),
            "payload_json": payload(item(0, pm2_5=5, co=1), item(0, pm2_5=7)),
        },
        {
            "id": 2,
            "fetched_at": hour(8),
            "payload_json": payload(item(0, pm2_5=99, co=2), item(1, pm2_5=1)),
        },
        {
            "id": 3,
            "fetched_at": hour(10),
            "city_id": 404,
            "payload_json": payload(item(0, pm2_5=50)),
        },
    )
    assert values(build_gold(batch_df).rows, "ts", "pm2_5", "co", "pm2_5_24h_avg") == [
        (hour(0), 7.0, None, 7.0),
        (hour(1), 1.0, None, 4.0),
    ]


def test_rejects_are_not_deduplicated(spark):
    # The truncated JSON payloads are synthetic test data.
    bodies = [payload({}, {}, item(0)), "{", "{"]
    batch_df = responses(
        spark,
        *[{"id": i, "payload_json": body} for i, body in enumerate(bodies, start=1)],
    )
    assert values(build_gold(batch_df).rejects, "raw_response_id", "position") == [
        (1, 0),
        (1, 1),
        (2, -1),
        (3, -1),
    ]


def test_empty_batch_preserves_columns(spark):
    gold_df = build_gold(responses(spark)).rows
    assert gold_df.isEmpty()
    assert tuple(gold_df.columns[: len(BATCH_COLUMNS)]) == BATCH_COLUMNS


def test_rolling_mean_uses_row_based_window_including_null_rows(spark, either_layout):
    irregular_rows = [
        {"geo_id": "a", "ts": hour(i**2), "pm2_5": i} for i in range(1, 27)
    ]
    rows_with_nulls = [
        {"geo_id": "b", "ts": hour(i), "pm2_5": pm2_5}
        for i, pm2_5 in enumerate([None, 10, None, 20])
    ]
    means = values(
        with_rolling_mean(observations(spark, irregular_rows + rows_with_nulls)),
        "geo_id",
        "ts",
        "pm2_5_24h_avg",
    )
    assert [mean for *_, mean in means[-7:]] == [
        12.5,
        13.5,
        14.5,
        None,
        10.0,
        10.0,
        15.0,
    ]


def test_score_latest_matches_full_scoring_for_latest_rows(spark):
    rows = [
        {
            "geo_id": f"g{n % 3}",
            "ts": hour(n),
            "pm2_5": round(n * 1.37 % 11, 2),
            "aqi": n % 7,
        }
        for n in range(100)
    ]
    gold_df = observations(spark, rows)
    columns = ("geo_id", "ts", *DERIVED_COLUMNS)
    assert values(score_latest(gold_df), *columns) == values(
        score(gold_df).filter(gold_df.ts >= hour(97)), *columns
    )
