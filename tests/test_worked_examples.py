"""Tests that compare reports on small datasets with hand-calculated results."""

import math
from datetime import date

import numpy as np
import pytest

from airlens import schemas
from airlens.analytics.summaries import compute_pollutant_correlations
from airlens.plans.catalog import discover_queries
from tests.support import (
    hour,
    item,
    observations,
    payload,
    table,
    values,
    write_data_folder,
)

MARCH = {day: date(2025, 3, day) for day in range(1, 6)}
WINDOW = {"start_epoch": 0, "end_epoch": 3600, "lon": 2}
# The first two days of location "a" start 24 hours apart. Location "b" is at 22.6 degrees west, two hours behind UTC.
GOLD = [
    {
        "geo_id": "a",
        "ts": hour(0),
        "aqi": 1,
        "pm2_5": 10,
        "run_key": 1,
        "raw_response_id": 1,
    },
    {
        "geo_id": "a",
        "ts": hour(1),
        "aqi": 6,
        "pm2_5": -9999,
        "run_key": 1,
        "raw_response_id": 1,
    },
    {
        "geo_id": "a",
        "ts": hour(24),
        "aqi": 4,
        "pm2_5": 20,
        "run_key": 1,
        "raw_response_id": 1,
    },
    {"geo_id": "a", "ts": hour(74), "pm2_5": 30, "run_key": 9, "raw_response_id": 9},
    {
        "geo_id": "b",
        "ts": hour(1),
        "aqi": 2,
        "pm2_5": 5,
        "city_id": 2,
        "lon": "-22.6",
        "run_key": 9,
    },
]
EXPORTS = [
    {"row_id": 1, "ts": hour(0), "aqi": 1, "pm2_5": 10.00004, "exported_at": hour(2)},
    {"row_id": 2, "ts": hour(0), "aqi": 2, "pm2_5": 10.00004, "exported_at": hour(3)},
    {
        "row_id": 3,
        "ts": hour(0),
        "aqi": 1,
        "pm2_5": 10.00004,
        "co": math.nan,
        "exported_at": hour(50),
    },
    *[
        {
            "row_id": 4,
            "ts": hour(24),
            "aqi": 4,
            "pm2_5": math.inf,
            "exported_at": hour(49),
        }
    ]
    * 2,
    {"row_id": 5, "ts": hour(2), "exported_at": hour(51)},
    {"row_id": 6, "geo_id": None, "lat": math.nan, "exported_at": hour(99)},
]
RESPONSES = [
    {
        "id": 1,
        "run_key": 1,
        "city_id": 1,
        "payload_json": payload(item(0, 2), item(0, 1, pm2_5=10.00004), item(1, 6)),
    },
    # An out-of-range timestamp (epoch milliseconds) still counts as an hourly row in the batch.
    {
        "id": 2,
        "run_key": 2,
        "city_id": 1,
        "payload_json": payload(item(0, 3), {"dt": 1741000000000}, {"dt": "x"}),
    },
]
EVENTS = [
    {
        "seq": 3,
        "run_id": "first",
        "status": "succeeded",
        "gold_row_count": 7,
        "finished_at": hour(0.5),
    },
    {
        "seq": 1,
        "run_id": "first",
        "status": "failed",
        "city_count": 2,
        "gold_row_count": 1,
    },
    {"seq": 4, "run_id": "second", "status": "succeeded", "finished_at": hour(2)},
    {"seq": 5, "run_id": "unknown", "status": "failed"},
]
ATTEMPTS = [
    {"response_id": 9, "lat": 1, "fetched_at": hour(0)},
    *[{"response_id": 2, "lat": 1, "fetched_at": hour(0.25), "status_code": 429}] * 2,
    {
        "response_id": 3,
        "lat": 1,
        "fetched_at": hour(0.5),
        "status_code": 200,
        "payload_json": "{",
    },
    {
        "response_id": 4,
        "lat": 1,
        "fetched_at": hour(1),
        "status_code": 200,
        "payload_json": "{}",
    },
    {"response_id": 5, "lat": 3, "fetched_at": hour(0), "status_code": 500},
    {"response_id": 6, "fetched_at": hour(0)},
]

# Query name -> (filter condition, space-separated columns, expected rows).
EXAMPLES = {
    "check_unique_keys": (
        "duplicate_keys > 0",
        "table_name row_count duplicate_keys surplus_rows max_rows_per_key",
        [
            ("batch_rows", 7, 2, 3, 3),
            ("history_responses", 7, 1, 4, 5),
            ("raw_responses", 2, 1, 1, 2),
        ],
    ),
    "check_foreign_keys": (
        "orphan_rows > 0",
        "table_name column_name checked_rows orphan_rows orphan_keys",
        [
            ("observations", "raw_response_id", 4, 1, 1),
            ("observations", "run_key", 5, 2, 1),
            ("run_status_events", "run_id", 4, 1, 1),
        ],
    ),
    "check_columns": (
        "column_name IN ('co', 'geo_id', 'lat', 'pm2_5')",
        "column_name required null_rows nan_rows out_of_range_rows violations",
        [
            ("co", False, 6, 1, 0, 0),
            ("geo_id", True, 1, 0, 0, 1),
            ("lat", True, 0, 1, 0, 1),
            ("pm2_5", False, 2, 0, 2, 2),
        ],
    ),
    "export_reconcile": (
        "true",
        "geo_id only_stored only_exported equal_rows different_rows first_different_ts",
        [("a", 2, 1, 1, 1, hour(24)), ("b", 1, 0, 0, 0, None)],
    ),
    "gold_lineage_audit": (
        "true",
        "geo_id ts status newest_response_id outdated",
        [
            ("a", hour(0), "verified", 2, True),
            ("a", hour(1), "different", 1, False),
            ("a", hour(24), "no_item", None, False),
            ("a", hour(74), "dangling", None, False),
            ("b", hour(1), "unlinked", None, False),
        ],
    ),
    "run_metrics": (
        "true",
        "run_id city_count new_responses reused_responses batch_gold_rows current_gold_rows",
        [("first", 1, 1, 1, 3, 3), ("second", 0, 0, 0, 0, 0), ("third", 1, 0, 2, 3, 0)],
    ),
    "run_reliability_daily": (
        "true",
        "day runs succeeded failed unfinished recovered median_seconds max_seconds",
        [(MARCH[1], 3, 2, 0, 1, 1, 2700, 3600)],
    ),
    "recent_runs": (
        "true",
        "position run_id status city_count gold_row_count",
        [
            (1, "third", "running", None, None),
            (2, "second", "succeeded", None, None),
            (3, "first", "succeeded", 2, 7),
        ],
    ),
    "api_retry_report": (
        "true",
        "first_response_id attempts throttled timeouts good_attempt wait_seconds",
        [(5, 1, 0, 0, None, None), (9, 4, 1, 1, 4, 3600)],
    ),
    "city_freshness": (
        "true",
        "city_id locations hours_behind status",
        [(1, 1, 0, "fresh"), (2, 1, 73, "stale"), (3, 0, None, "never")],
    ),
    "snapshot_history": (
        "true",
        "day geo_id ts aqi",
        [
            (MARCH[1], "a", hour(0), 2),
            (MARCH[2], "a", hour(0), 2),
            (MARCH[3], "a", hour(24), 4),
        ],
    ),
    "provider_revisions": (
        "true",
        "ts versions revisions last_revised_at first_aqi last_aqi",
        [(hour(0), 3, 2, hour(50), 1, 1)],
    ),
    "daily_location_stats": (
        "geo_id = 'a'",
        "day row_count pm2_5_count pm2_5_avg worst_aqi peak_risk peak_ts",
        [
            (MARCH[1], 2, 1, 10, 1, 18, hour(0)),
            (MARCH[2], 1, 1, 20, 4, 56, hour(24)),
            (MARCH[4], 1, 1, 30, None, 24, hour(74)),
        ],
    ),
    "category_hours": (
        "true",
        "geo_id good fair poor unknown_hours usual_category",
        [("a", 1, 0, 1, 2, "Poor"), ("b", 0, 1, 0, 0, "Fair")],
    ),
    "diurnal_profile": (
        "true",
        "local_hour row_count pm2_5_avg pm2_5_median",
        [(0, 2, 15, 15), (1, 1, None, None), (2, 1, 30, 30), (23, 1, 5, 5)],
    ),
    "daily_risk_ranks": (
        "true",
        "day geo_id risk_rank previous_rank rank_change",
        [
            (MARCH[1], "a", 2, None, None),
            (MARCH[1], "b", 1, None, None),
            (MARCH[2], "a", 1, 2, 1),
            (MARCH[4], "a", 1, None, None),
        ],
    ),
    "trend_72h": (
        "true",
        "geo_id recent_values recent_avg previous_avg slope_per_hour",
        [("a", 2, 25, 10, pytest.approx(0.2)), ("b", 1, 5, None, None)],
    ),
    "heavy_hitter_locations": (
        "true",
        "geo_id estimated_rows total_rows",
        [("a", 6, 6)],
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    runs = [
        {"id": 1, "run_id": "first", "started_at": hour(0), "window_end_utc": hour(2)},
        {"id": 2, "run_id": "second", "started_at": hour(1), "window_end_utc": hour(3)},
        {"id": 3, "run_id": "third", "started_at": hour(1), "window_end_utc": hour(2)},
    ]
    responses = [{**row, "fetched_at": hour(100 * row["id"])} for row in RESPONSES]
    request_window = {"request_start_utc": hour(0), "request_end_utc": hour(2)}
    tables = {
        "observations": observations(spark, GOLD, updated_at=hour(100)),
        "batch_rows": table(spark, schemas.BATCH_ROWS, EXPORTS, geo_id="a", lat=1),
        "cities": table(
            spark,
            schemas.CITIES,
            [{"id": n, "city": str(n), "is_active": n < 4} for n in range(1, 5)],
        ),
        "etl_runs": table(spark, schemas.ETL_RUNS, runs, window_start_utc=hour(0)),
        "run_status_events": table(spark, schemas.RUN_STATUS_EVENTS, EVENTS),
        "raw_responses": table(
            spark, schemas.RAW_RESPONSES, responses, geo_id="a", **request_window
        ),
        "history_responses": table(
            spark, schemas.HISTORY_RESPONSES, ATTEMPTS, **WINDOW
        ),
    }
    return write_data_folder(spark, tmp_path_factory.mktemp("worked"), tables)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_hand_calculated_result(spark, folder, name):
    condition, columns, expected = EXAMPLES[name]
    assert (
        values(
            discover_queries()[name](spark, folder).filter(condition), *columns.split()
        )
        == expected
    )


@pytest.mark.parametrize(("level", "spread"), [(20_000, 0.001), (1e6, 0.01)])
def test_correlation_is_numerically_stable_with_large_mean_and_small_variance(
    spark, level, spread
):
    signal, noise = np.random.default_rng(1).normal(size=(2, 500))
    co = (level + spread * signal).round(4)
    no2 = (50 + signal + noise).round(4)
    rows = [
        {"co": a, "no2": b, "o3": 7, "so2": i % 2 or None}
        for i, (a, b) in enumerate(zip(co, no2))
    ]
    co_pairs_df = compute_pollutant_correlations(observations(spark, rows)).filter(
        "pollutant_a = 'co'"
    )
    correlations = dict(values(co_pairs_df, "pollutant_b", "correlation"))
    assert (
        correlations["no2"] == pytest.approx(np.corrcoef(co, no2)[0, 1], abs=1e-6)
        and correlations["o3"] is None
    )
