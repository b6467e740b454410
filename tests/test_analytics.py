"""Tests for analytics reports on boundary cases and on data skewed towards one location."""

import random

import pytest

from airlens.analytics import summaries, timeseries
from airlens.plans import analytics, analytics_sql
from airlens.schemas import BATCH_ROWS, OBSERVATIONS, POLLUTANTS
from tests.support import (
    assert_same_rows,
    hour,
    observations,
    run_sql,
    table,
    values,
    write_data_folder,
)


def make_hourly_series(spark, values_by_hour: dict, column: str = "pm2_5"):
    return observations(
        spark,
        [
            {"ts": hour(offset), column: value}
            for offset, value in values_by_hour.items()
        ],
    )


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory) -> str:
    """Write data skewed towards one location, day and hour, with off-hour times, gaps, nulls and failed readings."""
    rng = random.Random(11)

    def random_measurements() -> dict:
        levels = {
            name: rng.choice([None, -9999, 0, 400, *[round(rng.uniform(1, 40), 4)] * 8])
            for name in POLLUTANTS
        }
        return {"aqi": rng.choice([None, 0, 3, 4, 4, 5, 5, 5]), **levels}

    keys = [("hot", step / 2) for step in rng.sample(range(1100), 700)] + [("hot", 900)]
    keys += [
        (f"g{index}", step) for index in range(120) for step in rng.sample(range(30), 2)
    ]
    gold_rows = [
        {"id": n, "geo_id": geo_id, "ts": hour(offset), **random_measurements()}
        for n, (geo_id, offset) in enumerate(keys)
    ]
    export_rows = [
        {
            "row_id": n,
            "ts": hour(max(0, n - 300) % 9),
            "exported_at": hour(n % 50),
            "aqi": n % 7 // 5,
        }
        for n in range(400)
    ]
    tables = {
        OBSERVATIONS.name: observations(spark, gold_rows),
        BATCH_ROWS.name: table(spark, BATCH_ROWS, export_rows * 2, geo_id="hot"),
    }
    return write_data_folder(spark, tmp_path_factory.mktemp("lopsided"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "pm25_clock_24h_avg",
        "poor_air_episodes",
        "pm25_spikes",
        "pm25_smoothing",
        "hourly_gap_fill",
        "backfill_plan",
        "trend_72h",
        "daily_risk_ranks",
        "provider_revisions",
    ],
)
def test_reports_match_reference_sql_on_skewed_data(
    spark, lopsided, either_layout, name
):
    assert_same_rows(
        getattr(analytics, name)(spark, lopsided),
        run_sql(getattr(analytics_sql, name.upper()), lopsided),
    )


def test_interpolates_gaps_up_to_six_hours_without_extrapolating(spark):
    sparse_df = make_hourly_series(
        spark, {0: None, 1: 10, 2.5: 99, 3: -1, 7: 70, 14: 0, 15: None}
    )
    filled_rows = values(timeseries.fill_gaps(sparse_df), "ts", "pm2_5")
    assert [level for _, level in filled_rows] == [
        None,
        10,
        20,
        30,
        40,
        50,
        60,
        70,
        *[None] * 6,
        0,
        None,
    ]


def test_fills_multi_year_gap_with_hourly_rows(spark):
    filled_df = timeseries.fill_gaps(make_hourly_series(spark, {0: 1, 25_000: 2}))
    assert filled_df.count() == filled_df.select("ts").distinct().count() == 25_001


def test_backfill_splits_long_gaps_into_72_hour_requests(spark):
    requests_df = timeseries.plan_backfill_requests(
        make_hourly_series(spark, {0.5: None, 1: None, 147: 1})
    )
    assert values(requests_df, "window_start", "window_end", "missing_hours") == [
        (hour(2), hour(73), 72),
        (hour(74), hour(145), 72),
        (hour(146), hour(146), 1),
    ]


def test_spike_must_strictly_exceed_three_times_the_median(spark):
    spikes_df = timeseries.detect_spikes(
        make_hourly_series(
            spark, {**dict.fromkeys(range(12), "0.7"), 12: "2.1", 13: "2.1001"}
        )
    )
    assert values(spikes_df, "ts", "baseline_values", "baseline_median") == [
        (hour(13), 13, 0.7)
    ]


def test_episode_ends_at_missing_hour_or_non_poor_reading(spark):
    episodes_df = timeseries.find_poor_air_episodes(
        make_hourly_series(spark, {23: 4, 24: 5, 26: 4, 26.5: None, 27: 4}, "aqi")
    )
    actual = values(episodes_df, "start_ts", "row_count", "worst_aqi")
    assert actual == [(hour(23), 2, 5), (hour(26), 1, 4), (hour(27), 1, 4)]


def test_correlation_is_null_for_zero_variance_but_defined_for_tiny_variance(spark):
    rows = [
        {"co": "100.0001", "no": 3, "no2": "0.1"},
        {"co": "100.0002", "no": 1, "no2": "0.1"},
        {"no2": 7, "o3": 1},
    ]
    pairs_df = summaries.compute_pollutant_correlations(observations(spark, rows))
    pairs_df = pairs_df.filter(
        "pollutant_a = 'co' AND pollutant_b IN ('no', 'no2', 'o3')"
    )
    assert values(pairs_df, "pollutant_b", "pairs", "correlation") == [
        ("no", 2, -1.0),
        ("no2", 2, None),
        ("o3", 0, None),
    ]


def test_tied_risk_terms_rank_in_listed_order_and_negatives_count_as_zero(spark):
    reading = {"aqi": -1, "pm2_5": "0.3", "pm10": "0.8", "o3": -9999, "no2": "4.8"}
    terms = values(
        summaries.compute_risk_contributions(observations(spark, [reading])),
        "term_rank",
        "term",
        "mean_points",
    )
    assert [term[1:] for term in terms] == [
        ("pm2_5", 0.24),
        ("pm10", 0.24),
        ("no2", 0.24),
        ("aqi", 0),
        ("o3", 0),
    ]


def test_empty_table_returns_grand_total_row(spark):
    totals_df = summaries.compute_country_day_totals(observations(spark, []))
    assert values(totals_df, "level", "row_count", "locations", "pm2_5_avg") == [
        ("total", 0, 0, None)
    ]
