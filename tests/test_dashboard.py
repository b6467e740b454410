"""Tests for how dashboard views handle nulls, ties and empty tables."""

import json

import pyarrow.parquet as pq
from airlens.operators import dashboard
from airlens.operators.transform import score, with_risk
from tests.support import hour, observations, records, values


def make_latest_rows(spark, rows):
    keyed_rows = [{"geo_id": row["city"].lower(), **row} for row in rows]
    return with_risk(
        dashboard.get_latest_rows(observations(spark, keyed_rows, ts=hour(0)))
    )


def exported(export_dir) -> list[dict]:
    return [
        json.loads(line)
        for part in sorted(export_dir.glob("part-*"))
        for line in part.read_text("utf-8").splitlines()
    ]


def test_summary_uses_only_latest_rows_without_filling_nulls(spark):
    rows = [
        {"city": "Lagos", "ts": hour(10), "aqi": 2, "pm2_5": 12.2},
        {"city": "Toronto", "ts": hour(11), "aqi": 1, "pm2_5": 8.9},
        {"city": "Oslo", "ts": hour(1), "aqi": 5, "pm2_5": 500},
        {"city": "Oslo", "ts": hour(2)},
    ]
    (summary,) = records(dashboard.summarize(make_latest_rows(spark, rows)))
    assert (summary["row_count"], summary["location_count"]) == (4, 3)
    assert (summary["latest_ts"], summary["average_aqi"]) == (hour(11), 1.5)
    assert summary["highest_risk"]["city"] == summary["worst_pm25"]["city"] == "Lagos"


def test_null_ranks_as_zero_in_rankings_but_last_in_summary(spark):
    latest_df = make_latest_rows(
        spark, [{"city": "B", "pm2_5": 0}, {"city": "A"}, {"city": "0", "pm2_5": -9999}]
    )
    assert values(
        dashboard.rank_by_metrics(latest_df, ["pm2_5"]), "position", "city"
    ) == [(1, "A"), (2, "B"), (3, "0")]
    assert records(dashboard.summarize(latest_df))[0]["worst_pm25"]["city"] == "B"
    assert (
        records(dashboard.summarize(latest_df.filter("city = 'A'")))[0]["worst_pm25"][
            "city"
        ]
        == "A"
    )


def test_unknown_selection_falls_back_to_first_location(spark):
    selected_df = dashboard.select_locations(
        make_latest_rows(spark, [{"city": "aby"}, {"city": "Zug"}]), ["aby", "gone", ""]
    )
    assert values(selected_df, "requested", "city") == [
        ("", "Zug"),
        ("aby", "aby"),
        ("gone", "Zug"),
    ]


def test_string_timestamps_are_parsed_or_dropped(spark):
    df = spark.createDataFrame(
        [("2025-03-01T02:00:00+01:00",), ("never",), (None,)], "ts string"
    )
    assert values(dashboard.filter_valid_ts(df), "ts") == [hour(1)]
