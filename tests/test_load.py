"""Tests for upserting into the gold table and publishing to other targets."""

import math
from decimal import Decimal

import pytest

from airlens.jobs.load import merge_exports
from airlens.jobs.rebuild import rekey_locations, rescore_gold
from airlens.operators.conform import to_gold_types, with_validation_error
from airlens.schemas import CITIES, DERIVED_COLUMNS, GEOCODING_CACHE, GOLD, SCORED_ROWS
from airlens.sources.exports import object_path
from tests.support import DEFAULT_LOCATION, exports, hour, physical_plan, table, values


def make_scored_rows(spark, pm2_5_by_hour: dict):
    rows = [
        {"ts": hour(offset), "pm2_5": level} for offset, level in pm2_5_by_hour.items()
    ]
    return table(spark, SCORED_ROWS, rows, aqi_category="Unknown", **DEFAULT_LOCATION)


def test_validation_reports_first_invalid_column(spark):
    cases = [
        ({"co": math.nan, "pm10": -9999, "aqi": 77}, None),
        ({"co": 99999999.99994, "lat": -999.9999994}, None),
        ({"co": 99999999.99995}, "co"),
        ({"lat": -999.9999995}, "lat"),
        ({"lon": math.nan, "geo_id": None}, "lon"),
        ({"no2": -math.inf, "pm10": 1e8}, "no2"),
        ({"ts": None, "run_key": None}, "run_key"),
    ]
    validated_df = to_gold_types(
        with_validation_error(exports(spark, *[row for row, _ in cases]))
    )
    assert [error for _, error in values(validated_df, "row_id", "problem")] == [
        error for _, error in cases
    ]
    assert values(validated_df.filter("co IS NOT NULL"), "co") == [
        Decimal("99999999.9999")
    ]


def test_values_round_half_up_from_decimal_representation(spark):
    levels = [1.00005, -1.00005, 2.675, 0.00004999, 1e-7, 12345678.12345]
    rounded = values(
        to_gold_types(exports(spark, *[{"co": level} for level in levels])),
        "row_id",
        "co",
    )
    assert [str(level) for _, level in rounded] == [
        "1.0001",
        "-1.0001",
        "2.6750",
        "0.0000",
        "0.0000",
        "12345678.1235",
    ]


def test_upsert_overwrites_only_supplied_columns_including_nulls(spark, warehouse):
    merge_exports(
        warehouse,
        exports(spark, {"co": 5, "o3": 6}, {"ts": hour(30), "co": 1}),
        hour(60),
    )
    original_identity, _ = values(warehouse.gold.read(), "ts", "id", "created_at")

    batch_df = exports(
        spark,
        {"pm10": 2, "exported_at": hour(52)},
        {"pm10": 3, "exported_at": hour(51)},
        {"pm10": 1e9, "exported_at": hour(53)},
        {"ts": hour(1)},
    ).drop("o3")
    load = merge_exports(warehouse, batch_df, hour(61))
    for time_is_unique in (True, False):
        assert values(
            load.with_action(warehouse.gold.read(), time_is_unique),
            "ts",
            "co",
            "o3",
            "pm10",
            "action",
        ) == [
            (hour(0), None, 6, 2, "updated"),
            (hour(1), None, None, None, "inserted"),
            (hour(30), 1, None, None, "kept"),
        ]
    assert original_identity in values(warehouse.gold.read(), "ts", "id", "created_at")
    assert values(warehouse.rejects("exported_rows"), "row_id", "problem") == [
        (2, "pm10")
    ]

    rows_before_rerun = values(warehouse.gold.read(), *GOLD.columns)
    merge_exports(warehouse, batch_df, hour(61))
    merge_exports(warehouse, exports(spark), hour(62))
    assert values(warehouse.gold.read(), *GOLD.columns) == rows_before_rerun


def test_incremental_rescore_matches_full_rescore(spark, warehouse):
    merge_exports(
        warehouse,
        exports(spark, *[{"ts": hour(4 * n), "pm2_5": n * n % 17} for n in range(40)]),
    )
    rescore_gold(warehouse)
    load = merge_exports(
        warehouse, exports(spark, {"ts": hour(124), "pm2_5": 500, "aqi": 5})
    )
    rescore_gold(warehouse, since=min(load.days))
    incremental_rows = values(warehouse.gold.read(), "ts", *DERIVED_COLUMNS)
    rescore_gold(warehouse)
    assert incremental_rows == values(warehouse.gold.read(), "ts", *DERIVED_COLUMNS)
    assert incremental_rows[31][2:] == ("Very Poor", 450)


def test_category_and_score_are_derived_from_merged_values(spark, warehouse):
    merge_exports(warehouse, exports(spark, {"aqi": 1, "o3": 100}))
    merge_exports(
        warehouse, exports(spark, {"aqi": 5, "pm10": 10}), measures=["aqi", "pm10"]
    )
    assert values(warehouse.gold.read(), "aqi_category", "risk_score") == [
        ("Very Poor", 58)
    ]


def test_merge_with_rescore_does_not_rewrite_earlier_partitions(spark, warehouse):
    merge_exports(
        warehouse,
        exports(spark, *[{"ts": hour(12 * n), "pm2_5": 1} for n in range(6)]),
        rescore=True,
    )
    first_day_files = warehouse.gold.read([hour(0).date()]).inputFiles()
    merge_exports(
        warehouse, exports(spark, {"ts": hour(24), "pm2_5": 61}), rescore=True
    )
    assert [
        mean for _, mean in values(warehouse.gold.read(), "ts", "pm2_5_24h_avg")
    ] == [1, 1, 21, 16, 13, 11]
    assert warehouse.gold.read([hour(0).date()]).inputFiles() == first_day_files
    last_day_df = warehouse.gold.read_with_day().filter("utc_day = '2025-03-03'")
    assert (
        "PartitionFilters: [isnotnull(utc_day" in physical_plan(last_day_df)
        and last_day_df.count() == 2
    )


def test_rekey_migrates_city_history_to_new_location_key(spark, warehouse):
    new_key = "Aby,SE:3.0000,4.0000"
    warehouse.cities.append(
        table(spark, CITIES, [{"id": 1, "city": "Aby", "country_code": "SE"}])
    )
    warehouse.geocoding_cache.append(
        table(spark, GEOCODING_CACHE, [{"id": 1, "city_id": 1, "lat": 3, "lon": 4}])
    )
    rows = [
        {"id": 1, "ts": hour(0), "pm2_5": 2},
        {"id": 2, "ts": hour(1), "pm2_5": 4, "updated_at": hour(9)},
        {"id": 3, "ts": hour(1), "pm2_5": 99, "geo_id": new_key},
        {"id": 4, "ts": hour(2), "pm2_5": 6, "geo_id": new_key},
        {"id": 5, "ts": hour(2), "pm2_5": 50, "city_id": 7},
    ]
    warehouse.gold.append(
        table(spark, GOLD, rows, updated_at=hour(5), **DEFAULT_LOCATION)
    )
    assert values(
        rekey_locations(warehouse), "id", "previous_geo_id", "merged_rows"
    ) == [(1, "aby", 1), (2, "aby", 2)]
    assert rekey_locations(warehouse).isEmpty()
    stored_rows = values(warehouse.gold.read(), "id", "geo_id", "pm2_5_24h_avg")
    assert stored_rows == [
        (1, new_key, 2),
        (2, new_key, 3),
        (4, new_key, 4),
        (5, "aby", 50),
    ]


def test_risk_score_does_not_overflow_for_largest_values(spark, warehouse):
    merge_exports(
        warehouse,
        exports(spark, {"aqi": 2**31 - 1, "pm2_5": 99_999_990, "pm10": 99_999_990}),
    )
    rescore_gold(warehouse)
    assert values(warehouse.gold.read(), "risk_score") == [
        10 * (2**31 - 1) + 109_999_989
    ]


def test_export_path_cannot_escape_root():
    assert object_path("gold", " ") == "gold.parquet"
    for template in ("/", "../{table_name}", "exports/."):
        with pytest.raises(ValueError, match="below its root"):
            object_path("gold", template)
