"""Tests comparing catalog queries with their DuckDB reference SQL over full tables."""

import importlib
import json

import pytest
from pyspark.sql.functions import count, count_distinct

from airlens.plans import analytics_sql, cities_sql, dashboard_sql, gold_sql, steps_sql
from airlens.plans.catalog import discover_queries
from airlens.schemas import OBSERVATIONS
from airlens.sources.tables import read_table
from tests.support import assert_same_rows, records, run_sql

QUERIES = discover_queries()
SQL_OVERRIDES = {
    "gold_scan": gold_sql.SCORED_DASHBOARD_ROWS,
    "geo_id": steps_sql.LOCATION_KEYS,
    "gold_parquet_export": steps_sql.EXPORTED_BATCH,
    "gold_object_store_export": steps_sql.EXPORTED_BATCH,
    "heavy_hitter_locations": analytics_sql.EXACT_HEAVY_HITTERS,
}
# These queries return some implementation-defined or approximate values, so each has a dedicated test below.
INEXACT_QUERIES = {
    "cities_seed",
    "serving_json",
    "approx_daily_coverage",
    "approx_pollutant_quantiles",
}
EXACT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if name not in INEXACT_QUERIES and not query.__module__.endswith("models")
]


def get_reference_sql(query_name: str) -> str:
    sql_module = importlib.import_module(f"{QUERIES[query_name].__module__}_sql")
    return SQL_OVERRIDES.get(query_name) or getattr(sql_module, query_name.upper())


def assert_unique_ids(df) -> None:
    row_count, distinct_count = df.agg(count("*"), count_distinct("id")).first()
    assert row_count == distinct_count


def test_seeded_cities_match_reference_and_have_unique_ids(spark, data_dir):
    cities_df = QUERIES["cities_seed"](spark, data_dir)
    assert_same_rows(
        cities_df.drop("id"), run_sql(cities_sql.SEEDED_CITIES_WITHOUT_IDS, data_dir)
    )
    assert_unique_ids(cities_df)


def test_serving_json_matches_exported_values(spark, data_dir):
    def index_by_key(documents):
        return {
            (document["geo_id"], document["ts"]): document for document in documents
        }

    actual = index_by_key(
        json.loads(row["json"])
        for row in records(QUERIES["serving_json"](spark, data_dir))
    )
    assert actual == index_by_key(
        run_sql(dashboard_sql.DASHBOARD_JSON_EXPORT, data_dir).to_pylist()
    )


def test_approx_coverage_is_within_tolerance(spark, data_dir):
    exact = {
        row["period"]: row
        for row in run_sql(analytics_sql.EXACT_DAILY_COVERAGE, data_dir).to_pylist()
    }
    estimated = {
        row["period"]: row
        for row in records(QUERIES["approx_daily_coverage"](spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for period, row in estimated.items():
        assert row["row_count"] == exact[period]["row_count"]
        for column in ("locations", "location_hours"):
            assert row[column] == pytest.approx(exact[period][column], rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = run_sql(analytics_sql.SORTED_POLLUTANT_VALUES, data_dir).to_pylist()
    sorted_levels = {
        (group["country_code"], group["pollutant"]): group["levels"] for group in groups
    }
    estimates = records(QUERIES["approx_pollutant_quantiles"](spark, data_dir))
    assert len(estimates) == len(sorted_levels)
    for row in estimates:
        levels = sorted_levels[row["country_code"], row["pollutant"]]
        assert row["value_count"] == len(levels)
        for column, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            ranks = [
                rank
                for rank, level in enumerate(levels, start=1)
                if level == row[column]
            ]
            assert (
                min(abs(rank - quantile * len(levels)) for rank in ranks)
                <= 0.005 * len(levels) + 1
            )
