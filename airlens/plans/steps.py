"""Individual job steps and dashboard metrics, for inspecting one stage in isolation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from airlens.functions import payload, scoring, text
from airlens.functions.times import RunWindow
from airlens.jobs.cities import choose_cities
from airlens.jobs.etl import DEFAULT_SOURCE
from airlens.jobs.ledger import open_run
from airlens.jobs.load import publish
from airlens.jobs.settings import CitySource, Targets
from airlens.operators import cities, dashboard, geocoding, history, runs, transform
from airlens.operators.payloads import read_items, filter_valid_items
from airlens.operators.quality import count_rows
from airlens.operators.series import number_rows
from airlens.plans.common import (
    AS_OF,
    land_feed,
    read_city_records,
    report,
    read_stored_responses,
)
from airlens.plans.dashboard import DEFAULT_SELECTIONS
from airlens.plans.responses import run_extraction
from airlens.schemas import (
    BATCH_ROWS,
    CITIES,
    CITY_CSV_LINES,
    DASHBOARD_COLUMNS,
    GEOCODE_RESPONSES,
    GEOCODING_CACHE,
    GOLD_KEY,
    HISTORY_RESPONSES,
    LINEAGE_COLUMNS,
    OBSERVATIONS,
    RAW_RESPONSES,
    READING_COLUMNS,
    RUN_REQUESTS,
)
from airlens.sources.landing import read_landing_responses
from airlens.sources.tables import read_table, read_tables
from airlens.sources.warehouse import Warehouse

# City lists and the city table


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from each line of the city files; blank lines become null."""
    return read_table(spark, data_dir, CITY_CSV_LINES).select(
        "line_id", text.clean_text("line_text").alias("text")
    )


def cities_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city file records that have both a city and a country."""
    return cities.filter_valid_records(read_city_records(spark, data_dir)).drop(
        "refused"
    )


def cities_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cities in the city files."""
    return cities.deduplicate_cities(read_city_records(spark, data_dir))


def cities_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed cities that seeding would insert."""
    return cities.find_new_cities(
        cities_distinct(spark, data_dir), read_table(spark, data_dir, CITIES)
    )


def city_id_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each listed city's id in the city table; unmatched cities get null."""
    return cities.with_city_id(
        cities_distinct(spark, data_dir), read_table(spark, data_dir, CITIES)
    )


def cities_table_scan(
    spark: SparkSession, data_dir: str, source: CitySource | None = None
) -> DataFrame:
    """Return the cities that a run would process from ``source``, which defaults to the city table."""
    return choose_cities(
        Warehouse.working_copy(spark, data_dir), source or CitySource(), load="preview"
    )


def cities_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active cities with a row number ordered by id."""
    return number_rows(
        cities.active_cities(read_table(spark, data_dir, CITIES)), ["city_id"]
    )


# Geocoding


def geocode_query_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geocoder query string for each city."""
    stored_cities = read_table(spark, data_dir, CITIES)
    return stored_cities.select(
        col("id").alias("city_id"), text.geocode_query().alias("query_text")
    )


def geocode_response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read geocoder responses from the landing zone and explode their candidates, best match first."""
    landing_dir = land_feed(
        Warehouse.working_copy(spark, data_dir), data_dir, GEOCODE_RESPONSES
    )
    responses = read_landing_responses(spark, landing_dir, GEOCODE_RESPONSES)
    candidates = responses.selectExpr(
        "*", "posexplode_outer(candidates) AS (position, candidate)"
    )
    return candidates.select(
        "response_id", "query_text", "fetched_at", "position", "candidate.*"
    )


def geocode_best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates that each geocoder query currently resolves to."""
    return report(
        geocoding.select_best_candidates(read_table(spark, data_dir, GEOCODE_RESPONSES))
    )


def _located_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    stored_cities, cache, responses = read_tables(
        spark, data_dir, CITIES, GEOCODING_CACHE, GEOCODE_RESPONSES
    )
    return geocoding.resolve_coordinates(
        cities.active_cities(stored_cities), cache, responses
    ).filter("outcome <> 'unresolved'")


def geocode_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates of the active cities that can be geocoded, without writing anything."""
    return report(_located_cities(spark, data_dir), "city_id", "outcome", "lat", "lon")


def geo_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the location key for each geocoded active city."""
    return _located_cities(spark, data_dir).select(
        "city_id", text.geo_id().alias("geo_id")
    )


# Raw responses


def history_response_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read history responses from the landing zone with their payloads unchanged."""
    landing_dir = land_feed(
        Warehouse.working_copy(spark, data_dir), data_dir, HISTORY_RESPONSES
    )
    return read_landing_responses(spark, landing_dir, HISTORY_RESPONSES).select(
        *HISTORY_RESPONSES.columns
    )


def raw_response_reuse(
    spark: SparkSession, data_dir: str, end: datetime = AS_OF
) -> DataFrame:
    """Match each geocoded active city to a reusable stored response, or mark its request as pending."""
    geocoded = _located_cities(spark, data_dir).select("city_id")
    return history.plan_requests(
        geocoded, read_table(spark, data_dir, RAW_RESPONSES), RunWindow.ending(end)
    )


def raw_response_append(
    spark: SparkSession, data_dir: str, end: datetime = AS_OF
) -> DataFrame:
    """Return the raw table with payload checksums after the extract stage appends its fetched responses."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    run_extraction(warehouse, data_dir, end)
    return warehouse.raw_responses.read().selectExpr(
        *RAW_RESPONSES.key,
        "geo_id",
        "record_count",
        "fetched_at",
        "sha2(payload_json, 256) AS payload_sha256",
    )


def raw_batch_union(
    spark: SparkSession, data_dir: str, end: datetime = AS_OF
) -> DataFrame:
    """Return a run's batch: the union of its reused and fetched responses."""
    responses = run_extraction(
        Warehouse.working_copy(spark, data_dir), data_dir, end
    ).responses
    return report(
        responses,
        "city_id",
        "outcome",
        "geo_id",
        "lat",
        "lon",
        "record_count",
        "fetched_at",
    )


def raw_record_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored response with its city name and country code."""
    enriched = read_stored_responses(spark, data_dir)
    return report(
        enriched,
        *LINEAGE_COLUMNS,
        "city",
        "country_code",
        "geo_id",
        "lat",
        "lon",
        "fetched_at",
    )


def payload_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored payload's item count alongside the count recorded at ingestion."""
    raw = read_table(spark, data_dir, RAW_RESPONSES)
    return raw.select(
        "id", "record_count", payload.record_count().alias("payload_records")
    )


# Transform and load


def observations_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the known cities' payloads into typed hourly readings with city names, before deduplication."""
    items = filter_valid_items(read_items(read_stored_responses(spark, data_dir)))
    return report(items, "raw_response_id", "position", *READING_COLUMNS)


def pm25_rolling_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling PM2.5 mean for each gold row."""
    return report(
        transform.with_rolling_mean(
            read_table(spark, data_dir, OBSERVATIONS).select(*GOLD_KEY, "pm2_5")
        )
    )


def aqi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the AQI category for each gold row."""
    gold = read_table(spark, data_dir, OBSERVATIONS)
    return gold.select(*GOLD_KEY, "aqi", scoring.aqi_category().alias("aqi_category"))


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk score for each gold row."""
    return read_table(spark, data_dir, OBSERVATIONS).select(
        *GOLD_KEY, scoring.risk_score().alias("risk_score")
    )


def gold_lineage_stamp(
    spark: SparkSession, data_dir: str, end: datetime = AS_OF
) -> DataFrame:
    """Return the lineage that a run starting at ``end`` would assign to rows loaded from the stored responses."""
    run = open_run(
        Warehouse.working_copy(spark, data_dir),
        DEFAULT_SOURCE,
        RunWindow.ending(end),
        end,
    )
    items = filter_valid_items(
        transform.deduplicate_items(
            read_stored_responses(spark, data_dir), pollutants=()
        )
    )
    return transform.with_run_key(items, run.key).select(*GOLD_KEY, *LINEAGE_COLUMNS)


def _publish_and_read_export(
    warehouse: Warehouse, data_dir: str, targets: Targets
) -> DataFrame:
    batch = transform.build_gold(read_stored_responses(warehouse.spark, data_dir)).rows
    (destination,) = publish(warehouse, batch, targets, "export").destinations
    return report(destination.read())


def gold_parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold batch from the stored responses, export it to Parquet and read it back."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    return _publish_and_read_export(
        warehouse,
        data_dir,
        Targets(table=False, parquet_dir=warehouse.folder("parquet")),
    )


def gold_object_store_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the gold batch to an object store at ``root`` (default: a scratch directory) and read it back."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    return _publish_and_read_export(
        warehouse,
        data_dir,
        Targets(table=False, object_store_root=root or warehouse.folder("objects")),
    )


# Runs


def utc_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each run request's timestamp to UTC and epoch seconds; unparseable values become null."""
    validated = runs.validate_requests(
        read_table(spark, data_dir, RUN_REQUESTS).distinct()
    )
    return validated.selectExpr(
        "request_id",
        "requested_at",
        "started_at AS utc",
        "unix_seconds(started_at) AS epoch_seconds",
    )


def _requested_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.build_requested_runs(
        runs.validate_requests(read_table(spark, data_dir, RUN_REQUESTS).distinct())
    )


def run_id_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the run id for each valid request."""
    return _requested_runs(spark, data_dir).select("request_id", "run_id")


def runtime_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the run window for each valid request."""
    return _requested_runs(spark, data_dir).select(
        "request_id", "history_hours", "window_start_utc", "window_end_utc"
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the city, raw and gold tables, to verify that a rerun inserted nothing."""
    return count_rows(
        {
            spec.name: read_table(spark, data_dir, spec)
            for spec in (CITIES, RAW_RESPONSES, OBSERVATIONS)
        }
    )


# Dashboard


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OBSERVATIONS).select(*READING_COLUMNS)


def gold_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full gold table and select the 18 dashboard columns."""
    return report(
        transform.score(_read_observations(spark, data_dir)), *DASHBOARD_COLUMNS
    )


def serving_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each gold row to the JSON object served to the dashboard."""
    scored = transform.score(_read_observations(spark, data_dir))
    json_col = to_json(
        struct(*dashboard.format_serving_columns(scored)), {"ignoreNullFields": "false"}
    )
    return scored.select(*GOLD_KEY, json_col.alias("json"))


def valid_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported rows whose timestamp is valid for the dashboard."""
    return dashboard.filter_valid_ts(read_table(spark, data_dir, BATCH_ROWS)).select(
        "row_id", *GOLD_KEY
    )


def observation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gold rows."""
    return _read_observations(spark, data_dir).selectExpr("count(*) AS row_count")


def location_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct locations, which may differ from the number of city names."""
    return _read_observations(spark, data_dir).selectExpr(
        "count(DISTINCT geo_id) AS location_count"
    )


def latest_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of the latest observation."""
    return _read_observations(spark, data_dir).selectExpr("max(ts) AS latest_ts")


def average_latest_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean AQI across the latest row of each location."""
    latest = dashboard.get_latest_rows(
        _read_observations(spark, data_dir).select(*GOLD_KEY, "aqi")
    )
    return latest.selectExpr("avg(aqi) AS average_aqi")


def _worst_location(spark: SparkSession, data_dir: str, figure: str) -> DataFrame:
    latest = dashboard.get_latest_rows(
        transform.score_latest(_read_observations(spark, data_dir))
    )
    summary = dashboard.summarize(latest).filter("location_count > 0")
    return report(summary.select(f"{figure}.*"), *DASHBOARD_COLUMNS)


def highest_risk_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full latest row for the location with the highest risk score."""
    return _worst_location(spark, data_dir, "highest_risk")


def worst_pm25_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full latest row for the location with the highest PM2.5."""
    return _worst_location(spark, data_dir, "worst_pm25")


def _latest_location_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.get_latest_rows(
        _read_observations(spark, data_dir).select("ts", *dashboard.DIRECTORY_ORDER)
    )


def location_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dashboard's selectable locations with their display labels."""
    return dashboard.directory(_latest_location_names(spark, data_dir)).select(
        "position", "label", "geo_id"
    )


def selected_location(
    spark: SparkSession, data_dir: str, requested: tuple[str, ...] = DEFAULT_SELECTIONS
) -> DataFrame:
    """Resolve each requested location to the one that the dashboard displays."""
    selected = dashboard.select_locations(
        _latest_location_names(spark, data_dir), requested
    )
    return selected.select("requested", *GOLD_KEY, "city", "country_code")
