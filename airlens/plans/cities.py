"""Queries for city CSV files, the cities table and geocoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airlens.jobs.cities import seed_cities
from airlens.jobs.extract import geocode, refresh_cache
from airlens.operators import cities
from airlens.operators.geocoding import PLACE_COLUMNS
from airlens.plans.common import land_city_files, land_feed, read_city_records, report
from airlens.schemas import CITIES, CITY_CSV_LINES, CITY_KEY, GEOCODE_RESPONSES
from airlens.session import checkpoint
from airlens.sources.tables import read_table
from airlens.sources.warehouse import Warehouse


def cities_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cleaned city CSV record with its validation status."""
    return cities.with_status(checkpoint(read_city_records(spark, data_dir)))


def cities_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the cities table from the city files and return it; ``inserted`` flags the new rows."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    seed_result = seed_cities(warehouse, land_city_files(warehouse, data_dir))
    is_inserted = (col("id") > seed_result.last_id_before).alias("inserted")
    return warehouse.cities.read().select("id", *CITY_KEY, "is_active", is_inserted)


def seed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cities per file that seeding would insert, skip as existing or skip as invalid."""
    lines_df = read_table(spark, data_dir, CITY_CSV_LINES)
    headers_df = cities.read_headers(lines_df)
    records_df = checkpoint(cities.read_records(lines_df, headers_df))
    return cities.compute_seed_counts(
        headers_df, records_df, read_table(spark, data_dir, CITIES)
    )


def city_id_lookup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each city in the CSV files with and without its state to find unknown and ambiguous names."""
    stored_cities_df = read_table(spark, data_dir, CITIES)
    csv_cities_df = cities.deduplicate_cities(read_city_records(spark, data_dir))
    return cities.with_name_matches(
        cities.with_city_id(csv_cities_df, stored_cities_df), stored_cities_df
    )


def geocode_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode every active city from the cache, falling back to geocoder responses in the landing zone."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    active_df = cities.active_cities(warehouse.cities.read())
    geocoded_df = geocode(
        warehouse,
        active_df,
        land_feed(warehouse, data_dir, GEOCODE_RESPONSES),
        load="geocode",
    )
    return report(geocoded_df, "city_id", "query_text", "outcome", *PLACE_COLUMNS).drop(
        "fetched_at"
    )


def geocode_cache_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newer responses into the geocoding cache and return it with the action applied to each row."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    changes_df = refresh_cache(
        warehouse, read_table(spark, data_dir, GEOCODE_RESPONSES)
    )
    cache_df = warehouse.geocoding_cache.read().join(
        changes_df.select("city_id", "action"), "city_id", "left"
    )
    return report(
        cache_df.fillna({"action": "kept"}),
        "city_id",
        "query_text",
        *PLACE_COLUMNS,
        "action"
    )
