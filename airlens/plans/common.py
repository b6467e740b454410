"""Shared defaults and helpers for the built-in queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airlens.jobs.settings import RunSettings
from airlens.operators.cities import read_records
from airlens.operators.conform import cast_decimals_to_double
from airlens.operators.transform import enrich_responses
from airlens.schemas import (
    CITIES,
    CITY_CSV_LINES,
    GEOCODE_RESPONSES,
    HISTORY_RESPONSES,
    RAW_RESPONSES,
    RUN_COUNTS,
    TableSpec,
)
from airlens.session import spread
from airlens.sources.city_files import land_city_lines
from airlens.sources.landing import write_landing_responses
from airlens.sources.tables import read_table
from airlens.sources.warehouse import Warehouse

# Fixed default for the current time, so that query results are reproducible.
AS_OF = datetime(2025, 3, 13, 6, 30, tzinfo=UTC)


def report(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns (all by default) and cast decimals to doubles."""
    return cast_decimals_to_double(df.selectExpr(*columns) if columns else df)


def cast_counts_to_int(runs_df: DataFrame) -> DataFrame:
    """Cast the run count columns to int to match the status event schema; values that overflow become null."""
    return runs_df.withColumns(
        {
            name: col(name).try_cast("int")
            for name in RUN_COUNTS
            if name in runs_df.columns
        }
    )


def read_city_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the records in the archived city files."""
    return read_records(read_table(spark, data_dir, CITY_CSV_LINES))


def read_stored_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored responses for known cities, enriched for the transform step."""
    responses_df = spread(read_table(spark, data_dir, RAW_RESPONSES), "id")
    return enrich_responses(responses_df, read_table(spark, data_dir, CITIES))


def land_feed(warehouse: Warehouse, data_dir: str, feed: TableSpec) -> str:
    """Write an archived feed to the warehouse's landing zone and return its directory."""
    return write_landing_responses(
        read_table(warehouse.spark, data_dir, feed),
        warehouse.folder(f"landing/{feed.name}"),
    )


def land_city_files(warehouse: Warehouse, data_dir: str) -> str:
    """Write the archived city files to the warehouse's landing zone and return their directory."""
    return land_city_lines(
        read_table(warehouse.spark, data_dir, CITY_CSV_LINES),
        warehouse.folder("landing/cities"),
    )


def prepare_run_settings(warehouse: Warehouse, data_dir: str) -> RunSettings:
    """Write the geocoder and history feeds to the landing zone and return non-strict run settings for them."""
    geocoder_dir = land_feed(warehouse, data_dir, GEOCODE_RESPONSES)
    history_dir = land_feed(warehouse, data_dir, HISTORY_RESPONSES)
    return RunSettings(geocoder_dir, history_dir, strict=False)
