"""Queries that plan provider API requests, store the responses and parse them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from airlens.functions.times import RunWindow
from airlens.jobs.etl import DEFAULT_SOURCE
from airlens.jobs.extract import Extracted, extract_history, geocode, write_request_plan
from airlens.jobs.ledger import open_run
from airlens.jobs.retention import RAW_ARCHIVE, archive_responses
from airlens.operators.cities import active_cities
from airlens.operators.payloads import (
    REJECT_COLUMNS,
    read_items,
    filter_rejected_items,
    filter_valid_items,
)
from airlens.operators.selection import top_n_rows
from airlens.plans.common import AS_OF, prepare_run_settings, report
from airlens.schemas import MEASURES, RAW_RESPONSES
from airlens.session import spread
from airlens.sources.tables import read_table
from airlens.sources.warehouse import Warehouse


def request_plan(
    spark: SparkSession, data_dir: str, end: datetime = AS_OF
) -> DataFrame:
    """Plan a run's history requests, reusing stored responses and scheduling the rest within the per-minute quota."""
    return report(
        write_request_plan(
            Warehouse.working_copy(spark, data_dir), RunWindow.ending(end)
        )
    )


def run_extraction(warehouse: Warehouse, data_dir: str, end: datetime) -> Extracted:
    """Write both feeds to the landing zone and run only the extract stage for the active cities."""
    settings = prepare_run_settings(warehouse, data_dir)
    window = RunWindow.ending(end)
    run = open_run(warehouse, DEFAULT_SOURCE, window, window.end)
    geocoded = geocode(
        warehouse, active_cities(warehouse.cities.read()), settings.geocoder_dir, run.id
    )
    return extract_history(warehouse, geocoded, settings.history_dir, run, window)


def history_extract(
    spark: SparkSession, data_dir: str, end: datetime = AS_OF
) -> DataFrame:
    """Return the extraction outcome for each active city: a reused response, a fetched response or none."""
    outcomes = run_extraction(
        Warehouse.working_copy(spark, data_dir), data_dir, end
    ).outcomes
    return outcomes.select("city_id", "outcome", "geo_id", "record_count", "fetched_at")


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, RAW_RESPONSES)
    responses = spread(
        raw.select("id", "run_key", "city_id", "geo_id", "payload_json"), "id"
    )
    return responses.withColumnRenamed("id", "raw_response_id")


def observations_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored payloads into valid, typed items with lineage columns, before deduplication."""
    items = filter_valid_items(read_items(_read_payloads(spark, data_dir)))
    return items.select(
        "raw_response_id", "position", "run_key", "city_id", "geo_id", "ts", *MEASURES
    )


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the payloads and items that the transform rejects."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    warehouse.quarantine(
        filter_rejected_items(
            read_items(_read_payloads(spark, data_dir), pollutants=())
        ),
        "payloads",
        "audit",
    )
    return warehouse.rejects("payloads").select(*REJECT_COLUMNS)


def recent_raw_responses(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the most recently fetched responses with their request window and record count."""
    raw = read_table(spark, data_dir, RAW_RESPONSES)
    responses = raw.select("id", *RAW_RESPONSES.key, "record_count", "fetched_at")
    return top_n_rows(responses, [desc("fetched_at"), desc("id")], count)


def raw_retention_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old, unreferenced responses, then list every response with its payload size and checksum."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    retention_actions = archive_responses(warehouse)
    responses = warehouse.raw_responses.read().unionByName(
        warehouse.table(RAW_ARCHIVE).read().drop("payload_sha256")
    )
    checksums = responses.selectExpr(
        "id",
        "bigint(octet_length(payload_json)) AS payload_bytes",
        "sha2(payload_json, 256) AS payload_sha256",
    )
    return retention_actions.join(checksums, "id")
