"""Tests for purging and archiving, including recovery from interrupted jobs."""

import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airlens.jobs.rebuild import REPLAYED_GOLD
from airlens.jobs.retention import RAW_ARCHIVE, archive_responses, compact, purge
from airlens.schemas import (
    CITIES,
    ETL_RUNS,
    GEOCODING_CACHE,
    GOLD,
    PURGE_REQUESTS,
    RAW_RESPONSES,
)
from airlens.streaming.responses import streamed_gold, streamed_responses
from tests.support import SimulatedCrash, hour, crash_on_call, table, values


@pytest.fixture
def filled(spark, warehouse):
    warehouse.cities.append(table(spark, CITIES, [{"id": 1}, {"id": 2}]))
    warehouse.geocoding_cache.append(
        table(
            spark, GEOCODING_CACHE, [{"id": 1, "city_id": 1}, {"id": 2, "city_id": 2}]
        )
    )
    warehouse.runs.append(table(spark, ETL_RUNS, [{"id": 1}, {"id": 2}]))
    responses = [
        {"id": 1, "run_key": 1, "city_id": 1, "fetched_at": hour(0)},
        {
            "id": 2,
            "run_key": 2,
            "city_id": 2,
            "fetched_at": hour(1),
            "payload_json": '{"é":1}',
        },
        {"id": 3, "run_key": 2, "city_id": 1, "fetched_at": hour(28)},
        {"id": 4, "run_key": 2, "city_id": 1, "fetched_at": hour(100)},
    ]
    warehouse.raw_responses.append(
        table(
            spark,
            RAW_RESPONSES,
            [{**row, "request_end_utc": hour(24 * row["id"])} for row in responses],
        )
    )
    gold_rows = [
        {"id": 1, "run_key": 2, "city_id": 1, "raw_response_id": 1, "ts": hour(0)},
        {"id": 2, "run_key": 1, "city_id": 1, "raw_response_id": 1, "ts": hour(1)},
        {"id": 3, "run_key": 2, "city_id": 2, "ts": hour(24)},
        {"id": 4, "run_key": 9, "city_id": 9, "raw_response_id": 9, "ts": hour(48)},
    ]
    warehouse.gold.append(table(spark, GOLD, gold_rows))
    return warehouse


@pytest.fixture
def requests(spark):
    rows = [
        {"run_key": 1},
        {"city_id": 2},
        {"city_id": 2},
        {"city_id": 9, "run_key": 9, "raw_response_id": 9},
        {},
    ]
    return table(spark, PURGE_REQUESTS, rows)


def assert_purged(warehouse):
    assert values(
        warehouse.spark.read.parquet(warehouse.gold.path), "id", "raw_response_id"
    ) == [(1, None), (4, 9)]
    tables = (
        warehouse.cities,
        warehouse.geocoding_cache,
        warehouse.runs,
        warehouse.raw_responses,
    )
    assert [values(stored_table.read(), "id") for stored_table in tables] == [
        [1],
        [1],
        [2],
        [3, 4],
    ]


def test_purge_cascades_nulls_foreign_keys_and_ignores_unknown_ids(filled, requests):
    assert values(purge(filled, requests), "table_name", "id", "action") == [
        ("cities", 2, "deleted"),
        ("etl_runs", 1, "deleted"),
        ("geocoding_cache", 2, "deleted"),
        ("observations", 1, "unlinked"),
        ("observations", 2, "deleted"),
        ("observations", 3, "deleted"),
        ("raw_responses", 1, "deleted"),
        ("raw_responses", 2, "deleted"),
    ]
    assert purge(filled, requests).isEmpty()
    assert_purged(filled)


def test_interrupted_purge_can_be_retried(filled, requests):
    with crash_on_call(filled.raw_responses, "_apply"), pytest.raises(SimulatedCrash):
        purge(filled, requests)
    purge(filled, requests)
    assert_purged(filled)


def test_purge_deletes_from_streaming_replay_and_staging_copies(
    spark, filled, requests
):
    with crash_on_call(filled.gold, "_apply"), pytest.raises(SimulatedCrash):
        filled.gold.overwrite(filled.gold.read())
    rows = [
        {
            "city_id": city,
            "geo_id": str(city),
            "ts": hour(0),
            "request_end_utc": hour(0),
        }
        for city in (1, 2)
    ]
    for sink in (streamed_gold(filled), streamed_responses(filled)):
        sink.add(table(spark, sink.table.spec, rows, fetched_at=hour(1)))
    filled.table(REPLAYED_GOLD).append(table(spark, REPLAYED_GOLD, rows))

    def find_dirs_with_city(city_id: int) -> set[str]:
        files = {
            path: pq.ParquetFile(path).read().to_pylist()
            for path in Path(filled.root).rglob("*.parquet")
        }
        matches = (
            path
            for path, records in files.items()
            if any(row.get("city_id") == city_id for row in records)
        )
        return {path.relative_to(filled.root).parts[0] for path in matches}

    copy_dirs = {
        "air_pollution_gold.staging",
        "streamed_gold",
        "streamed_responses",
        "replayed_gold",
    }
    assert copy_dirs < find_dirs_with_city(2)
    purge(filled, requests)
    assert find_dirs_with_city(2) == set() and copy_dirs < find_dirs_with_city(1)


def test_interrupted_archive_recovers_without_data_loss_or_duplicates(filled):
    with crash_on_call(filled.raw_responses, "overwrite"), pytest.raises(
        SimulatedCrash
    ):
        archive_responses(filled)
    assert values(archive_responses(filled).filter("action = 'archived'"), "id") == [2]
    assert archive_responses(filled).filter("action = 'archived'").isEmpty()
    assert values(filled.raw_responses.read(), "id") == [1, 3, 4]
    checksum = hashlib.sha256('{"é":1}'.encode()).hexdigest()
    assert values(
        filled.table(RAW_ARCHIVE).read([hour(1).date()]), "id", "payload_sha256"
    ) == [(2, checksum)]


def test_purge_deletes_archived_responses(filled, requests):
    archive_responses(filled)
    assert ("raw_archive", 2) in values(purge(filled, requests), "table_name", "id")
    assert filled.table(RAW_ARCHIVE).read().isEmpty()


def test_compaction_preserves_rows_and_reduces_file_count(spark, warehouse):
    for run_id in range(3):
        warehouse.runs.append(table(spark, ETL_RUNS, [{"id": run_id}]))
    compact(warehouse)
    assert values(warehouse.runs.read(), "id") == [0, 1, 2]
    assert len(warehouse.runs.read().inputFiles()) == 1
