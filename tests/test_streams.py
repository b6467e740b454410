"""Tests that streaming results do not depend on input order, duplicates or restarts."""

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import pmod, xxhash64

from airlens.plans import streams_sql
from airlens.plans.common import report, cast_counts_to_int
from airlens.schemas import (
    BATCH_ROWS,
    CITIES,
    GEOCODING_CACHE,
    GOLD,
    HISTORY_RESPONSES,
    RAW_RESPONSES,
    RUN_STATUS_EVENTS,
)
from airlens.sources.landing import (
    write_landing_responses,
    stream_landing_responses,
    stream_files,
)
from airlens.sources.tables import ParquetTable, read_table
from airlens.sources.warehouse import Warehouse
from airlens.streaming.exports import (
    maintain_alerts,
    maintain_country_hours,
    maintain_snapshot,
)
from airlens.streaming.ledger import maintain_ledger
from airlens.streaming.responses import (
    maintain_api_health,
    maintain_gold,
    maintain_responses,
)
from airlens.streaming.serving import maintain_dashboard
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    hour,
    item,
    payload,
    run_sql,
    crash_on_call,
    table,
    values,
)

STREAMS = {
    "gold": (maintain_gold, RAW_RESPONSES, streams_sql.GOLD_INCREMENTAL_STREAM),
    "responses": (maintain_responses, HISTORY_RESPONSES, streams_sql.RAW_INGEST_STREAM),
    "api_health": (
        maintain_api_health,
        HISTORY_RESPONSES,
        streams_sql.API_HEALTH_STREAM,
    ),
    "snapshot": (maintain_snapshot, BATCH_ROWS, streams_sql.LATEST_SNAPSHOT_STREAM),
    "country_hours": (
        maintain_country_hours,
        BATCH_ROWS,
        streams_sql.COUNTRY_HOURLY_STREAM,
    ),
    "alerts": (maintain_alerts, BATCH_ROWS, streams_sql.POOR_AIR_ALERT_STREAM),
    "ledger": (maintain_ledger, RUN_STATUS_EVENTS, streams_sql.RUN_LEDGER_STREAM),
}


def crash_after_next_write(method_name: str):
    """Simulate a crash after a batch is written but before Spark commits it, forcing a replay on restart."""
    original = getattr(ParquetTable, method_name)

    def write_and_crash(*args, **kwargs):
        original(*args, **kwargs)
        raise SimulatedCrash

    return mock.patch.object(ParquetTable, method_name, write_and_crash)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_with_out_of_order_duplicate_and_replayed_input(
    spark, data_root, tmp_path, name
):
    start, spec, sql = STREAMS[name]
    data_dir = f"{data_root}/sf0.01"
    input_dir = str(tmp_path / "inbox")
    source_df = read_table(spark, data_dir, spec)
    bucket = pmod(xxhash64(source_df.columns[0]), 5)

    def run_stream():
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"), initial_dir=data_dir)
        return start(warehouse, stream_files(spark, input_dir, spec)).finish()

    source_df.filter(bucket >= 2).write.parquet(input_dir)
    run_stream()
    source_df.filter(bucket <= 2).write.mode("append").parquet(input_dir)
    with crash_after_next_write(
        "upsert" if name == "snapshot" else "append"
    ), pytest.raises(StreamingQueryException):
        run_stream()

    expected = run_sql(sql, data_dir)
    assert_same_rows(
        report(cast_counts_to_int(run_stream()), *expected.column_names), expected
    )


@pytest.mark.parametrize("start", [maintain_country_hours, maintain_snapshot])
def test_write_amplification_is_at_most_3x_over_twelve_batches(
    spark, warehouse, tmp_path, start
):
    input_dir = str(tmp_path / "inbox")
    rows = [
        {"row_id": i, "geo_id": str(i % 100), "ts": hour(i // 100)} for i in range(1200)
    ]
    table(spark, BATCH_ROWS, rows, country_code="SE").coalesce(1).write.option(
        "maxRecordsPerFile", 100
    ).parquet(input_dir)
    written_counts = []
    original_writer = ParquetTable._writer

    def counting_writer(parquet_table, df):
        written_counts.append(df.count())
        return original_writer(parquet_table, df)

    with mock.patch.object(ParquetTable, "_writer", counting_writer):
        stream = start(
            warehouse, stream_files(spark, input_dir, BATCH_ROWS, bytes_per_trigger=1)
        )
        result_df = stream.finish()
    assert len(stream.query.recentProgress) == 12 and sum(written_counts) <= 3 * len(
        rows
    )
    if start is maintain_snapshot:
        assert values(result_df, "ts") == [hour(11)] * 100
        assert spark.read.parquet(warehouse.folder("latest_snapshot")).count() <= 400
    else:
        assert values(result_df, "locations") == [100] * 12


def test_dashboard_ingests_responses_and_earlier_response_supersedes_later(
    spark, warehouse, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    location = {"city_id": 1, "city": "Aby", "country_code": "SE", "lat": 1, "lon": 2}
    warehouse.cities.append(table(spark, CITIES, [location], id=1, is_active=True))
    warehouse.geocoding_cache.append(table(spark, GEOCODING_CACHE, [location], id=1))
    existing_row = {
        "id": 1,
        "run_key": 1,
        "geo_id": "Aby,SE:1.0000,2.0000",
        "ts": hour(0),
        "pm2_5": 10,
    }
    warehouse.gold.append(
        table(spark, GOLD, [existing_row], updated_at=hour(1), **location)
    )

    def write_response(response_id: int, *items: dict) -> None:
        response = {
            "response_id": response_id,
            "fetched_at": hour(90 + response_id),
            "payload_json": payload(*items),
        }
        window = {"start_epoch": 0, "end_epoch": 3600, "status_code": 200}
        write_landing_responses(
            table(spark, HISTORY_RESPONSES, [response], **location, **window), input_dir
        )

    def run_stream() -> list[tuple]:
        gold_df = maintain_dashboard(
            warehouse, stream_landing_responses(spark, input_dir, HISTORY_RESPONSES)
        ).finish()
        return values(gold_df, "ts", "pm2_5", "pm2_5_24h_avg")

    write_response(2, item(0, pm2_5=20), item(24, pm2_5=40), item(25, pm2_5=1e9))
    assert run_stream() == [(hour(0), 20, 20), (hour(24), 40, 30)]
    write_response(1, item(48, pm2_5=2))
    with crash_on_call(warehouse.raw_responses, "_apply"), pytest.raises(
        SimulatedCrash
    ):
        run_stream()
    assert run_stream() == [(hour(0), 10, 10), (hour(48), 2, 6)]

    assert values(warehouse.raw_responses.read(), "fetched_at") == [hour(91)]
    assert values(warehouse.gold.read(), "raw_response_id") == [
        None,
        *values(warehouse.raw_responses.read(), "id"),
    ]
    assert values(warehouse.rejects("landed_items"), "problem") == ["pm2_5"]
    summary = spark.read.json(warehouse.folder("dashboard/summary")).first()
    assert (summary.rowCount, summary.worstPm25City.pm2_5) == (2, 2)


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_files(spark, str(tmp_path / "absent"), BATCH_ROWS)


def test_corrections_can_lower_max_and_change_country(spark, warehouse, tmp_path):
    input_dir = str(tmp_path / "inbox")
    batches = [
        [
            {"row_id": 1, "geo_id": "a", "pm2_5": 90},
            {"row_id": 2, "geo_id": "b", "pm2_5": 5, "country_code": "NO"},
        ],
        [
            {"row_id": 3, "geo_id": "a", "pm2_5": 10},
            {"row_id": 4, "geo_id": "b", "pm2_5": 20},
        ],
    ]
    for rows in batches:
        batch_df = table(
            spark,
            BATCH_ROWS,
            rows,
            ts=hour(0.5),
            exported_at=hour(2),
            country_code="SE",
        )
        batch_df.coalesce(1).write.mode("append").parquet(input_dir)
    stream = maintain_country_hours(
        warehouse, stream_files(spark, input_dir, BATCH_ROWS, bytes_per_trigger=1)
    )
    metrics = values(
        stream.finish(), "country_code", "hour_start", "locations", "pm2_5_max"
    )
    assert metrics == [("SE", hour(0), 2, 20)]
    assert len(stream.query.recentProgress) == 2


def test_api_health_windows_span_midnight_and_flag_exceeded_quota(
    spark, warehouse, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    for ids, fetched_at in ((range(250), hour(24 - 1 / 120)), ([999], hour(24))):
        calls = [
            {"response_id": response_id, "fetched_at": fetched_at}
            for response_id in ids
        ]
        write_landing_responses(table(spark, HISTORY_RESPONSES, calls), input_dir)
        health_df = maintain_api_health(
            warehouse, stream_files(spark, input_dir, HISTORY_RESPONSES, "json")
        ).finish()
    windows = values(health_df, "window_start", "calls", "over_quota")
    assert [metrics for _, *metrics in windows] == [
        [250, False],
        *[[251, True]] * 4,
        [1, False],
    ]
