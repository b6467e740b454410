"""Tests for long-running streams: what each micro-batch rewrites and how failures are recorded in the run ledger."""

from pathlib import Path

import pytest
from airlens.operators.runs import with_state
from airlens.schemas import BATCH_ROWS, CITIES, GEOCODING_CACHE, HISTORY_RESPONSES
from airlens.sources.landing import stream_files
from airlens.streaming.exports import maintain_snapshot
from tests.support import day, exports, hour, records, table, values

TRIGGER_INTERVAL = "50 milliseconds"


@pytest.fixture
def inbox(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    yield str(tmp_path / "inbox")
    for query in spark.streams.active:
        query.stop()


def append_exports(spark, inbox: str, *rows: dict) -> None:
    exports(spark, *rows).coalesce(1).write.mode("append").parquet(inbox)


def run_state(warehouse) -> dict:
    (state,) = records(with_state(warehouse.runs.read(), warehouse.run_events.read()))
    return state


def test_snapshot_has_one_row_per_location_after_each_batch(spark, warehouse, inbox):
    stream = maintain_snapshot(
        warehouse, stream_files(spark, inbox, BATCH_ROWS), TRIGGER_INTERVAL
    )
    batches = [
        ([{"ts": hour(5), "aqi": 1}, {"geo_id": "b", "aqi": 1}], [1, 1]),
        (
            [
                {"ts": hour(4), "aqi": 2, "exported_at": hour(99)},
                {"geo_id": "b", "ts": hour(1), "aqi": 2},
            ],
            [1, 2],
        ),
        ([{"ts": hour(5), "aqi": 3, "exported_at": hour(51)}], [3, 2]),
    ]
    for batch_id, (rows, expected) in enumerate(batches):
        append_exports(spark, inbox, *rows)
        stream.wait_for_batch(batch_id)
        snapshot_rows = values(
            spark.read.parquet(warehouse.folder("latest_snapshot")), "geo_id", "aqi"
        )
        assert [aqi for _, aqi in snapshot_rows] == expected
    (state,) = next(
        progress for progress in stream.query.recentProgress if progress.batchId == 2
    ).stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (2, 1)
