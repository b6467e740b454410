"""Tests for Parquet tables: partition overwrites, crash recovery and ID allocation."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from airlens.operators.merge import upsert
from airlens.schemas import CITIES, GEOCODING_CACHE, TableSpec
from airlens.sources.tables import ParquetTable, read_table_parallel, table_path
from tests.support import (
    SimulatedCrash,
    hour,
    physical_plan,
    crash_on_call,
    table,
    values,
)

NOTES = TableSpec(
    "notes",
    {"id": "bigint", "ts": "timestamp", "note": "string"},
    key=("ts",),
    day_column="ts",
)


def notes(spark, notes_by_hour: dict):
    return table(
        spark,
        NOTES,
        [{"ts": hour(offset), "note": note} for offset, note in notes_by_hour.items()],
    )


def merge(target: ParquetTable, notes_by_hour: dict):
    return target.merge(
        notes(target.spark, notes_by_hour), lambda old, new: upsert(old, new, NOTES.key)
    )


def files(directory) -> set[Path]:
    return set(Path(directory).rglob("part-*.parquet"))


@pytest.fixture
def stored(spark, tmp_path) -> ParquetTable:
    notes_table = ParquetTable(spark, NOTES, str(tmp_path / "notes"))
    assert notes_table.read().isEmpty()
    notes_table.append(notes(spark, {0: "a", 1: "b", 24: "c"}))
    return notes_table


def test_merge_rewrites_only_affected_partitions(stored):
    second_day_files = files(f"{stored.path}/utc_day=2025-03-02")
    assert merge(stored, {1: "B", 50: "D"}) == [hour(0).date(), hour(50).date()]
    assert [note for _, note in values(stored.read(), "ts", "note")] == [
        "a",
        "B",
        "c",
        "D",
    ]
    assert second_day_files and second_day_files <= files(stored.path)
    assert not files(f"{stored.path}.staging")


def test_empty_merge_writes_nothing(stored):
    files_before = files(stored.path)
    merge(stored, {})
    assert files(stored.path) == files_before


def test_empty_overwrite_clears_partition(stored):
    stored.overwrite(stored.read([]), [hour(0).date()])
    assert values(stored.spark.read.parquet(stored.path), "note") == ["c"]


def test_failure_during_staging_leaves_table_unchanged(stored):
    with pytest.raises(PySparkException):
        stored.overwrite(
            stored.read().withColumn("note", raise_error("note").cast("string"))
        )
    merge(stored, {2: "x"})
    assert values(stored.read(), "note") == ["a", "b", "c", "x"]


@pytest.mark.parametrize("days", [None, [hour(0).date()]])
def test_recovers_from_crash_while_applying_staged_write(stored, days):
    with crash_on_call(ParquetTable, "_apply"), pytest.raises(SimulatedCrash):
        stored.overwrite(
            upsert(stored.read(days), notes(stored.spark, {1: "B"}), NOTES.key), days
        )
    # Simulate the worst case: the partition's old files are deleted, but the new ones are not yet written.
    stored.read([]).write.mode("overwrite").parquet(f"{stored.path}/utc_day=2025-03-01")

    reopened = ParquetTable(stored.spark, NOTES, stored.path)
    assert values(reopened.read(), "note") == ["B", "a", "c"]
    merge(reopened, {2: "x"})
    merge(reopened, {24: "C"})
    assert [note for _, note in values(reopened.read(), "ts", "note")] == [
        "a",
        "B",
        "x",
        "C",
    ]


def test_recovers_from_staging_when_table_directory_is_missing(stored, tmp_path):
    with crash_on_call(ParquetTable, "_apply"), pytest.raises(SimulatedCrash):
        stored.overwrite(stored.read())
    # A full overwrite deletes the table directory first, so a crash can leave only the staged data.
    shutil.copytree(f"{stored.path}.staging", tmp_path / "bare.staging")
    reopened = ParquetTable(stored.spark, NOTES, str(tmp_path / "bare"))
    merge(reopened, {2: "x"})
    assert values(reopened.read(), "note") == ["a", "b", "c", "x"]


def test_merge_copies_initial_rows_without_modifying_source(spark, tmp_path):
    notes(spark, {0: "a", 24: "c"}).write.parquet(str(tmp_path / "initial"))
    files_before = files(tmp_path / "initial")
    seeded_table = ParquetTable(
        spark, NOTES, str(tmp_path / "copy"), initial_path=str(tmp_path / "initial")
    )
    merge(seeded_table, {0: "A"})
    assert values(seeded_table.read(), "note") == ["A", "c"]
    assert files(tmp_path / "initial") == files_before


def test_ids_are_never_reused(spark, stored):
    batches = [
        stored.with_new_ids(spark.range(size, numPartitions=3).toDF("n"))
        for size in (10, 0, 7)
    ]
    ids = [row_id for batch_df in batches for row_id in values(batch_df, "id")]
    assert len(set(ids)) == 17
    assert ParquetTable(spark, NOTES, stored.path).reserve_ids(1) > max(ids)


def test_new_ids_do_not_collide_with_orphaned_foreign_keys(spark, warehouse):
    warehouse.cities.append(table(spark, CITIES, [{"id": 1}]))
    warehouse.geocoding_cache.append(
        table(spark, GEOCODING_CACHE, [{"id": 1, "city_id": 40}])
    )
    assert warehouse.cities.reserve_ids(1) == 41


@pytest.mark.parametrize("file_count, is_shuffled", [(1, True), (4, False)])
def test_parallel_read_repartitions_only_tables_too_small_to_use_all_cores(
    spark, tmp_path, file_count, is_shuffled
):
    source_df = notes(spark, dict(enumerate("abcdefghijkl"))).repartitionByRange(
        file_count, "ts"
    )
    source_df.write.parquet(table_path(str(tmp_path), NOTES))
    result_df = read_table_parallel(spark, str(tmp_path), NOTES)
    assert ("Exchange" in physical_plan(result_df)) == is_shuffled
    assert values(result_df, "note") == list("abcdefghijkl")
