"""Tests for the resource usage of loads: bytes shuffled, bytes written and rows per task."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id
from airlens.jobs.load import conform_exports, merge_exports
from airlens.jobs.rebuild import rescore_gold
from airlens.operators.merge import WITHDRAWN_COLUMN, upsert
from airlens.operators.series import TIME_BUCKET_COLUMN, with_time_bucket
from airlens.schemas import (
    BATCH_ROWS,
    CITIES,
    GEOCODING_CACHE,
    GOLD,
    GOLD_KEY,
    HISTORY_RESPONSES,
)
from airlens.sources.buckets import Buckets
from airlens.sources.files import Location
from airlens.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    day,
    exports,
    hour,
    observations,
    physical_plan,
    table,
    values,
)
from tests.test_layout import generate_gold


def suffixes(directory: str) -> set[str]:
    return {"".join(file.suffixes[-2:]) for file in Path(directory).rglob("part-*")}


def rows_per_file(warehouse: Warehouse) -> list[int]:
    return [
        pq.read_metadata(file).num_rows
        for file in Path(warehouse.gold.path).rglob("part-*")
    ]


@pytest.fixture
def crowded_day(spark, tmp_path) -> Warehouse:
    """Return a warehouse seeded with one hour of data for 90,000 locations."""
    df = generate_gold(
        spark,
        90_000,
        id="id",
        geo_id="string(id)",
        ts=f"timestamp_seconds({hour(0).timestamp()})",
    )
    df.write.parquet(str(tmp_path / "observations.parquet"))
    return Warehouse(spark, str(tmp_path / "crowded"), initial_dir=str(tmp_path))


@pytest.fixture
def many_export_files(spark, tmp_path) -> DataFrame:
    """Return exports from 24 files that Spark estimates at 4 MB each. ``aqi`` holds the row's input partition ID."""
    arrow_table = exports(spark, *[{"ts": hour(n)} for n in range(24)]).toArrow()
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for index in range(24):
        pq.write_table(arrow_table.slice(index, 1), export_dir / f"{index}.parquet")
    return spark.read.parquet(str(export_dir)).withColumn("aqi", spark_partition_id())


def test_upsert_partitioned_by_location_matches_join_based_upsert(spark):
    existing_df = observations(
        spark,
        [
            {"id": n, "ts": hour(offset), "aqi": 1}
            for n, offset in enumerate([0, 1, 1, 2])
        ],
    )
    incoming_df = observations(
        spark, [{"id": 9, "ts": hour(offset)} for offset in (1, 2, 3, 4)]
    )
    incoming_df = incoming_df.withColumn(
        WITHDRAWN_COLUMN, col("ts").isin(hour(2), hour(4))
    )
    upserted_df = upsert(existing_df, incoming_df, GOLD_KEY, gathered_by="geo_id")
    assert values(upserted_df, "id", "aqi") == [(0, 1), (1, None), (2, None), (9, None)]
    assert_same_rows(upserted_df, upsert(existing_df, incoming_df, GOLD_KEY))


def test_bucket_count_scales_with_rows_per_day(crowded_day):
    rescore_gold(crowded_day)
    assert (
        sum(rows_per_file(crowded_day)) == 90_000
        and max(rows_per_file(crowded_day)) <= 25_000
    )
    crowded_day.gold.overwrite(crowded_day.gold.read())
    assert (
        sum(rows_per_file(crowded_day)) == 90_000
        and max(rows_per_file(crowded_day)) <= 25_000
    )


def test_merge_deduplicates_using_small_input_splits(warehouse, many_export_files):
    merge_exports(warehouse, many_export_files)
    assert values(warehouse.gold.read().groupBy("aqi").count(), "count") == [4] * 6


@pytest.mark.parametrize(("hours_apart", "shuffles"), [(1, 1), (0.01, 2)])
def test_rescore_shuffles_hourly_series_once_and_dense_series_twice(
    spark, warehouse, hours_apart, shuffles
):
    rows = [
        {"geo_id": geo_id, "ts": hour(n * hours_apart), "pm2_5": 2 * n}
        for geo_id in "abcde"
        for n in range(26)
    ]
    warehouse.gold.append(table(spark, GOLD, rows))
    plans, original_write = [], Buckets.write

    def capture_plan_and_write(buckets, df, *args):
        plans.append(physical_plan(df))
        original_write(buckets, df, *args)

    with mock.patch.object(Buckets, "write", capture_plan_and_write):
        rescore_gold(warehouse)
    assert "".join(plans).count("Exchange") == shuffles
    assert values(warehouse.gold.read(), "pm2_5_24h_avg") == sorted(
        [*range(24), 25, 27] * 5
    )


def test_conform_deduplicates_using_small_input_splits(
    spark, warehouse, many_export_files
):
    original_split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    conformed_df = conform_exports(warehouse, many_export_files, "first")
    assert values(conformed_df.groupBy("aqi").count(), "count") == [4] * 6
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_split_size


def test_initial_load_sizes_buckets_and_merge_into_oversized_buckets_shuffles(
    spark, crowded_day
):
    merge_exports(crowded_day, exports(spark, {"aqi": 1}))
    assert max(rows_per_file(crowded_day)) <= 25_000
    with mock.patch.object(
        Buckets, "scan", autospec=True, side_effect=Buckets.scan
    ) as scan_spy:
        with mock.patch.object(Location, "size", return_value=2**30):
            merge_exports(crowded_day, exports(spark, {"aqi": 2}))
    assert not scan_spy.called
    assert values(crowded_day.gold.read().groupBy("aqi").count(), "aqi", "count") == [
        (None, 90_000),
        (2, 1),
    ]


@pytest.mark.parametrize("seconds_apart", [3600, 60])
def test_time_bucket_has_24_timestamps_regardless_of_series_density(
    spark, seconds_apart
):
    df = spark.range(2880).selectExpr(
        "'aby' AS geo_id", f"timestamp_seconds(id * {seconds_apart}) AS ts"
    )
    assert (
        values(with_time_bucket(df).groupBy(TIME_BUCKET_COLUMN).count(), "count")
        == [24] * 120
    )
