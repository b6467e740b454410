"""Tests for the gold file layout: bucketing to avoid shuffles in merges, and Bloom filters to avoid full scans."""

import re
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name, lit

from airlens.jobs import retention
from airlens.jobs.load import merge_exports
from airlens.jobs.retention import purge
from airlens.operators import id_sets
from airlens.operators.dashboard import filter_by_geo_ids
from airlens.schemas import CITIES, GOLD, PURGE_REQUESTS
from airlens.sources.buckets import BUCKETS_SETTING, Buckets
from airlens.sources.tables import ParquetTable
from airlens.sources.warehouse import Warehouse
from tests.support import (
    START,
    SimulatedCrash,
    day,
    exports,
    hour,
    physical_plan,
    settings,
    crash_on_call,
    table,
    values,
)


def generate_gold(spark, count: int, **columns: str) -> DataFrame:
    select_exprs = (
        f"CAST({columns.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in GOLD.columns.items()
    )
    return spark.range(count).selectExpr(*select_exprs)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows output by its Parquet scan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.fixture
def many_row_groups(spark, warehouse) -> Warehouse:
    """Populate gold with city IDs scattered across row groups, and no dictionaries the reader could prune by."""
    key_exprs = {"id": "id", "geo_id": "sha(string(id div 24))", "city_id": "id div 24"}
    df = generate_gold(
        spark,
        96_000,
        ts=f"timestamp_seconds({START.timestamp()} + id % 24 * 3600)",
        **key_exprs,
    )
    with settings(
        spark, {"parquet.block.size": 100_000, "parquet.enable.dictionary": "false"}
    ):
        warehouse.gold.overwrite(df)
    warehouse.cities.append(table(spark, CITIES, [{"id": 2000}, {"id": 2001}]))
    return warehouse


def test_merge_shuffles_batch_but_not_existing_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's a warehouse"))
    merge_exports(
        warehouse,
        exports(
            spark,
            *[{"geo_id": str(n % 9), "ts": hour(n / 2), "aqi": 1} for n in range(90)],
        ),
    )
    plans, original_write = [], Buckets.write

    def capture_plan_and_write(buckets, df, *args):
        plans.append(physical_plan(df))
        original_write(buckets, df, *args)

    with mock.patch.object(Buckets, "write", capture_plan_and_write):
        merge_exports(
            warehouse,
            exports(
                spark,
                {"geo_id": "1", "ts": hour(0.5), "aqi": 2},
                {"ts": hour(99), "aqi": 3},
            ),
        )
    merge_plan, copy_plan = plans
    target_plan = merge_plan[: merge_plan.index("FileScan")]
    assert (
        "Bucketed: true" in merge_plan
        and "Exchange" not in target_plan + copy_plan
        and merge_plan.count("Exchange") == 1
    )
    assert values(warehouse.gold.read(), "aqi") == [1] * 89 + [2, 3]
    assert not spark.catalog.listTables(pattern="airlens_*")


def stored_files(parquet_table: ParquetTable) -> set[str]:
    return {str(file) for file in Path(parquet_table.path).rglob("part-*")}


@pytest.mark.parametrize("rescore", [False, True])
def test_new_hours_are_written_once_without_rewriting_existing_files(
    spark, warehouse, rescore
):
    def merge_hours(hours: range) -> None:
        rows = [
            {"geo_id": geo_id, "ts": hour(n), "aqi": 2, "pm2_5": float(n)}
            for geo_id in "abc"
            for n in hours
        ]
        merge_exports(warehouse, exports(spark, *rows), rescore=rescore)

    merge_hours(range(22))
    files_before = stored_files(warehouse.gold)
    with mock.patch.object(
        Buckets, "write", autospec=True, side_effect=Buckets.write
    ) as write_spy:
        merge_hours(range(22, 26))
    files_after = stored_files(warehouse.gold)
    assert write_spy.call_count == 1 and files_before < files_after
    assert (
        spark.read.parquet(*files_after - files_before)
        .filter("risk_score IS NOT NULL")
        .count()
        == 12
    )

    # Simulate a retry after an interrupted append: part of the batch is already written.
    merge_hours(range(22, 28))
    assert values(warehouse.gold.read(), "geo_id", "ts") == [
        (geo_id, hour(n)) for geo_id in "abc" for n in range(28)
    ]


def test_compaction_rewrites_only_partitions_with_appended_files(spark, warehouse):
    gold = warehouse.gold
    first_partition = f"={day(0)}/"
    for hour_expr in ("id * 24", "id + 25"):
        ts_expr = f"timestamp_seconds({START.timestamp()} + ({hour_expr}) * 3600)"
        gold.append(generate_gold(spark, 2, geo_id="'a'", ts=ts_expr))
    files_before = stored_files(gold)
    retention.compact(warehouse)
    files_after = stored_files(gold)
    assert (len(files_before), len(files_after)) == (3, 2) and [
        first_partition in file for file in files_before & files_after
    ] == [True]
    assert values(gold.read(), "ts") == [hour(n) for n in (0, 24, 25, 26)]


def test_append_does_not_commit_orphaned_files_from_killed_job(spark, warehouse):
    gold_df = generate_gold(spark, 1, geo_id="'a'", ts="timestamp_seconds(0)")
    for target, df in [
        (warehouse.gold, gold_df),
        (warehouse.cities, table(spark, CITIES, [{"id": 0}])),
    ]:
        target.append(df.withColumn("id", lit(1)))
        # Simulate orphaned files from a task that finished just before its application was killed.
        for file in map(Path, stored_files(target)):
            orphan_path = Path(
                target.path,
                "_temporary/0/task_202501010000_0001_m_000000",
                file.relative_to(target.path),
            )
            orphan_path.parent.mkdir(parents=True, exist_ok=True)
            orphan_path.with_name(file.name.replace("part-", "part-9")).write_bytes(
                file.read_bytes()
            )
        target.append(df.withColumns({"id": lit(2), "geo_id": lit("b")}))
        assert values(target.read(), "id") == [1, 2]


def test_dense_series_is_distributed_across_all_buckets(spark, warehouse):
    df = generate_gold(
        spark,
        9000,
        geo_id="if(id % 3 = 0, 'hot', string(id))",
        ts="timestamp_seconds(id)",
    )
    with settings(spark, {BUCKETS_SETTING: 16}):
        warehouse.gold.overwrite(df)
    hot_rows_per_file = values(
        filter_by_geo_ids(warehouse.gold.read(), ["hot"])
        .groupBy(input_file_name())
        .count(),
        "count",
    )
    assert len(hot_rows_per_file) == 16 and max(hot_rows_per_file) < 300


def test_merge_preserves_bucket_count_after_crash_and_emptied_partition(
    spark, warehouse
):
    def merge_and_read_aqi(aqi: int) -> list[int]:
        merge_exports(
            warehouse,
            exports(
                spark,
                *[{"geo_id": str(n), "ts": hour(n), "aqi": aqi} for n in range(48)],
            ),
        )
        return values(warehouse.gold.read(), "aqi")

    def count_buckets() -> int:
        return len(
            {
                re.search(r"_\d+\.", file.name)[0]
                for file in Path(warehouse.gold.path).rglob("part-*")
            }
        )

    with settings(spark, {BUCKETS_SETTING: 3}):
        merge_and_read_aqi(1)
    with crash_on_call(ParquetTable, "_apply"), pytest.raises(SimulatedCrash):
        merge_and_read_aqi(2)
    assert values(warehouse.gold.read(), "aqi") == [2] * 48
    assert merge_and_read_aqi(3) == [3] * 48
    warehouse.gold.overwrite(warehouse.gold.read([]), [day(0)])
    assert merge_and_read_aqi(4) == [4] * 48 and count_buckets() == 3

    with settings(spark, {BUCKETS_SETTING: 5}):
        warehouse.gold.overwrite(warehouse.gold.read())
    assert merge_and_read_aqi(5) == [5] * 48 and count_buckets() == 5


def test_city_and_location_point_lookups_skip_most_row_groups(spark, many_row_groups):
    gold = many_row_groups.gold
    metadata_sql = f"SELECT count(bloom_filter_offset), count(*) FROM parquet_metadata('{gold.path}/*/*.parquet')"
    ((bloom_filter_count, row_group_count),) = duckdb.sql(
        f"{metadata_sql} WHERE path_in_schema = 'city_id'"
    ).fetchall()
    assert bloom_filter_count == row_group_count > 30
    assert (
        count_scanned_rows(filter_by_geo_ids(gold.read(), [gold.read().first().geo_id]))
        < 9600
    )

    with mock.patch.object(
        retention, "checkpoint", wraps=retention.checkpoint
    ) as checkpoint_spy:
        changes_df = purge(
            many_row_groups,
            table(spark, PURGE_REQUESTS, [{"request_id": 1, "city_id": 2000}]),
        )
    assert values(changes_df, "table_name") == ["cities"] + ["observations"] * 24
    assert not [
        call
        for call in checkpoint_spy.call_args_list
        if "Join" in physical_plan(*call.args)
    ]


def test_small_id_set_is_pushed_down_and_large_id_set_is_joined(spark, many_row_groups):
    gold_df = many_row_groups.gold.read()
    ids_df = spark.createDataFrame([(2000,), (2001,), (2001,), (None,)], "id long")
    filtered_df = id_sets.IdSet.of(ids_df).select(gold_df, "city_id")
    assert count_scanned_rows(filtered_df) < 9600
    with mock.patch.object(id_sets, "MAX_LISTED_IDS", 1):
        joined_df = id_sets.IdSet.of(ids_df).select(gold_df, "city_id")
        assert "Join" in physical_plan(joined_df) and values(joined_df, "id") == values(
            filtered_df, "id"
        )
        requests_df = table(
            spark,
            PURGE_REQUESTS,
            [{"request_id": city_id, "city_id": city_id} for city_id in (2000, 2001)],
        )
        assert purge(many_row_groups, requests_df).count() == 50
    assert many_row_groups.gold.read().count() == 96_000 - 48
