"""Tests for the physical plan properties that determine behaviour at scale."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from airlens.operators.joins import null_safe_join, left_join_nullable_key, salted_join
from airlens.operators.series import number_rows
from airlens.plans import analytics, dashboard, responses, steps
from airlens.session import checkpoint, write_with_metrics, spread, written_out
from tests.support import physical_plan, settings, started_jobs, values

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture
def one_third_hot(spark):
    key_expr = "if(id % 3 = 0, 'hot', nullif(string(id % 500), '1')) AS key"
    return spark.range(60_000, numPartitions=8).selectExpr(key_expr, "id")


def test_join_to_aggregate_splits_skewed_partition(spark, one_third_hot):
    with settings(spark, LARGE_TABLE_SETTINGS):
        joined_df = null_safe_join(
            one_third_hot, one_third_hot.groupBy("key").count(), ["key"], "left"
        )
        assert joined_df.toArrow()["count"].null_count == 0
        assert "skew=true" in physical_plan(joined_df)


def test_salted_join_distributes_hot_key_across_partitions(spark, one_third_hot):
    with settings(
        spark, {**LARGE_TABLE_SETTINGS, "spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        lookup_df = spark.createDataFrame([("hot", "body")], "key string, body string")
        joined_df = salted_join(one_third_hot, lookup_df, ["key"], salt_by="id")
        partition_sizes = values(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5_000


def test_null_join_keys_do_not_cause_skew(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 5 = 0, id, NULL) AS city_id"
    )
    with settings(
        spark, {**LARGE_TABLE_SETTINGS, "spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        joined_df = left_join_nullable_key(
            df, df.groupBy("city_id").agg(F.count("*").alias("held")), "city_id"
        )
        partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
            F.count("*"), F.count("held")
        )
        _, partition_sizes, match_counts = zip(*partition_stats_df.collect())
    assert (sum(partition_sizes), sum(match_counts)) == (60_000, 12_000) and max(
        partition_sizes
    ) <= 6000


def test_spread_never_reduces_parallelism(spark):
    single_partition_df, multi_partition_df = (
        checkpoint(spark.range(100, numPartitions=count)) for count in (1, 64)
    )
    assert [
        spread(df, "id").rdd.getNumPartitions()
        for df in (single_partition_df, multi_partition_df)
    ] == [2, 64]


@pytest.mark.parametrize("write", [checkpoint, written_out])
def test_write_collects_metrics_without_extra_job(spark, one_third_hot, write):
    metrics = F.count("*"), F.max("id")
    with started_jobs(spark) as job_ids:
        assert write_with_metrics(one_third_hot, write, *metrics)[1] == [60_000, 59_999]
    assert len(job_ids) == 1
    empty_join_df = one_third_hot.join(
        one_third_hot.filter("id < 0").select("id").distinct(), "id"
    )
    for empty_df in (one_third_hot.limit(0), empty_join_df):
        assert write_with_metrics(empty_df, write, *metrics)[1] == [0, None]


def test_ids_and_ranks_are_stable_after_losing_all_shuffle_output(
    spark, warehouse, one_third_hot
):
    with settings(spark, LARGE_TABLE_SETTINGS):
        df = warehouse.gold.with_new_ids(
            one_third_hot.toDF("key", "n").repartition("key")
        )
        ranked_df = number_rows(df, ["key", "n"])
        expected = ranked_df.toArrow().sort_by("n")
        # Simulate executor loss. A local session has one executor, so this drops all shuffle output.
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert ranked_df.toArrow().sort_by("n").equals(expected)


@pytest.mark.parametrize(
    ("query", "present", "absent"),
    [
        (
            responses.recent_raw_responses,
            ["TakeOrderedAndProject"],
            ["payload_json", "Exchange"],
        ),
        (dashboard.recent_observations, ["row_number(), 8, Partial"], ["nh3"]),
        (
            dashboard.top_risk_locations,
            ["partial_max_by", "row_number(), 24, Partial", "TakeOrderedAndProject"],
            ["request_url"],
        ),
        (steps.raw_response_reuse, ["EqualTo(request_end_utc"], ["payload_json"]),
    ],
)
def test_scans_are_pruned_and_rows_are_limited_before_shuffles(
    spark, data_root, query, present, absent
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        plan = physical_plan(query(spark, f"{data_root}/sf0.001"))
    assert [fragment for fragment in present + absent if fragment in plan] == present


@pytest.mark.parametrize(
    "query",
    [
        steps.gold_scan,
        analytics.pm25_smoothing,
        analytics.poor_air_episodes,
        analytics.pm25_clock_24h_avg,
    ],
)
def test_unskewed_series_need_one_shuffle(spark, data_root, query):
    assert physical_plan(query(spark, f"{data_root}/sf0.001")).count("Exchange") == 1


def test_plain_payload_is_parsed_once(spark, data_root):
    plan = physical_plan(responses.observations_explode(spark, f"{data_root}/sf0.001"))
    typed_parse = "from_json(StructField(bodies,ArrayType(StructType(StructField(list"
    assert plan.count(typed_parse) == plan.count("regexp_replace(payload_json") == 1
