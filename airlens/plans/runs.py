"""Queries about the run ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airlens.analytics.operations import compute_daily_reliability
from airlens.jobs.ledger import RUN_STATE_COLUMNS, register_requests, write_ledger
from airlens.operators.runs import get_latest_runs, compute_run_counts
from airlens.plans.common import cast_counts_to_int
from airlens.schemas import (
    ETL_RUNS,
    OBSERVATIONS,
    RAW_RESPONSES,
    RUN_COUNTS,
    RUN_REQUESTS,
    RUN_STATUS_EVENTS,
)
from airlens.sources.tables import read_table, read_tables
from airlens.sources.warehouse import Warehouse


def run_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the requested runs and return the run table; ``created`` flags the new rows."""
    warehouse = Warehouse.working_copy(spark, data_dir)
    previous_max_id = warehouse.runs.last_id()
    register_requests(warehouse, read_table(spark, data_dir, RUN_REQUESTS))
    return (
        warehouse.runs.read()
        .withColumn("created", col("id") > previous_max_id)
        .drop("id", "created_at")
    )


def run_status_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the run ledger and return the current state of every run."""
    ledger = write_ledger(Warehouse.working_copy(spark, data_dir))
    return cast_counts_to_int(ledger.select("run_id", "started_at", *RUN_STATE_COLUMNS))


def recent_runs(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the most recently started runs with their status and counts."""
    latest_runs = get_latest_runs(
        *read_tables(spark, data_dir, ETL_RUNS, RUN_STATUS_EVENTS), count
    )
    return cast_counts_to_int(
        latest_runs.select("position", "run_id", "started_at", "status", *RUN_COUNTS)
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each run's counts from the stored tables, including the gold rows that still reference it."""
    return compute_run_counts(
        *read_tables(spark, data_dir, ETL_RUNS, RAW_RESPONSES, OBSERVATIONS)
    )


def run_reliability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run outcomes, recoveries and durations by day."""
    return compute_daily_reliability(
        *read_tables(spark, data_dir, ETL_RUNS, RUN_STATUS_EVENTS)
    )
