"""Streaming queries over exported rows: the dashboard snapshot, hourly country metrics, and alerts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, when

from airlens.functions.numbers import null_if_negative
from airlens.functions.scoring import is_poor
from airlens.functions.times import to_epoch_hour, hour_start, utc_day
from airlens.operators.conform import current_exports, clean_exports
from airlens.operators.selection import keep_max_per_key
from airlens.operators.transform import with_risk
from airlens.schemas import BATCH_ROWS, EXPORT_ORDER, GOLD_KEY, TableSpec
from airlens.session import checkpoint
from airlens.sources.warehouse import Warehouse
from airlens.streaming.base import Maintained, Pool, maintain, maintain_figures


def _export_columns(*names: str) -> dict[str, str]:
    return {name: BATCH_ROWS.columns[name] for name in (*GOLD_KEY, *names)}


LATEST_SNAPSHOT = TableSpec(
    "latest_snapshot",
    {
        **_export_columns(
            "city", "country_code", "aqi", "pm2_5", "pm10", *EXPORT_ORDER
        ),
        "aqi_category": "string",
        "risk_score": "double",
    },
    key=("geo_id",),
)
CURRENT_HOURS = TableSpec(
    "current_hours",
    _export_columns("country_code", "aqi", "pm2_5", *EXPORT_ORDER),
    GOLD_KEY,
    day_column="ts",
)
COUNTRY_HOURS = TableSpec(
    "country_hours",
    {
        "country_code": "string",
        "hour_start": "timestamp",
        "locations": "bigint",
        "poor_locations": "bigint",
        "pm2_5_avg": "double",
        "pm2_5_max": "double",
    },
    key=("country_code", "hour_start"),
    day_column="hour_start",
)
POOR_HOURS = TableSpec(
    "poor_hours", _export_columns("aqi", "exported_at"), GOLD_KEY, day_column="ts"
)
POOR_AIR_ALERTS = TableSpec(
    "poor_air_alerts",
    {
        "geo_id": "string",
        "day": "date",
        "first_poor_ts": "timestamp",
        "first_reported_at": "timestamp",
        "poor_hours": "bigint",
        "worst_aqi": "int",
    },
    key=("geo_id", "day"),
    day_column="first_poor_ts",
)


def maintain_snapshot(
    warehouse: Warehouse, exports: DataFrame, every: str | None = None
) -> Maintained:
    """Maintain ``latest_snapshot``, applying corrections to the latest hour and ignoring late rows for older hours.

    Spark's state store holds the latest row per location, so state is bounded by location count and needs no watermark.
    After each batch, any Parquet reader sees exactly one row per location.
    """
    snapshot_table = warehouse.table(LATEST_SNAPSHOT)
    scored_df = with_risk(clean_exports(exports)).select(*LATEST_SNAPSHOT.columns)
    latest_df = keep_max_per_key(scored_df, LATEST_SNAPSHOT.key, ["ts", *EXPORT_ORDER])

    def process_batch(updates_df: DataFrame, _load_id: str) -> None:
        # Checkpointing runs the aggregation to completion exactly once, which commits the state.
        snapshot_table.upsert(checkpoint(updates_df), days=None)

    return maintain(
        latest_df, snapshot_table, process_batch, snapshot_table.read, every
    )


def aggregate_country_hours(current_df: DataFrame) -> DataFrame:
    """Aggregate location counts, poor-air location counts and PM2.5 by country and UTC hour."""
    return current_df.groupBy(
        "country_code", hour_start(to_epoch_hour("ts")).alias("hour_start")
    ).agg(
        count_distinct("geo_id").alias("locations"),
        count_distinct(when(is_poor(), col("geo_id"))).alias("poor_locations"),
        avg(null_if_negative("pm2_5")).alias("pm2_5_avg"),
        F.max(null_if_negative("pm2_5")).alias("pm2_5_max"),
    )


def maintain_country_hours(
    warehouse: Warehouse, exports: DataFrame, every: str | None = None
) -> Maintained:
    """Maintain ``country_hours``.

    A running maximum does not support retractions, so affected days are recomputed from the
    current row for each location and hour. This excludes values that have since been corrected.
    """
    state = Pool(warehouse.table(CURRENT_HOURS), current_exports)
    metrics_table = warehouse.table(COUNTRY_HOURS)

    def prepare_batch(batch_df: DataFrame, _load_id: str) -> DataFrame:
        return clean_exports(batch_df).filter("country_code IS NOT NULL")

    def rebuild_partitions(days: Sequence[date]) -> None:
        metrics_table.overwrite(aggregate_country_hours(state.read(days)), days)

    return maintain_figures(
        exports, prepare_batch, state, metrics_table, rebuild_partitions, every
    )


def build_daily_alerts(poor_hours_df: DataFrame) -> DataFrame:
    """Build one alert per location and UTC day. Expects one row per location and poor-air hour."""
    return poor_hours_df.groupBy("geo_id", utc_day("ts").alias("day")).agg(
        F.min("ts").alias("first_poor_ts"),
        F.min("exported_at").alias("first_reported_at"),
        count("*").alias("poor_hours"),
        F.max("aqi").alias("worst_aqi"),
    )


def maintain_alerts(
    warehouse: Warehouse, exports: DataFrame, every: str | None = None
) -> Maintained:
    """Maintain ``poor_air_alerts``. Each alert is raised once and is never retracted by a correction."""

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return df.groupBy(*GOLD_KEY).agg(
            F.max("aqi").alias("aqi"), F.min("exported_at").alias("exported_at")
        )

    state = Pool(warehouse.table(POOR_HOURS), aggregate_hourly)
    alerts_table = warehouse.table(POOR_AIR_ALERTS)

    def prepare_batch(batch_df: DataFrame, _load_id: str) -> DataFrame:
        return clean_exports(batch_df).filter(is_poor())

    def rebuild_partitions(days: Sequence[date]) -> None:
        alerts_table.overwrite(build_daily_alerts(state.read(days)), days)

    return maintain_figures(
        exports, prepare_batch, state, alerts_table, rebuild_partitions, every
    )
