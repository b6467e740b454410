"""Dashboard queries over the gold table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from airlens.jobs.serving import export_dashboard, export_series, read_dashboard_rows
from airlens.operators import dashboard
from airlens.operators.payloads import filter_valid_items
from airlens.operators.selection import top_n_rows
from airlens.operators.transform import (
    score,
    score_latest,
    deduplicate_items,
    with_risk,
)
from airlens.plans.common import report, read_stored_responses
from airlens.schemas import (
    DERIVED_COLUMNS,
    GOLD_KEY,
    MEASURES,
    OBSERVATIONS,
    READING_COLUMNS,
)
from airlens.session import new_scratch_path
from airlens.sources.tables import read_table

# A saved location selection, and the empty default for a first-time visitor.
DEFAULT_SELECTIONS = ("Grand_Ulzwyth,XA:-31.4829,-160.2713", "")
_RISK_POLLUTANTS = ("pm2_5", "pm10", "o3", "no2")
_VIEW_COLUMNS = (*GOLD_KEY, "city", "country_code", "aqi", *_RISK_POLLUTANTS)


def _read_dashboard_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gold table's key, location name and risk score input columns."""
    return read_table(spark, data_dir, OBSERVATIONS).select(*_VIEW_COLUMNS)


def _read_latest_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_risk(dashboard.get_latest_rows(_read_dashboard_gold(spark, data_dir)))


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize gold table size and freshness, mean latest AQI, and the highest-risk and highest-PM2.5 locations."""
    return dashboard.summarize(_read_latest_scored(spark, data_dir)).selectExpr(
        "row_count",
        "location_count",
        "latest_ts",
        "average_aqi",
        "highest_risk.geo_id AS highest_risk_geo_id",
        "highest_risk.city AS highest_risk_city",
        "highest_risk.risk_score AS highest_risk_score",
        "worst_pm25.geo_id AS worst_pm25_geo_id",
        "worst_pm25.city AS worst_pm25_city",
        "double(worst_pm25.pm2_5) AS worst_pm25",
    )


def dashboard_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows, latest rows and summary as JSON Lines, and read the rows back."""
    export_dir = new_scratch_path(spark)
    export_dashboard(
        score(read_table(spark, data_dir, OBSERVATIONS).select(*READING_COLUMNS)),
        export_dir,
    )
    return read_dashboard_rows(spark, export_dir)


def gold_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all time series sorted by location and time, with row numbers for pagination, and read them back."""
    series_df = read_table(spark, data_dir, OBSERVATIONS).select(
        *GOLD_KEY, "aqi", "pm2_5", "pm10"
    )
    return report(export_series(series_df, new_scratch_path(spark)))


def latest_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scored row for each location, with its label and display position."""
    latest_df = score_latest(
        read_table(spark, data_dir, OBSERVATIONS).select(*READING_COLUMNS)
    )
    location_columns = ("city", "country_code", "lat", "lon")
    return report(
        dashboard.directory(latest_df),
        "position",
        "label",
        *GOLD_KEY,
        *location_columns,
        *MEASURES,
        *DERIVED_COLUMNS
    )


def location_trend(
    spark: SparkSession, data_dir: str, requested: Sequence[str] = DEFAULT_SELECTIONS
) -> DataFrame:
    """Return each requested location's full time series; unknown locations fall back to the first in display order."""
    series_df = with_risk(
        dashboard.get_trends(_read_dashboard_gold(spark, data_dir), requested)
    )
    return report(series_df, "requested", "position", *GOLD_KEY, *dashboard.METRICS)


def location_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all locations by latest risk score and by latest PM10."""
    latest_df = report(
        _read_latest_scored(spark, data_dir),
        "geo_id",
        "city",
        "country_code",
        "risk_score",
        "pm10",
    )
    return dashboard.with_rank(
        dashboard.with_rank(latest_df, "risk_score", "risk_rank"), "pm10", "pm10_rank"
    )


def compare_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest rows of all locations by each of the four metrics."""
    ranked_df = dashboard.rank_by_metrics(
        _read_latest_scored(spark, data_dir).drop("o3", "no2", "row_count")
    )
    return ranked_df.select(
        "metric",
        "position",
        "geo_id",
        "city",
        "country_code",
        "ts",
        "value",
        "aqi_category",
    )


def recent_observations(
    spark: SparkSession, data_dir: str, count: int = 8
) -> DataFrame:
    """Return the latest ``count`` scored observations per location, ranked newest first."""
    recent_df = with_risk(
        dashboard.get_recent_rows(_read_dashboard_gold(spark, data_dir), count)
    )
    return report(
        recent_df,
        "geo_id",
        "position",
        "ts",
        "aqi",
        "aqi_category",
        "pm2_5",
        "pm10",
        "risk_score",
    )


def top_risk_locations(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the top ``count`` locations by latest risk score, computed directly from the raw responses."""
    items_df = filter_valid_items(
        deduplicate_items(
            read_stored_responses(spark, data_dir), pollutants=_RISK_POLLUTANTS
        )
    )
    top_df = dashboard.get_top_locations(
        score_latest(items_df.select(*_VIEW_COLUMNS)), count=count
    )
    metric_columns = ("aqi_category", "pm2_5", "pm2_5_24h_avg", "risk_score")
    return top_df.select(
        "position", "geo_id", "city", "country_code", "ts", *metric_columns
    )


def newest_gold_rows(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the latest ``count`` gold rows across all locations as a spot check."""
    gold_df = with_risk(read_table(spark, data_dir, OBSERVATIONS)).select(
        *GOLD_KEY, "aqi", "aqi_category", "run_key"
    )
    return top_n_rows(gold_df, [desc("ts"), "geo_id"], count)
