"""Queries that run the :mod:`airlens.analytics` reports against a data directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from airlens.analytics import (
    deliveries,
    guidelines,
    operations,
    spatial,
    summaries,
    timeseries,
)
from airlens.operators.selection import union_all
from airlens.plans.common import report
from airlens.schemas import (
    BATCH_ROWS,
    CITIES,
    GEOCODING_CACHE,
    HISTORY_RESPONSES,
    OBSERVATIONS,
    RAW_RESPONSES,
)
from airlens.sources.tables import read_table, read_tables


def daily_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means, peaks and the highest-risk hour per location and day."""
    return summaries.compute_daily_stats(read_table(spark, data_dir, OBSERVATIONS))


def country_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate air quality by country and day, with subtotals for each and a grand total."""
    return summaries.compute_country_day_totals(
        read_table(spark, data_dir, OBSERVATIONS)
    )


def category_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours in each air-quality category per location."""
    return summaries.count_hours_by_category(read_table(spark, data_dir, OBSERVATIONS))


def guideline_exceedances(
    spark: SparkSession,
    data_dir: str,
    limits: Mapping[str, float] = guidelines.GUIDELINE_LIMITS,
) -> DataFrame:
    """Report exceedance days and the worst day per location and health guideline, for days with enough data."""
    return guidelines.summarize_exceedances(
        read_table(spark, data_dir, OBSERVATIONS), limits
    )


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical daily pollution cycle per country, by local solar hour."""
    return summaries.compute_diurnal_profile(read_table(spark, data_dir, OBSERVATIONS))


def daily_risk_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all locations by peak risk for each day, with day-over-day rank changes."""
    return summaries.rank_locations_by_day(read_table(spark, data_dir, OBSERVATIONS))


def risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each location's risk score into its five components."""
    return summaries.compute_risk_contributions(
        read_table(spark, data_dir, OBSERVATIONS)
    )


def pollutant_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise pollutant correlations per country."""
    return summaries.compute_pollutant_correlations(
        read_table(spark, data_dir, OBSERVATIONS)
    )


def approx_pollutant_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each pollutant per country."""
    return summaries.compute_pollutant_quantiles(
        read_table(spark, data_dir, OBSERVATIONS)
    )


def pm25_clock_24h_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean PM2.5 over a 24-hour window, and the time span of the 24-row window including gaps."""
    return timeseries.compute_time_window_mean(
        read_table(spark, data_dir, OBSERVATIONS)
    )


def trend_72h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PM2.5 trend over each location's last 72 hours."""
    return timeseries.compute_recent_trend(read_table(spark, data_dir, OBSERVATIONS))


def poor_air_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous episodes of Poor or Very Poor air quality, with their duration and peak."""
    return timeseries.find_poor_air_episodes(read_table(spark, data_dir, OBSERVATIONS))


def pm25_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PM2.5 readings far above their location's recent baseline."""
    return timeseries.detect_spikes(read_table(spark, data_dir, OBSERVATIONS))


def pm25_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted moving average of PM2.5, which responds faster than the 24-row mean."""
    return timeseries.compute_ewma(read_table(spark, data_dir, OBSERVATIONS))


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each location's PM2.5 to an hourly grid, interpolating short gaps."""
    return timeseries.fill_gaps(read_table(spark, data_dir, OBSERVATIONS))


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the history requests needed to backfill the gaps in each location's series."""
    return report(
        timeseries.plan_backfill_requests(read_table(spark, data_dir, OBSERVATIONS))
    )


def nearby_pm25_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each geocoded city's current PM2.5 from its three nearest neighbours."""
    return spatial.estimate_from_neighbours(
        *read_tables(spark, data_dir, GEOCODING_CACHE, OBSERVATIONS)
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring locations with poor air quality on the same day into regions."""
    return spatial.find_poor_air_regions(read_table(spark, data_dir, OBSERVATIONS))


def location_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group location keys that are linked because a city's coordinates changed or cities share a key."""
    tables = read_tables(spark, data_dir, OBSERVATIONS, RAW_RESPONSES)
    return spatial.group_locations_by_shared_city(
        union_all(table.select("city_id", "geo_id") for table in tables)
    )


def provider_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hourly readings that the provider revised between overlapping runs, with old and new values."""
    return deliveries.revisions(read_table(spark, data_dir, BATCH_ROWS))


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily snapshots of each location's latest known reading as of the end of the day."""
    return deliveries.build_daily_snapshots(read_table(spark, data_dir, BATCH_ROWS))


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of the locations and location-hours in the exports."""
    return deliveries.estimate_coverage(read_table(spark, data_dir, BATCH_ROWS))


def heavy_hitter_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently polled locations that account for a large share of the exports."""
    return deliveries.find_heavy_hitters(read_table(spark, data_dir, BATCH_ROWS))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in stored payloads to detect provider schema drift."""
    return deliveries.profile_payload_fields(read_table(spark, data_dir, RAW_RESPONSES))


def city_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which active cities have stale or missing gold data, which the rankings would not reveal."""
    return operations.compute_freshness(
        *read_tables(spark, data_dir, CITIES, OBSERVATIONS)
    )


def api_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of attempts per history request and whether any succeeded."""
    return operations.summarize_retries(read_table(spark, data_dir, HISTORY_RESPONSES))
