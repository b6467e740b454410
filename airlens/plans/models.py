"""Queries that fit the models in :mod:`airlens.models` on a data directory's gold table."""

from pyspark.sql import DataFrame, SparkSession

from airlens.models import apportionment, aqi, forecast, mixtures, profiles
from airlens.schemas import OBSERVATIONS
from airlens.sources.tables import read_table


def pm25_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest day-ahead PM2.5 forecasts for the last two days against actuals and a persistence baseline."""
    return forecast.backtest(read_table(spark, data_dir, OBSERVATIONS))


def aqi_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the AQI for rows in the Unknown category and for a holdout test set."""
    return aqi.impute(read_table(spark, data_dir, OBSERVATIONS))


def similar_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's five nearest neighbours by pollution profile."""
    return profiles.find_similar_locations(read_table(spark, data_dir, OBSERVATIONS))


def location_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into five clusters by pollution profile."""
    return profiles.cluster_locations(read_table(spark, data_dir, OBSERVATIONS))


def pollutant_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first three principal components of the pollutant readings."""
    return mixtures.compute_principal_components(
        read_table(spark, data_dir, OBSERVATIONS)
    )


def unusual_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 readings with the most anomalous pollutant mix, which suggests faults or unusual events."""
    return mixtures.find_outlier_readings(read_table(spark, data_dir, OBSERVATIONS))


def source_apportionment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the traffic, industry, farming, dust and background contributions to each location's pollution."""
    return apportionment.apportion_gold(read_table(spark, data_dir, OBSERVATIONS))
