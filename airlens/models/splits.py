"""Time-based train/test splits, so that models are evaluated on data later than their training data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airlens.functions.times import MICROS_PER_HOUR


def with_age(df: DataFrame, gold: DataFrame) -> DataFrame:
    """Add ``age_hours``: the hours from each row's timestamp to the latest timestamp in ``gold``."""
    max_ts_micros = gold.selectExpr("coalesce(max(unix_micros(ts)), 0)").first()[0]
    return df.withColumn(
        "age_hours", expr(f"({max_ts_micros}L - unix_micros(ts)) / {MICROS_PER_HOUR}")
    )
