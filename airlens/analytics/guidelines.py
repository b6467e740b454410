"""Compliance with daily health guidelines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    date_from_unix_date,
    expr,
    lit,
)

from airlens.functions.times import to_epoch_hour

# Daily guideline limit for each pollutant in the air quality index, in micrograms per cubic metre.
GUIDELINE_LIMITS = {
    "pm2_5": 15,
    "pm10": 45,
    "no2": 25,
    "so2": 40,
    "co": 4000,
    "o3": 100,
}

# Minimum number of hourly values for a valid day and a valid rolling ozone window, respectively.
_DAY_QUORUM, _RUN_QUORUM = 18, 6
_ROLLING_WINDOW_HOURS = 8


def compute_daily_levels(
    gold: DataFrame, pollutants: Sequence[str] = tuple(GUIDELINE_LIMITS)
) -> DataFrame:
    """Compute the ``level`` per location, UTC ``day`` and ``pollutant``; null if the day has too few values.

    An hourly value is the mean of the hour's non-negative readings, and a daily level is the mean of at least 18
    hourly values. Ozone instead uses the maximum of at least 18 trailing 8-hour means, one for each clock hour whose
    window has six or more values. Every mean is computed exactly and rounded half-up to four decimals.

    Readings are pre-aggregated by hour before the shuffle, so no downstream group has more than 31 rows.
    """
    scaled = {
        name: f"if({name} >= 0, CAST({name} * 10000 AS decimal(20, 0)), NULL)"
        for name in pollutants
    }
    hourly = gold.groupBy("geo_id", to_epoch_hour("ts").alias("hour")).agg(
        *(
            expr(_rounded_mean_sql(f"sum({value})", f"count({value})", 1)).alias(name)
            for name, value in scaled.items()
        )
    )
    # Replicate each day's last hours into the next day, with negative slots, for windows that span midnight.
    explode_days_sql = f"explode(sequence(floor(hour / 24), floor((hour + {_ROLLING_WINDOW_HOURS - 1}) / 24))) AS day"
    slots = hourly.selectExpr("*", explode_days_sql).withColumn(
        "slot", expr("hour - 24 * day")
    )

    def build_level_sql(name: str) -> str:
        if name != "o3":
            return _rounded_mean_sql(
                *(
                    f"{agg_func}({name}) FILTER (WHERE slot >= 0)"
                    for agg_func in ("sum", "count")
                ),
                _DAY_QUORUM,
            )
        readings = "collect_list(struct(slot, o3)) FILTER (WHERE o3 IS NOT NULL)"
        is_in_window = f"last - hour.slot BETWEEN 0 AND {_ROLLING_WINDOW_HOURS - 1}"
        windows = f"transform(sequence(0, 23), last -> filter({readings}, hour -> {is_in_window}))"
        mean_sql = _rounded_mean_sql(
            "aggregate(run.o3, 0L, (total, value) -> total + value)",
            "size(run)",
            _RUN_QUORUM,
        )
        means = f"array_compact(transform({windows}, run -> {mean_sql}))"
        return f"transform(array({means}), means -> if(size(means) >= {_DAY_QUORUM}, array_max(means), NULL))[0]"

    daily = slots.groupBy("geo_id", "day").agg(
        *((expr(build_level_sql(name)) / 1e4).alias(name) for name in pollutants)
    )
    with_date = daily.withColumn("day", date_from_unix_date(col("day").cast("int")))
    return with_date.unpivot(["geo_id", "day"], list(pollutants), "pollutant", "level")


def summarize_exceedances(
    gold: DataFrame, limits: Mapping[str, float] = GUIDELINE_LIMITS
) -> DataFrame:
    """Count valid and exceedance days per location and pollutant, and report the worst day (earliest on ties)."""
    limit_map = create_map(
        *(lit(part) for name, value in limits.items() for part in (name, float(value)))
    )
    return (
        compute_daily_levels(gold, list(limits))
        .groupBy("geo_id", "pollutant")
        .agg(
            F.count("level").alias("valid_days"),
            count_if(col("level") > limit_map[col("pollutant")]).alias("exceeded_days"),
            F.max("level").alias("worst_level"),
            expr(
                "min_by(day, struct(-level, day)) FILTER (WHERE level IS NOT NULL)"
            ).alias("worst_day"),
        )
    )


def _rounded_mean_sql(total: str, count: str, min_count: int) -> str:
    """Build SQL for the mean of non-negative integers, rounded half-up; null with fewer than ``min_count`` values."""
    return (
        f"if({count} >= {min_count}, (2 * {total} + {count}) div (2 * {count}), NULL)"
    )
