"""Per-location time series analysis: trends, episodes, spikes, smoothing and gap filling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    lag,
    try_divide,
    unix_micros,
)

from airlens.analytics.spatial import get_latest_locations
from airlens.functions.numbers import fixed_point_sql
from airlens.functions.scoring import is_poor
from airlens.functions.times import (
    DEFAULT_HISTORY_HOURS,
    MICROS_PER_HOUR,
    to_epoch_hour,
    hour_start,
    hours_between,
)
from airlens.operators.conform import nullify_failed_readings
from airlens.operators.joins import null_safe_join
from airlens.operators.medians import with_sliding_median
from airlens.operators.series import Series, total_between, with_lagged_running_totals
from airlens.operators.transform import ROLLING_ROWS

_HOURS_PER_CHUNK = 10_000


def _select_clean_pm25(gold: DataFrame, *extra_cols: str) -> DataFrame:
    return nullify_failed_readings(
        gold.select("geo_id", "ts", "pm2_5", *extra_cols), ["pm2_5"]
    )


def compute_time_window_mean(gold: DataFrame, hours: int = 24) -> DataFrame:
    """Compute mean PM2.5 over a trailing time window, plus the hours actually spanned by the 24-row window frame."""

    def get_frame_start(window):
        return {
            "frame_start": coalesce(
                lag("ts", ROLLING_ROWS - 1).over(window), first("ts").over(window)
            )
        }

    framed = (
        Series.of(_select_clean_pm25(gold), ["geo_id"], ["ts"])
        .look_back(ROLLING_ROWS - 1, get_frame_start)
        .to_frame()
    )
    amounts = {
        "readings": expr("int(pm2_5 IS NOT NULL)"),
        "units": expr(fixed_point_sql("pm2_5")),
    }
    window_count, window_sum = (total_between(name, hours, 0) for name in amounts)
    return with_lagged_running_totals(
        framed, ["geo_id"], amounts, [0, hours], sized_like=gold
    ).select(
        "geo_id",
        "ts",
        window_count.alias("window_values"),
        (try_divide(window_sum, window_count) / 1e4).alias("clock_avg"),
        hours_between("frame_start", "ts").alias("row_frame_hours"),
    )


def compute_recent_trend(
    gold: DataFrame, hours: int = DEFAULT_HISTORY_HOURS
) -> DataFrame:
    """Compute PM2.5 mean and slope over the last ``hours`` of each location's series, plus the prior window's mean."""
    latest = gold.groupBy("geo_id").agg(F.max("ts").alias("last_ts"))
    with_age = null_safe_join(_select_clean_pm25(gold), latest, ["geo_id"]).withColumn(
        "age", hours_between("ts", "last_ts")
    )
    readings = with_age.filter(f"age < {2 * hours}").withColumn(
        "recent", expr(f"if(age < {hours}, pm2_5, NULL)")
    )
    agg_exprs = [
        "count(recent) AS recent_values",
        "avg(recent) AS recent_avg",
        f"avg(pm2_5) FILTER (WHERE age >= {hours}) AS previous_avg",
        "try_divide(regr_sxy(recent, -age), regr_sxx(recent, -age)) AS slope_per_hour",
    ]
    return readings.groupBy("geo_id", "last_ts").agg(*map(expr, agg_exprs))


def find_poor_air_episodes(gold: DataFrame) -> DataFrame:
    """Sessionize consecutive Poor or Very Poor readings. A missing hour or any other reading ends an episode."""
    readings = _select_clean_pm25(gold, "aqi").withColumn("is_poor", is_poor())

    def flag_continuation(window):
        gap_micros = unix_micros("ts") - unix_micros(lag("ts").over(window))
        return {
            "continues": lag("is_poor").over(window) & (gap_micros <= MICROS_PER_HOUR)
        }

    series = Series.of(readings, ["geo_id"], ["ts"]).look_back(1, flag_continuation)
    numbered = series.running_total("episode", expr("if(continues, 0, 1)")).to_frame()
    agg_exprs = [
        "min(ts) AS start_ts",
        "max(ts) AS end_ts",
        "count(*) AS row_count",
        "max(aqi) AS worst_aqi",
        "max(pm2_5) AS peak_pm2_5",
    ]
    return (
        numbered.filter("is_poor")
        .groupBy("geo_id", "episode")
        .agg(*map(expr, agg_exprs))
        .drop("episode")
    )


def detect_spikes(
    gold: DataFrame, factor: int = 3, hours: int = 24, min_values: int = 12
) -> DataFrame:
    """Return PM2.5 readings above ``factor`` times the median of the preceding ``hours``, using exact arithmetic."""
    # Fixed-point integers (scaled by 10,000) are as exact as the stored decimals and much cheaper to collect and sort.
    readings = gold.filter("pm2_5 >= 0").selectExpr(
        "geo_id", "ts", f"bigint({fixed_point_sql('pm2_5')}) AS units"
    )
    with_baseline = with_sliding_median(readings, ["geo_id"], "units", hours)
    return with_baseline.filter(
        f"count >= {min_values} AND units > {factor} * median"
    ).selectExpr(
        "geo_id",
        "ts",
        "units / 1e4D AS pm2_5",
        "count AS baseline_values",
        "median / 1e4D AS baseline_median",
    )


def compute_ewma(gold: DataFrame, span: int = ROLLING_ROWS) -> DataFrame:
    """Exponentially smooth PM2.5 over each location's full history; null readings leave the average unchanged."""
    if span < 2:
        raise ValueError(f"A span must cover at least 2 rows, got {span}")
    alpha = 2 / (span + 1)
    series = Series.of(_select_clean_pm25(gold), ["geo_id"], ["ts"]).running_total(
        "seen", expr("int(pm2_5 IS NOT NULL)")
    )
    smoothed = series.decayed_total(
        "level", expr(f"pm2_5 * if(seen = 1, 1D, {alpha}D)"), 1 - alpha
    )
    return smoothed.to_frame().selectExpr(
        "geo_id", "ts", "pm2_5", "if(seen > 0, level, NULL) AS smoothed"
    )


def fill_gaps(gold: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample PM2.5 to an hourly grid between each location's first and last on-the-hour rows.

    ``origin`` is ``observed``, ``interpolated`` (linearly, between values at most ``max_gap_hours`` apart) or
    ``missing``.
    """
    on_the_hour = _select_clean_pm25(gold).filter(
        f"unix_micros(ts) % {MICROS_PER_HOUR} = 0"
    )
    hourly = on_the_hour.select("geo_id", to_epoch_hour("ts").alias("hour"), "pm2_5")
    endpoints = hourly.groupBy("geo_id").agg(
        expr("array_distinct(array(min(hour), max(hour))) AS ends")
    )
    # The grid is generated between anchor points: the observed values and the two endpoints of the series.
    anchors = hourly.filter("pm2_5 IS NOT NULL").unionByName(
        endpoints.selectExpr("geo_id", "explode(ends) AS hour"),
        allowMissingColumns=True,
    )

    def get_previous_anchor(window):
        return {
            "from_hour": lag("hour").over(window),
            "from_value": lag("pm2_5").over(window),
        }

    # Deduplicate observed endpoints, or the null duplicate would separate the observed value from its neighbour.
    anchors = anchors.groupBy("geo_id", "hour").agg(F.max("pm2_5").alias("pm2_5"))
    spans = (
        Series.of(anchors, ["geo_id"], ["hour"], sized_like=hourly)
        .look_back(1, get_previous_anchor)
        .to_frame()
    )
    # Explode in chunks, so a centuries-long gap caused by an outlier timestamp never becomes one huge array.
    chunk_starts = f"sequence(coalesce(from_hour + 1, hour), hour, {_HOURS_PER_CHUNK})"
    chunks = spans.selectExpr("*", f"explode({chunk_starts}) AS chunk")
    grid = chunks.selectExpr(
        "*",
        f"explode(sequence(chunk, least(hour, chunk + {_HOURS_PER_CHUNK - 1}))) AS at",
    )
    interpolated = (
        "from_value + (pm2_5 - from_value) * (at - from_hour) / (hour - from_hour)"
    )
    value = f"CASE WHEN at = hour THEN pm2_5 WHEN hour - from_hour <= {max_gap_hours} THEN {interpolated} END"
    origin = "CASE WHEN pm2_5 IS NULL THEN 'missing' WHEN at = hour THEN 'observed' ELSE 'interpolated' END AS origin"
    filled = grid.withColumn("pm2_5", expr(value))
    return filled.select(
        "geo_id", hour_start(col("at")).alias("ts"), "pm2_5", expr(origin)
    )


def plan_backfill_requests(
    gold: DataFrame, max_hours: int = DEFAULT_HISTORY_HOURS
) -> DataFrame:
    """Plan history requests of at most ``max_hours`` that cover exactly the missing hours within each series."""
    series = Series.of(
        gold.select("geo_id", "ts", to_epoch_hour("ts").alias("hour")),
        ["geo_id"],
        ["ts"],
    )
    lagged = series.look_back(
        1, lambda window: {"before": lag("hour").over(window)}
    ).to_frame()
    requests = lagged.filter("hour - before > 1").selectExpr(
        "geo_id",
        "hour",
        f"explode(sequence(before + 1, hour - 1, {max_hours})) AS first_hour",
    )
    requests = requests.withColumn(
        "last_hour", expr(f"least(first_hour + {max_hours}, hour) - 1")
    )
    return null_safe_join(requests, get_latest_locations(gold), ["geo_id"]).select(
        "geo_id",
        hour_start(col("first_hour")).alias("window_start"),
        hour_start(col("last_hour")).alias("window_end"),
        expr("int(last_hour - first_hour + 1) AS missing_hours"),
        "lat",
        "lon",
    )
