"""Air-quality aggregates by location, country, day and hour of day."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    pmod,
    unix_date,
    when,
)

from airlens.functions.numbers import null_if_negative, fixed_point_sql
from airlens.functions.scoring import (
    AQI_CATEGORIES,
    RISK_WEIGHTS,
    UNKNOWN_CATEGORY,
    is_poor,
    is_valid_aqi,
    risk_score,
)
from airlens.functions.times import to_epoch_hour, utc_day
from airlens.operators.conform import nullify_failed_readings
from airlens.operators.series import exact_median, number_rows
from airlens.schemas import POLLUTANTS
from airlens.session import checkpoint

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def compute_daily_stats(gold: DataFrame) -> DataFrame:
    """Compute means, maxima and the earliest peak-risk timestamp per location and UTC day."""
    readings = nullify_failed_readings(
        gold.withColumn("risk", risk_score()), ["pm2_5", "pm10", "o3"]
    )
    return readings.groupBy("geo_id", utc_day("ts").alias("day")).agg(
        count("*").alias("row_count"),
        count("pm2_5").alias("pm2_5_count"),
        avg("pm2_5").alias("pm2_5_avg"),
        F.max("pm2_5").alias("pm2_5_max"),
        avg("pm10").alias("pm10_avg"),
        F.max("o3").alias("o3_max"),
        F.max(when(is_valid_aqi(), col("aqi"))).alias("worst_aqi"),
        F.max("risk").alias("peak_risk"),
        expr("min_by(ts, struct(-risk, ts)) AS peak_ts"),
    )


def compute_country_day_totals(gold: DataFrame) -> DataFrame:
    """Aggregate by country and day, by country, by day and overall; ``level`` identifies the grouping set."""
    location_days = (
        nullify_failed_readings(gold, ["pm2_5"])
        .groupBy("country_code", utc_day("ts").alias("day"), "geo_id")
        .agg(
            count("*").alias("hours"),
            F.sum("pm2_5").alias("pm2_5_sum"),
            count("pm2_5").alias("pm2_5_count"),
            count_if(is_poor()).alias("poor"),
            count_if(is_valid_aqi()).alias("rated"),
        )
    )
    # A cube over empty input has no grand total row, so add a placeholder row to guarantee one.
    placeholder = gold.sparkSession.range(1, numPartitions=1).selectExpr("id AS hours")
    agg_exprs = [
        "element_at(array('country_day', 'country', 'day', 'total'), int(grouping_id()) + 1) AS level",
        "sum(hours) AS row_count",
        "count(DISTINCT geo_id) AS locations",
        "try_divide(sum(pm2_5_sum), sum(pm2_5_count)) AS pm2_5_avg",
        "try_divide(sum(poor), sum(rated)) AS poor_share",
    ]
    cube = location_days.unionByName(placeholder, allowMissingColumns=True).cube(
        "country_code", "day"
    )
    totals = cube.agg(*map(expr, agg_exprs)).filter("row_count > 0 OR level = 'total'")
    return totals.select(
        "level",
        "country_code",
        "day",
        "row_count",
        "locations",
        "pm2_5_avg",
        "poor_share",
    )


def count_hours_by_category(gold: DataFrame) -> DataFrame:
    """Count each location's hours per AQI category and find the most frequent; ties go to the worse category."""
    columns = {
        level: label.lower().replace(" ", "_")
        for level, label in AQI_CATEGORIES.items()
    }
    counts = [
        expr(f"count_if(aqi = {level}) AS {name}") for level, name in columns.items()
    ]
    hours = gold.groupBy("geo_id").agg(
        *counts, (count("*") - count_if(is_valid_aqi())).alias("unknown_hours")
    )
    branches = " ".join(
        f"WHEN {columns[level]} THEN '{AQI_CATEGORIES[level]}'"
        for level in reversed(columns)
    )
    mode_sql = f"CASE greatest({', '.join(columns.values())}) WHEN 0 THEN '{UNKNOWN_CATEGORY}' {branches} END"
    return hours.withColumn("usual_category", expr(mode_sql))


def compute_diurnal_profile(gold: DataFrame) -> DataFrame:
    """Compute NO2, ozone and PM2.5 levels per country and local solar hour, derived from longitude."""
    local_hour = pmod(
        to_epoch_hour("ts") + expr("floor((double(lon) + 7.5D) / 15)"), 24
    ).cast("int")
    readings = nullify_failed_readings(gold, ["no2", "o3", "pm2_5"]).withColumn(
        "local_hour", local_hour
    )
    keys = ["country_code", "local_hour"]
    means = [avg(name).alias(f"{name}_avg") for name in ("no2", "o3", "pm2_5")]
    profile = readings.groupBy(*keys).agg(count("*").alias("row_count"), *means)
    return profile.join(
        exact_median(readings, keys, "pm2_5", "pm2_5_median"), keys, "left"
    )


def rank_locations_by_day(gold: DataFrame) -> DataFrame:
    """Rank locations by daily peak risk, with the number of positions gained since the previous day."""
    peaks = gold.groupBy(utc_day("ts").alias("day"), "geo_id").agg(
        F.max(risk_score()).alias("peak_risk")
    )
    ranked = number_rows(
        checkpoint(peaks), [desc("peak_risk"), "geo_id"], "risk_rank", within=["day"]
    )
    # There is one row per location and day, so the number of days bounds the window partition size.
    previous_day_window = (
        Window.partitionBy("geo_id").orderBy(unix_date("day")).rangeBetween(-1, -1)
    )
    with_previous_rank = ranked.withColumn(
        "previous_rank", first("risk_rank").over(previous_day_window)
    )
    return with_previous_rank.withColumn(
        "rank_change", expr("previous_rank - risk_rank")
    )


def compute_risk_contributions(
    gold: DataFrame, weights: Mapping[str, float] = RISK_WEIGHTS
) -> DataFrame:
    """Compute each term's contribution to a location's mean risk score, treating null and negative values as 0.

    The sums use exact decimals, so floating-point error cannot break ties between equal terms.
    """
    sums = [expr(f"sum(greatest({name}, 0)) AS {name}") for name in weights]
    totals = gold.groupBy("geo_id").agg(count("*").alias("hours"), *sums)
    terms = ", ".join(
        f"{index}, '{name}', CAST({name} * {weight}BD AS decimal(38,10))"
        for index, (name, weight) in enumerate(weights.items())
    )
    contributions = totals.selectExpr(
        "geo_id", "hours", f"stack({len(weights)}, {terms}) AS (place, term, points)"
    )
    return contributions.selectExpr(
        "geo_id",
        "term",
        "double(points) / hours AS mean_points",
        "try_divide(double(points), double(sum(points) OVER (PARTITION BY geo_id))) AS share",
        "row_number() OVER (PARTITION BY geo_id ORDER BY points DESC, place) AS term_rank",
    )


def compute_pollutant_correlations(gold: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of every pollutant pair per country, using pairwise-complete rows.

    Rows are first aggregated by their set of non-null pollutants. One scan and one set of moments then
    serve all 28 pairs, each of which pools the groups containing both of its pollutants. All moments are
    centred to avoid catastrophic cancellation when the variance is tiny relative to the mean.
    """
    pairs = list(combinations(POLLUTANTS, 2))
    readings = gold.select(
        "country_code",
        *[null_if_negative(fixed_point_sql(name)).alias(name) for name in POLLUTANTS],
    )
    non_null_mask = expr(
        " + ".join(
            f"if({name} IS NULL, 0, {2**bit})" for bit, name in enumerate(POLLUTANTS)
        )
    )
    moments = [
        "count(*) AS n",
        *[f"covar_pop({a}, {b}) AS {a}_with_{b}" for a, b in pairs],
    ]
    stats_template = "struct(avg({0}) AS mean, var_pop({0}) AS variance, min({0}) AS low, max({0}) AS high) AS {0}"
    moments += [stats_template.format(name) for name in POLLUTANTS]
    groups = readings.groupBy("country_code", non_null_mask.alias("present")).agg(
        *map(expr, moments)
    )

    stack_args = ", ".join(f"'{a}', '{b}', {a}, {b}, {a}_with_{b}" for a, b in pairs)
    stack_sql = (
        f"stack({len(pairs)}, {stack_args}) AS (pollutant_a, pollutant_b, a, b, ab)"
    )
    pair_stats = groups.selectExpr("country_code", "n", stack_sql)
    pair_stats = pair_stats.withColumns(
        {name: expr(f"if(ab IS NULL, NULL, {name})") for name in ("n", "a", "b")}
    )
    pair_window = "OVER (PARTITION BY country_code, pollutant_a, pollutant_b)"
    offsets = [
        f"{x}.mean - sum(n * {x}.mean) {pair_window} / sum(n) {pair_window} AS {x}_off"
        for x in "ab"
    ]
    pair_stats = pair_stats.selectExpr("*", *offsets)
    covariance = "sum(n * (ab + a_off * b_off))"
    variances = " * ".join(f"sum(n * ({x}.variance + {x}_off * {x}_off))" for x in "ab")
    both_vary = " AND ".join(f"min({x}.low) < max({x}.high)" for x in "ab")
    correlation = (
        f"CASE WHEN {both_vary} THEN try_divide({covariance}, sqrt({variances})) END"
    )
    return pair_stats.groupBy("country_code", "pollutant_a", "pollutant_b").agg(
        expr("coalesce(sum(n), 0) AS pairs"), expr(f"{correlation} AS correlation")
    )


def compute_pollutant_quantiles(
    gold: DataFrame,
    group_cols: Sequence[str] = ("country_code",),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Approximate the median and upper percentiles of every pollutant using mergeable, bounded-size sketches."""
    probabilities = ", ".join(map(str, QUANTILES.values()))
    accuracy = round(1 / rank_error)
    sketches = [
        f"struct(count({name}) AS n, percentile_approx({name}, array({probabilities}), {accuracy}) AS at) AS {name}"
        for name in POLLUTANTS
    ]
    wide = nullify_failed_readings(gold).groupBy(*group_cols).agg(*map(expr, sketches))
    quantile_exprs = [
        f"sketch.at[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    long = wide.unpivot(
        list(group_cols), list(POLLUTANTS), "pollutant", "sketch"
    ).filter("sketch.n > 0")
    return long.selectExpr(
        *group_cols, "pollutant", "sketch.n AS value_count", *quantile_exprs
    )
